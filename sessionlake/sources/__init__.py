"""Readers and writers: table files, the change log, the lake, JDBC databases."""
