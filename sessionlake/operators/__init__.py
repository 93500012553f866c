"""DataFrame -> DataFrame operators; they do no I/O and take days as arguments."""
