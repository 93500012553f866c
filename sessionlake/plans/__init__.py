"""Jobs that read, transform and write: daily ingest, marts, backfills, loads."""
