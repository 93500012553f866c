"""The command line runs the daily jobs end to end."""

import os

from pyspark.sql import functions as F

from sessionlake.__main__ import main
from sessionlake.plans import daily, loads
from sessionlake.plans.daily import read_mart
from sessionlake.schemas import BATCH_SCHEMA, SESSION_COLUMNS
from sessionlake.sources.lake import lake_scan


def test_daily_then_backfill_marts(spark, tmp_path):
    msgs = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "change_messages.parquet")
    lake, marts = str(tmp_path / "lake"), str(tmp_path / "marts")
    main(["daily", "--messages", msgs, "--lake", lake, "--marts", marts, "--day", "2024-03-20"])
    main(["ingest-day", "--messages", msgs, "--lake", lake, "--day", "2024-03-21"])
    main(["backfill-marts", "--lake", lake, "--marts", marts])
    days = {r.event_date.isoformat() for r in lake_scan(spark, lake).select("event_date").distinct().collect()}
    assert days == {"2024-03-20", "2024-03-21"}
    device = read_mart(spark, marts, "data_mart_device")
    per_day = {r.load_date.isoformat(): r.n for r in device.groupBy("load_date").agg(F.sum("users_amount").alias("n")).collect()}
    counts = {r.event_date.isoformat(): r["count"] for r in lake_scan(spark, lake).groupBy("event_date").count().collect()}
    assert per_day == counts


def test_database_jobs(spark, tmp_path, monkeypatch):
    """The jobs hand the connector whole tables; the database here is a made-up stand-in."""
    source = spark.createDataFrame([], BATCH_SCHEMA).select(*SESSION_COLUMNS)
    written = {}
    monkeypatch.setattr("sessionlake.sources.jdbc.jdbc_append",
                        lambda df, url, table, **options: written.update({table: (df.count(), options["user"])}))
    monkeypatch.setattr(loads, "table_snapshot_scan", lambda spark, url, table, **options: source)
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    access = ["--jdbc-url", "jdbc:made-up", "--jdbc-option", "user=writer"]
    lake, marts = str(tmp_path / "lake"), str(tmp_path / "marts")
    main(["daily", "--messages", f"{data}/change_messages.parquet", "--lake", lake, "--marts", marts,
          "--day", "2024-03-20", *access])
    assert written == {t: (daily.read_mart(spark, marts, t).count(), "writer") for t in daily.MART_TABLE_SCHEMAS}
    main(["load-database", "--batches", f"{data}/session_batches.parquet", "--table", "sessions", *access])
    rows = loads.counted_rows(spark.read.schema(BATCH_SCHEMA).parquet(f"{data}/session_batches.parquet"))
    assert written["sessions"] == (loads.accepted_rows(rows).count(), "writer")


def test_upkeep_jobs(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log, lake, marts = f"{data}/change_messages.parquet", str(tmp_path / "lake"), str(tmp_path / "marts")
    main(["backfill-lake", "--messages", log, "--lake", lake])
    rows = lake_scan(spark, lake).count()
    main(["compact-lake", "--lake", lake])
    assert lake_scan(spark, lake).count() == rows
    main(["purge-deleted", "--messages", log, "--lake", lake])
    assert 0 < lake_scan(spark, lake).count() < rows
    main(["session-marts", "--messages", log, "--marts", marts])
    assert len(os.listdir(marts)) == 4
