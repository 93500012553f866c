"""Laws of the jobs that write: reruns, replaced days, appends, versions."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sessionlake.operators.changes import current_rows
from sessionlake.operators.marts import all_marts
from sessionlake.plans.daily import (
    change_log_to_lake, daily_chain, dedupe_lake_days, lake_to_marts, monthly_layout_write, read_mart,
)
from sessionlake.plans.loads import ingest_resume, session_batch_load
from sessionlake.plans.state import state_table, upsert_current_table
from sessionlake.schemas import LAKE_SCHEMA
from sessionlake.sources.lake import lake_day_scan, lake_scan, lake_write
from sessionlake.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_daily_ingest_rerun_replaces_the_day(spark, odd_dir, tmp_path):
    msgs = read_table(spark, odd_dir, "change_messages")
    root = str(tmp_path / "lake")
    first = change_log_to_lake(spark, msgs, root, "2024-03-20").count()
    other = change_log_to_lake(spark, msgs, root, "2024-03-21").count()
    assert change_log_to_lake(spark, msgs, root, "2024-03-20").count() == first
    assert lake_day_scan(spark, root, "2024-03-21").count() == other
    assert lake_scan(spark, root).count() == first + other


def test_append_doubles_and_replace_does_not(spark, odd_dir, tmp_path):
    lake = read_table(spark, odd_dir, "lake_sessions").where("event_date = '2024-03-04'")
    n = lake.count()
    root = str(tmp_path / "lake")
    lake_write(lake, root, mode="append")
    lake_write(lake, root, mode="append")
    assert lake_scan(spark, root).count() == 2 * n
    lake_write(lake, root, mode="replace")
    assert lake_scan(spark, root).count() == n


def test_missing_lake_day_is_empty_with_schema(spark, tmp_path):
    df = lake_day_scan(spark, str(tmp_path / "nothing"), "2024-03-01")
    assert df.count() == 0 and df.schema == LAKE_SCHEMA


def test_daily_chain_publishes_four_tables(spark, odd_dir, tmp_path):
    msgs = read_table(spark, odd_dir, "change_messages")
    marts = daily_chain(spark, msgs, str(tmp_path / "lake"), str(tmp_path / "marts"), "2024-03-20")
    device = read_mart(spark, str(tmp_path / "marts"), "data_mart_device")
    assert dict(device.dtypes)["users_amount"] == "int"
    assert device.agg(F.sum("users_amount")).first()[0] == lake_day_scan(spark, str(tmp_path / "lake"), "2024-03-20").count()
    purchases = read_mart(spark, str(tmp_path / "marts"), "data_mart_purchases")
    assert purchases.count() == marts.where("mart = 'data_mart_purchases'").count()


def test_monthly_layout_rewrite_keeps_other_days(spark, odd_dir, tmp_path):
    lake = read_table(spark, odd_dir, "lake_sessions")
    root = str(tmp_path / "marts")
    marts = all_marts(lake, None, load_date=F.col("event_date"))
    before = monthly_layout_write(marts, root).count()
    day = lake.where("event_date = '2024-03-05'")
    after = monthly_layout_write(all_marts(day, "2024-03-05"), root)
    assert after.count() == before
    assert {r.load_month for r in after.select("load_month").distinct().collect()} == {202403}
    files = [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]
    assert files
    for path in files:
        values = pq.read_table(path).column("dim_value").to_pylist()
        assert values == sorted(values), path


def test_batch_load_rerun_adds_nothing(spark, odd_dir, tmp_path):
    batches = read_table(spark, odd_dir, "session_batches")
    source, quarantine = str(tmp_path / "source"), str(tmp_path / "quarantine")
    n = session_batch_load(spark, batches, source, quarantine).count()
    q = spark.read.parquet(quarantine).count()
    assert n + q == batches.count()
    assert session_batch_load(spark, batches, source, quarantine).count() == n
    assert spark.read.parquet(quarantine).count() == q
    keys = spark.read.parquet(source).groupBy("user_id", "session_id").count()
    assert keys.where("count > 1").count() == 0
    reasons = spark.read.parquet(quarantine).select(F.explode("reasons").alias("r")).distinct().collect()
    assert "duplicate_key" in {r.r for r in reasons}
    # Another batch with known keys: all of it is a duplicate.
    again = spark.read.parquet(source).limit(20).select(F.lit(10**6).cast("long").alias("batch_id"), *[
        c for c in batches.columns if c not in ("batch_id", "generated_at")])
    assert session_batch_load(spark, again, source, quarantine).count() == n
    assert spark.read.parquet(quarantine).count() == q + 20


def test_replaced_day_without_rows_is_empty(spark, odd_dir, tmp_path):
    lake = read_table(spark, odd_dir, "lake_sessions")
    root, marts_root = str(tmp_path / "lake"), str(tmp_path / "marts")
    lake_write(lake, root, mode="append")
    day, other = "2024-03-05", lake.where("event_date <> '2024-03-05'").count()
    lake_to_marts(spark, root, marts_root, day)
    assert read_mart(spark, marts_root, "data_mart_purchases").count() > 0
    lake_write(lake.where(F.col("event_date") == day).where("name_link is null"), root, days=[day])
    lake_to_marts(spark, root, marts_root, day)
    assert read_mart(spark, marts_root, "data_mart_purchases").count() == 0
    assert read_mart(spark, marts_root, "data_mart_device").count() > 0
    lake_write(lake.limit(0), root, days=[day, "2031-01-01"])
    assert lake_day_scan(spark, root, day).count() == 0
    assert lake_scan(spark, root).count() == other


def test_current_table_rerun_changes_nothing(spark, odd_dir, tmp_path):
    msgs = read_table(spark, odd_dir, "change_messages")
    root = str(tmp_path / "state")
    first = upsert_current_table(spark, msgs, root)
    rows = sorted(first.collect())
    assert sorted(upsert_current_table(spark, msgs, root).collect()) == rows
    # Merging the log in two halves gives the same table as one merge.
    half_root = str(tmp_path / "halves")
    top = msgs.agg(F.max("offset")).first()[0] // 2
    upsert_current_table(spark, msgs.where(F.col("offset") < top), half_root)
    assert sorted(upsert_current_table(spark, msgs.where(F.col("offset") >= top), half_root).collect()) == rows


def test_small_batch_writes_only_its_own_rows(spark, odd_dir, tmp_path):
    msgs = read_table(spark, odd_dir, "change_messages")
    root = str(tmp_path / "state")
    upsert_current_table(spark, msgs, root)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    upsert_current_table(spark, msgs.where("offset < 20"), root)
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    new = spark.read.parquet(*(str(f) for f in tmp_path.rglob("*.parquet") if f not in before))
    assert 0 < new.count() <= msgs.where("offset < 20").count()


def test_compaction_keeps_rows_also_when_interrupted(spark, odd_dir, tmp_path):
    msgs = read_table(spark, odd_dir, "change_messages")
    root = str(tmp_path / "state")
    rows = sorted(upsert_current_table(spark, msgs, root).collect())
    upsert_current_table(spark, msgs, root)
    # Folders without their success marker stand for a compaction and a write that were stopped.
    for name in ("compacted-1", "changes-2"):
        spark.range(1).write.parquet(f"{root}/{name}")
        os.remove(f"{root}/{name}/_SUCCESS")
    assert sorted(upsert_current_table(spark, msgs.limit(0), root).collect()) == rows
    table = state_table(root)
    assert table.compact(spark) and not table.compact(spark)
    table.clear_compacted(spark)
    every_file = spark.read.schema(table.schema).option("recursiveFileLookup", "true").parquet(root)
    assert every_file.where("session_id is not null").count() == table.rows(spark).where("session_id is not null").count()
    assert sorted(upsert_current_table(spark, msgs.where("offset < 20"), root).collect()) == rows


def test_changes_written_during_a_compaction_are_kept(spark, odd_dir, tmp_path):
    msgs = read_table(spark, odd_dir, "change_messages")
    top = msgs.agg(F.max("offset")).first()[0] // 2
    root = str(tmp_path / "state")
    upsert_current_table(spark, msgs.where(F.col("offset") < top), root)
    upsert_current_table(spark, msgs.where(F.col("offset") >= top), root)
    rows = sorted(state_table(root).rows(spark).collect())
    # The second write ends after the compaction.
    os.rename(f"{root}/changes-1/_SUCCESS", tmp_path / "later")
    assert state_table(root).compact(spark)
    os.rename(tmp_path / "later", f"{root}/changes-1/_SUCCESS")
    assert sorted(state_table(root).rows(spark).collect()) == rows
    state_table(root).clear_compacted(spark)
    assert sorted(state_table(root).rows(spark).collect()) == rows


def test_compaction_waits_until_changes_outgrow_it(spark, odd_dir, tmp_path):
    msgs = read_table(spark, odd_dir, "change_messages")
    table = state_table(str(tmp_path / "state"))
    assert not table.outgrown(spark)
    rows = sorted(upsert_current_table(spark, msgs, table.root).collect())
    assert table.outgrown(spark) and table.compact(spark)
    upsert_current_table(spark, msgs.where("offset < 20"), table.root)
    assert not table.outgrown(spark)
    upsert_current_table(spark, msgs, table.root)
    assert table.outgrown(spark) and table.compact(spark)
    # A compacted table is read as it is, without another shuffle.
    current = table.rows(spark)
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    assert sorted(current_rows(current).collect()) == rows


def test_dedupe_rewrites_only_days_with_copies(spark, odd_dir, tmp_path):
    lake = read_table(spark, odd_dir, "lake_sessions")
    root = str(tmp_path / "lake")
    lake_write(lake, root, mode="append")
    counted = dedupe_lake_days(spark, root)
    assert counted.agg(F.sum("copies")).first()[0] == lake.count()
    after = lake_scan(spark, root)
    assert after.count() == counted.count()
    assert after.groupBy(*after.columns).count().where("count > 1").count() == 0


def test_resume_reads_after_last_commit_and_records_runs(spark, odd_dir, tmp_path):
    msgs = read_table(spark, odd_dir, "change_messages")
    runs = read_table(spark, odd_dir, "ingest_runs")
    rows = ingest_resume(spark, msgs, runs, str(tmp_path / "lake"), str(tmp_path / "runs"), run_day="2024-04-05")
    points = {(r.partition): r.m for r in runs.where("status = 'success'").groupBy("partition")
              .agg(F.max("until_offset").alias("m")).collect()}
    for r in rows.groupBy("partition").agg(F.min("offset").alias("lo")).collect():
        assert r.lo >= points.get(r.partition, 0)
    recorded = spark.read.parquet(str(tmp_path / "runs")).collect()
    assert {r.partition for r in recorded} == set(points) and all(r.status == "success" for r in recorded)
    assert lake_scan(spark, str(tmp_path / "lake")).count() == rows.count()


def test_backfill_with_bounded_files_per_day(spark, odd_dir, tmp_path):
    from sessionlake.plans.daily import lake_backfill
    msgs = read_table(spark, odd_dir, "change_messages")
    root = str(tmp_path / "lake")
    n = lake_backfill(spark, msgs, root, files_per_day=2).count()
    plain = lake_backfill(spark, msgs, str(tmp_path / "plain")).count()
    assert n == plain
    for day in os.listdir(root):
        if day.startswith("event_date="):
            files = [f for f in os.listdir(os.path.join(root, day)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 2, (day, files)
