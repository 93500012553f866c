"""Physical plans: pruning and pushdown reach the scan, nothing runs in Python."""

import os

from pyspark.sql import functions as F

from sessionlake.operators import changes, marts, sessions
from sessionlake.plans.daily import ingest_day
from sessionlake.sources.lake import lake_day_scan, lake_write
from sessionlake.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_day_mart_reads_only_needed_columns_and_pushes_the_day(spark):
    plan = _plan(marts.device_mart(marts.lake_day(read_table(spark, _data(), "lake_sessions"), "2024-03-05"),
                                   "2024-03-05"))
    assert "PushedFilters: [IsNotNull(event_date), EqualTo(event_date" in plan
    assert "ReadSchema: struct<device:string,event_date:date>" in plan


def test_partitioned_lake_prunes_to_one_folder(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake_write(read_table(spark, _data(), "lake_sessions"), root, mode="append")
    plan = _plan(lake_day_scan(spark, root, "2024-03-05"))
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-03-05" in plan


def test_one_pass_marts_scan_once(spark):
    plan = _plan(marts.all_marts_job(spark, _data()))
    # The data columns are scanned once; other scans are the newest-day subquery.
    assert plan.count("ReadSchema: struct<traffic_source") == 1
    assert "Expand" in plan


def test_ingest_has_no_keyed_shuffle(spark):
    msgs = read_table(spark, _data(), "change_messages")
    plan = _plan(ingest_day(msgs, "2024-03-20"))
    assert "hashpartitioning" not in plan
    # The day's bounds reach the Parquet reader.
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_hot_visitor_is_never_a_window_partition_of_its_own(spark):
    """Sessionization orders per (visitor, time chunk), not per visitor."""
    plan = _plan(sessions.user_visit_sessionization_job(spark, _data()))
    assert "user_id#" in plan and "chunk" in plan


def test_frequent_users_total_is_a_scalar_subquery(spark):
    plan = _plan(changes.frequent_users_job(spark, _data()))
    assert "Subquery" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
