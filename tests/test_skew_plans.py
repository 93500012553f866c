"""Per-visitor ordering never gathers one visitor into one task.

Sessions are made up for the test: visitor 0 owns a third of them.  The
check reads the plan as adaptive execution finally ran it, where a join may
have been turned into a broadcast.
"""

import re

from pyspark.sql import functions as F

from sessionlake.operators.sessions import overlapping_sessions, visits
from sessionlake.schemas import BATCH_SCHEMA


def _skewed(spark, n=6000):
    start = F.timestamp_seconds(F.lit(1709251200) + F.pmod(F.xxhash64("id"), F.lit(7 * 86400)))
    return spark.range(n).select(
        F.lit(1).cast("long").alias("batch_id"), F.col("id").cast("int").alias("row_no"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(1 + F.col("id") % 500).cast("long").alias("user_id"),
        F.substring(F.md5(F.col("id").cast("string")), 1, 8).alias("session_id"),
        F.lit("email").alias("traffic_source"), start.alias("session_start"),
        (start + F.expr("INTERVAL 5 MINUTES")).alias("session_end"), F.lit("phone").alias("device"),
        F.lit(None).cast("string").alias("name_link"), F.lit("view").alias("action_type"),
        F.lit(None).cast("decimal(18,2)").alias("purchase_amount"), start.alias("generated_at"),
    ).select([F.col(f.name).cast(f.dataType) for f in BATCH_SCHEMA.fields])


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_read_both_keys(plan):
    lines = plan.split("\n")
    checked = 0
    for i, line in enumerate(lines):
        if "Window [" in line and re.search(r"windowspecdefinition\(user_id#\d+L, chunk#\d+L, ", line):
            below = next(x for x in lines[i + 1:] if "hashpartitioning(" in x)
            assert re.search(r"hashpartitioning\(user_id#\d+L, chunk#\d+L, \d+\)", below), below
            checked += 1
    return checked


def test_visits_windows_hash_on_visitor_and_chunk(spark):
    assert _windows_read_both_keys(_final_plan(visits(_skewed(spark)))) >= 2


def test_overlap_windows_hash_on_visitor_and_chunk(spark):
    assert _windows_read_both_keys(_final_plan(overlapping_sessions(_skewed(spark)))) >= 2
