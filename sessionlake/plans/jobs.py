"""The write jobs run over a folder of tables.

Each job writes into a fresh folder under the cluster's shared root
(``spark.checkpoint.dir``) and returns what it wrote, read back.  Days
default to the newest day in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators.changes import DECODED_SQL
from sessionlake.operators.marts import ALL_MARTS_SQL, all_marts, latest_day
from sessionlake.plans.daily import (
    change_log_to_lake, daily_chain, dedupe_lake_days, lake_backfill, lake_to_marts, marts_backfill,
    monthly_layout_write, snapshot_to_lake,
)
from sessionlake.plans.loads import ingest_resume, session_batch_load
from sessionlake.session import work_dir
from sessionlake.sources.lake import lake_day_scan, lake_write
from sessionlake.sources.tables import read_table, table_path


def newest_message_day(messages: DataFrame):
    """The newest UTC day of message time, as a job parameter."""
    return messages.select(F.max(F.to_date("timestamp"))).first()[0]


def newest_lake_day(lake: DataFrame):
    return lake.select(F.max("event_date")).first()[0]


def lake_day_scan_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """One day of the lake, all ten columns; a missing day is empty."""
    root = table_path(data_dir, "lake_sessions")
    if day is None:
        lake = read_table(spark, data_dir, "lake_sessions")
        return lake.where(F.col("event_date") == latest_day(lake))
    return lake_day_scan(spark, root, day)


def change_log_to_lake_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The daily ingest of ``day`` (default: the newest message day), read back."""
    messages = read_table(spark, data_dir, "change_messages")
    day = newest_message_day(messages) if day is None else day
    return change_log_to_lake(spark, messages, f"{work_dir(spark, 'lake')}/lake", day)


def lake_to_marts_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The four marts of lake day ``day``, published and returned."""
    root = table_path(data_dir, "lake_sessions")
    day = newest_lake_day(read_table(spark, data_dir, "lake_sessions")) if day is None else day
    return lake_to_marts(spark, root, f"{work_dir(spark, 'marts')}/marts", day)


def daily_chain_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Ingest ``day``, then compute and publish its marts."""
    messages = read_table(spark, data_dir, "change_messages")
    day = newest_message_day(messages) if day is None else day
    base = work_dir(spark, "daily")
    return daily_chain(spark, messages, f"{base}/lake", f"{base}/marts", day)


def lake_backfill_by_message_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message under its message day, written in one job."""
    messages = read_table(spark, data_dir, "change_messages")
    return lake_backfill(spark, messages, f"{work_dir(spark, 'backfill')}/lake")


def marts_backfill_all_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marts of every lake day from one read, published."""
    lake = read_table(spark, data_dir, "lake_sessions")
    return marts_backfill(spark, lake, f"{work_dir(spark, 'marts-backfill')}/marts")


def mart_monthly_layout_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marts of every lake day stored by month and day, read back."""
    lake = read_table(spark, data_dir, "lake_sessions")
    marts = all_marts(lake, None, load_date=F.col("event_date"))
    return monthly_layout_write(marts, f"{work_dir(spark, 'mart-layout')}/marts")


def session_batch_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source table loaded from the batches (rejects quarantined)."""
    base = work_dir(spark, "source-load")
    return session_batch_load(spark, read_table(spark, data_dir, "session_batches"),
                              f"{base}/source", f"{base}/quarantine")


def ingest_resume_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows of messages after each partition's last committed offset."""
    base = work_dir(spark, "resume")
    return ingest_resume(spark, read_table(spark, data_dir, "change_messages"),
                         read_table(spark, data_dir, "ingest_runs"), f"{base}/lake", f"{base}/runs")


# ------------------------------------------- expected results as DuckDB SQL

_MSG_DAY = '(SELECT max(CAST("timestamp" AS DATE)) FROM change_messages)'
_IMAGE = ("user_id, session_id, traffic_source, session_start, session_end, device, name_link, "
          "action_type, purchase_amount")

LAKE_DAY_SCAN_SQL = "SELECT * FROM lake_sessions WHERE event_date = (SELECT max(event_date) FROM lake_sessions)"

CHANGE_LOG_TO_LAKE_SQL = f"""
SELECT {_IMAGE}, CAST("timestamp" AS DATE) AS event_date FROM ({DECODED_SQL})
WHERE has_after AND CAST("timestamp" AS DATE) = {_MSG_DAY}
"""

LAKE_BACKFILL_BY_MESSAGE_DAY_SQL = f"""
SELECT {_IMAGE}, CAST("timestamp" AS DATE) AS event_date FROM ({DECODED_SQL}) WHERE has_after
"""

LAKE_TO_MARTS_SQL = ALL_MARTS_SQL

DAILY_CHAIN_SQL = ALL_MARTS_SQL.replace(
    "lake_sessions WHERE event_date = (SELECT max(event_date) FROM lake_sessions)",
    f"({CHANGE_LOG_TO_LAKE_SQL})",
)

_AMOUNT = ("CASE WHEN regexp_full_match(trim(purchase_amount), '[+-]?[0-9]+(\\.[0-9]+)?') "
           "THEN TRY_CAST(trim(purchase_amount) AS DECIMAL(38,2)) END")

MARTS_BACKFILL_ALL_DAYS_SQL = f"""
SELECT 'data_mart_device' AS mart, event_date AS load_date, device AS dim_value, count(*) AS row_count,
       CAST(NULL AS DOUBLE) AS amount FROM lake_sessions GROUP BY event_date, device
UNION ALL SELECT 'data_mart_acton', event_date, action_type, count(*), NULL FROM lake_sessions GROUP BY ALL
UNION ALL SELECT 'data_mart_traffic', event_date, traffic_source, count(*), NULL FROM lake_sessions GROUP BY ALL
UNION ALL SELECT 'data_mart_purchases', event_date, name_link, count(purchase_amount),
       CAST(coalesce(sum({_AMOUNT}), 0) AS DOUBLE)
FROM lake_sessions WHERE name_link IS NOT NULL GROUP BY event_date, name_link
"""

MART_MONTHLY_LAYOUT_WRITE_SQL = f"""
SELECT mart, CAST(year(load_date) * 100 + month(load_date) AS INTEGER) AS load_month, load_date,
       coalesce(dim_value, '') AS dim_value, CAST(sum(row_count) AS INTEGER) AS row_count,
       CASE WHEN mart = 'data_mart_purchases' THEN CAST(sum(amount) AS DOUBLE) END AS amount
FROM ({MARTS_BACKFILL_ALL_DAYS_SQL}) GROUP BY mart, load_date, coalesce(dim_value, '')
"""

SESSION_BATCH_LOAD_SQL = """
WITH v AS (
  SELECT * FROM session_batches
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND session_start IS NOT NULL
    AND session_end IS NOT NULL AND length(session_id) <= 255 AND coalesce(length(traffic_source), 0) <= 100
    AND coalesce(length(device), 0) <= 100 AND coalesce(length(action_type), 0) <= 50),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, session_id
        ORDER BY batch_id NULLS FIRST, row_no NULLS FIRST, traffic_source NULLS FIRST,
                 session_start NULLS FIRST, session_end NULLS FIRST, device NULLS FIRST,
                 name_link NULLS FIRST, action_type NULLS FIRST, purchase_amount NULLS FIRST) AS rn FROM v)
SELECT user_id, session_id, traffic_source, session_start, session_end, device, name_link, action_type,
       purchase_amount
FROM r WHERE rn = 1
"""

INGEST_RESUME_AFTER_STOP_SQL = f"""
WITH p AS (SELECT topic, "partition", max(until_offset) AS resume_at FROM ingest_runs
           WHERE status = 'success' GROUP BY ALL),
d AS ({DECODED_SQL})
SELECT d."partition", d."offset", {", ".join("d." + c.strip() for c in _IMAGE.split(","))},
       CAST(d."timestamp" AS DATE) AS event_date
FROM d LEFT JOIN p ON d.topic = p.topic AND d."partition" = p."partition"
WHERE d.has_after AND (p.resume_at IS NULL OR d."offset" >= p.resume_at)
"""


def lake_dedupe_reruns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lake rows as a day-partitioned lake, then remove the copies that reruns left."""
    root = f"{work_dir(spark, 'lake-dedupe')}/lake"
    lake_write(read_table(spark, data_dir, "lake_sessions"), root, mode="append")
    return dedupe_lake_days(spark, root)


LAKE_DEDUPE_RERUNS_SQL = """
SELECT user_id, session_id, traffic_source, session_start, session_end, device, name_link,
       action_type, purchase_amount, event_date, count(*) AS copies
FROM lake_sessions GROUP BY ALL
"""


def source_snapshot_to_lake_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Load the source table from the batches, then land its snapshot as one
    lake day (default: the day the newest batch was generated)."""
    batches = read_table(spark, data_dir, "session_batches")
    day = batches.select(F.max(F.to_date("generated_at"))).first()[0] if day is None else day
    base = work_dir(spark, "snapshot")
    source = session_batch_load(spark, batches, f"{base}/source", f"{base}/quarantine")
    return snapshot_to_lake(spark, source, f"{base}/lake", day)


SOURCE_SNAPSHOT_TO_LAKE_SQL = f"""
SELECT user_id, session_id, traffic_source,
       strftime(session_start, '%Y-%m-%dT%H:%M:%S.%fZ') AS session_start,
       strftime(session_end, '%Y-%m-%dT%H:%M:%S.%fZ') AS session_end,
       device, name_link, action_type, CAST(purchase_amount AS VARCHAR) AS purchase_amount,
       (SELECT max(CAST(generated_at AS DATE)) FROM session_batches) AS event_date
FROM ({SESSION_BATCH_LOAD_SQL})
"""
