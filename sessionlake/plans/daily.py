"""The daily chain and its backfills.

One explicit ``day`` drives a whole run: the ingest selects that day's
messages by message time, the lake partition of that day is replaced, and
the marts are computed from that partition.  Reruns replace the same
partitions, so they never duplicate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.envelope import iso_instant, with_decoded
from sessionlake.functions.values import day_literal, month_key, utc_date
from sessionlake.operators.lake import distinct_rows
from sessionlake.operators.marts import all_marts, conform_marts, split_marts
from sessionlake.schemas import LAKE_SCHEMA, MART_DIMENSIONS, SESSION_COLUMNS
from sessionlake.session import shared_root
from sessionlake.sources.change_log import change_log_window
from sessionlake.sources.jdbc import mart_jdbc_write
from sessionlake.sources.lake import lake_day_scan, lake_scan, lake_write, read_partitioned, write_partitioned
from sessionlake.sources.rewrite import rewrite_days
from sessionlake.sources.tables import stored

LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]


def day_bounds(day):
    """``[day 00:00, next day 00:00)`` as UTC timestamp text."""
    d = dt.date.fromisoformat(str(day))
    return f"{d.isoformat()} 00:00:00", f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00"


def lake_rows(messages: DataFrame, event_date) -> DataFrame:
    """Row images of the messages that carry one, stamped with ``event_date``.

    ``event_date`` is a day or a Column (for example the message day).
    Updates and snapshot reads add rows like inserts; empty messages
    (tombstones, deletes, unreadable values) add none.
    """
    decoded = with_decoded(messages)
    return decoded.where(F.col("has_after")).select(*SESSION_COLUMNS, day_literal(event_date).alias("event_date"))


def ingest_day(messages: DataFrame, day) -> DataFrame:
    """Lake rows of the messages written on ``day`` (UTC)."""
    since, until = day_bounds(day)
    return lake_rows(change_log_window(messages, since, until), day)


def change_log_to_lake(spark: SparkSession, messages: DataFrame, lake_root: str, day) -> DataFrame:
    """Daily ingest: replace lake partition ``day`` with that day's messages."""
    lake_write(ingest_day(messages, day), lake_root, mode="replace", days=[day])
    return lake_day_scan(spark, lake_root, day)


def lake_backfill(spark: SparkSession, messages: DataFrame, lake_root: str,
                  files_per_day: int | None = None) -> DataFrame:
    """Every retained message under the UTC day it was written, in one job.

    Only the days present in the input are replaced.  ``files_per_day``
    bounds the files written per day (see ``lake_write``).
    """
    rows = lake_rows(messages, utc_date(F.col("timestamp")))
    lake_write(rows, lake_root, mode="replace", files_per_day=files_per_day)
    return lake_scan(spark, lake_root)


MART_TABLE_SCHEMAS = {
    name: f"load_date date, {dim if name != 'data_mart_purchases' else 'name_product'} string, "
          + ("users_amount int" if name != "data_mart_purchases" else "product_count int, product_amount double")
    for name, dim in MART_DIMENSIONS.items()
}


def publish_marts(marts: DataFrame, marts_root: str, days: list) -> None:
    """Write the four mart tables under ``marts_root/<table>``, by load_date.

    Tables get the publishing shape: 32-bit counts, double totals, NULL
    dimension as ''.  ``days`` are replaced in every table, also where a mart has no rows.  Callers pass
    checkpointed mart rows, so the four writes read those and not the lake.
    """
    conformed = conform_marts(marts)
    for table, df in split_marts(conformed).items():
        write_partitioned(df, f"{marts_root}/{table}", ["load_date"], mode="replace", cluster=True,
                          replaced=[f"load_date={day}" for day in days])


def marts_to_database(marts: DataFrame, url: str, **options) -> None:
    """Append the rows of each mart to the database table of its name."""
    mart_jdbc_write(split_marts(conform_marts(marts)), url, **options)


def read_mart(spark: SparkSession, marts_root: str, table: str) -> DataFrame:
    return read_partitioned(spark, f"{marts_root}/{table}", MART_TABLE_SCHEMAS[table])


def lake_to_marts(spark: SparkSession, lake_root: str, marts_root: str, day) -> DataFrame:
    """Daily marts from one lake day, published as four tables."""
    shared_root(spark)
    marts = all_marts(lake_day_scan(spark, lake_root, day), day).checkpoint()
    publish_marts(marts, marts_root, [day])
    return marts


def daily_chain(spark: SparkSession, messages: DataFrame, lake_root: str, marts_root: str, day) -> DataFrame:
    """Ingest ``day`` into the lake, then compute and publish its marts.

    The marts start only after the ingest's write has committed.
    """
    change_log_to_lake(spark, messages, lake_root, day)
    return lake_to_marts(spark, lake_root, marts_root, day)


def marts_backfill(spark: SparkSession, lake: DataFrame, marts_root: str) -> DataFrame:
    """The four marts of every lake day from one read; recomputed days replaced."""
    shared_root(spark)
    marts = all_marts(lake, None, load_date=F.col("event_date")).checkpoint()
    # One row per lake day.
    days = [r.event_date for r in lake.select("event_date").distinct().collect()]
    publish_marts(marts, marts_root, days)
    return marts


def monthly_layout_write(marts: DataFrame, root: str) -> DataFrame:
    """Store conformed mart rows by month and day, sorted by date and dimension.

    Rewriting a day replaces that day's folder in every mart; the rest of the
    month stays.
    """
    conformed = conform_marts(marts).withColumn("load_month", month_key(F.col("load_date")))
    days = [r.load_date for r in conformed.select("load_date").distinct().collect()]
    replaced = [f"mart={mart}/load_month={day:%Y%m}/load_date={day}" for mart in MART_DIMENSIONS for day in days]
    write_partitioned(conformed, root, ["mart", "load_month", "load_date"], mode="replace",
                      sort_by=["load_date", "dim_value"], cluster=True, replaced=replaced)
    return read_partitioned(
        marts.sparkSession, root,
        "mart string, load_month int, load_date date, dim_value string, row_count int, amount double",
    ).select("mart", "load_month", "load_date", "dim_value", "row_count", "amount")


def dedupe_lake_days(spark: SparkSession, lake_root: str) -> DataFrame:
    """Collapse rerun copies in the lake, rewriting only the days that held copies.

    Returns each distinct row with its number of copies, as found before the
    rewrite.  Days with copies are found by hashes of their rows; only these
    days' rows are then compared and counted.
    """
    lake = lake_scan(spark, lake_root)
    repeats = lake.groupBy("event_date", F.xxhash64(*LAKE_COLUMNS)).count().where(F.col("count") > 1)
    days = [r.event_date for r in repeats.select("event_date").distinct().collect()]
    held = F.col("event_date").isin(days)
    counted = stored(distinct_rows(lake.where(held)), "lake-copies").select(*LAKE_COLUMNS, "copies")
    if days:
        rewrite_days(spark, lake_root, days, lambda rows: rows.distinct())
    return counted.union(lake_scan(spark, lake_root).where(~held).select(*LAKE_COLUMNS, F.lit(1).cast("long")))


def to_lake_text(sessions: DataFrame, day) -> DataFrame:
    """Typed session rows in the lake's wire text, stamped with ``day``."""
    return sessions.select(
        "user_id", "session_id", "traffic_source",
        iso_instant(F.col("session_start")).alias("session_start"),
        iso_instant(F.col("session_end")).alias("session_end"),
        "device", "name_link", "action_type",
        F.col("purchase_amount").cast("string").alias("purchase_amount"),
        day_literal(day).alias("event_date"))


def snapshot_to_lake(spark: SparkSession, source: DataFrame, lake_root: str, day) -> DataFrame:
    """Land a snapshot of the source table as lake day ``day``.

    Every task writes the key range or file that it has read.
    """
    lake_write(to_lake_text(source, day), lake_root, mode="replace", days=[day])
    return lake_day_scan(spark, lake_root, day)
