"""Marts by the day sessions started, kept up to date from the change log.

The marts of ingest days count what arrived on a day, repeats included.  These
count each live session once, in its latest version, under its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.values import parse_instant, utc_date
from sessionlake.operators.changes import CHANGE_LOG_CURRENT_STATE_SQL, change_states, current_rows
from sessionlake.operators.marts import all_marts, conform_marts
from sessionlake.plans.daily import publish_marts, read_mart
from sessionlake.schemas import MART_DIMENSIONS
from sessionlake.session import shared_root, work_dir
from sessionlake.sources.tables import read_table


def session_day_marts(messages: DataFrame) -> DataFrame:
    """The four marts of every day on which live sessions started."""
    live = current_rows(change_states(messages)).withColumn("day", utc_date(parse_instant(F.col("session_start"))))
    return all_marts(live.where("day is not null"), None, load_date=F.col("day"))


def published_rows(spark: SparkSession, marts_root: str) -> DataFrame:
    """The rows of all four mart tables as (mart, load_date, dim_value, row_count, amount)."""
    parts = []
    for mart in MART_DIMENSIONS:
        table = read_mart(spark, marts_root, mart)
        dim, count, *amount = [c for c in table.columns if c != "load_date"]
        parts.append(table.select(F.lit(mart).alias("mart"), "load_date", F.col(dim).alias("dim_value"),
                                  F.col(count).alias("row_count"),
                                  (F.col(amount[0]) if amount else F.lit(None).cast("double")).alias("amount")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def changed_days(marts: DataFrame, published: DataFrame) -> list:
    """Days whose figures differ from the published ones, on either side."""
    columns = ["mart", "load_date", "dim_value", "row_count", "amount"]
    both = (conform_marts(marts).select(*columns, F.lit(1).alias("side"))
            .union(published.select(*columns, F.lit(-1).alias("side"))))
    differ = both.groupBy(*columns).agg(F.sum("side").alias("side")).where("side <> 0")
    return [r.load_date for r in differ.select("load_date").distinct().collect()]


def update_session_day_marts(spark: SparkSession, messages: DataFrame, marts_root: str) -> tuple[DataFrame, list]:
    """Publish the marts, replacing only days whose figures changed; returns the marts and those days.

    A day that has lost its last session is left empty.  ``marts_root`` must not
    be that of the ingest-day marts, whose tables have the same names.
    """
    shared_root(spark)
    marts = session_day_marts(messages).checkpoint()
    days = changed_days(marts, published_rows(spark, marts_root))
    if days:
        publish_marts(marts.where(F.col("load_date").isin(days)), marts_root, days)
    return marts, days


def session_day_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four marts by session day, published to tables of their own."""
    root = f"{work_dir(spark, 'session-day-marts')}/marts"
    return update_session_day_marts(spark, read_table(spark, data_dir, "change_messages"), root)[0]


SESSION_DAY_MARTS_SQL = f"""
WITH s AS (SELECT *, CAST(TRY_CAST(session_start AS TIMESTAMPTZ) AS DATE) AS day,
                  CASE WHEN regexp_full_match(trim(purchase_amount), '[+-]?[0-9]+(\\.[0-9]+)?')
                       THEN TRY_CAST(trim(purchase_amount) AS DECIMAL(38,2)) END AS price
           FROM ({CHANGE_LOG_CURRENT_STATE_SQL})),
d AS (SELECT * FROM s WHERE day IS NOT NULL)
SELECT 'data_mart_device' AS mart, day AS load_date, device AS dim_value, count(*) AS row_count,
       CAST(NULL AS DOUBLE) AS amount FROM d GROUP BY day, device
UNION ALL SELECT 'data_mart_acton', day, action_type, count(*), NULL FROM d GROUP BY day, action_type
UNION ALL SELECT 'data_mart_traffic', day, traffic_source, count(*), NULL FROM d GROUP BY day, traffic_source
UNION ALL SELECT 'data_mart_purchases', day, name_link, count(purchase_amount), CAST(coalesce(sum(price), 0) AS DOUBLE)
FROM d WHERE name_link IS NOT NULL GROUP BY day, name_link
"""
