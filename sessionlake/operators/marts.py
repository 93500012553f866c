"""Daily marts over the lake.

Three count marts (sessions per device, action type and traffic source) and
the purchases mart (priced sessions and their total per product).  Every
dimension has a handful of values, so each mart is a partial aggregation on
the map side and a shuffle of a few rows per task: the hot anonymous visitor
and repeated rows cost nothing extra.  ``all_marts`` computes the four marts
from one scan with grouping sets instead of four scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.values import day_literal, parse_amount
from sessionlake.schemas import COUNT_MARTS, MART_DIMENSIONS, PURCHASES_MART
from sessionlake.sources.tables import read_table

# Largest product total the original ten-digit mart column can hold.
TEN_DIGIT_LIMIT = 100_000_000


def lake_day(lake: DataFrame, day) -> DataFrame:
    """Rows of one ingest day; on a partitioned lake this prunes to one folder."""
    return lake.where(F.col("event_date") == day_literal(day))


def latest_day(lake: DataFrame) -> Column:
    """The newest ``event_date`` of the lake, as a scalar subquery."""
    return lake.select(F.max("event_date")).scalar()


def count_mart(rows: DataFrame, dimension: str, day) -> DataFrame:
    """Rows per value of ``dimension``; NULL is a group; counts rows, not users."""
    return (
        rows.groupBy(dimension)
        .agg(F.count(F.lit(1)).alias("users_amount"))
        .select(day_literal(day).alias("load_date"), dimension, "users_amount")
    )


def device_mart(rows: DataFrame, day) -> DataFrame:
    return count_mart(rows, "device", day)


def action_mart(rows: DataFrame, day) -> DataFrame:
    return count_mart(rows, "action_type", day)


def traffic_mart(rows: DataFrame, day) -> DataFrame:
    return count_mart(rows, "traffic_source", day)


def money_total(total: Column, overflow: str = "widen") -> Column:
    """A product total as reported.

    ``"widen"`` keeps totals of any size; ``"zero"`` reports a total that does
    not fit ten digits with two decimals as 0, as the original mart did.
    Either way a product with no parseable price reports 0.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    if overflow == "widen":
        return F.coalesce(total, zero)
    if overflow == "zero":
        return F.when(F.abs(total) < TEN_DIGIT_LIMIT, total).otherwise(zero)
    raise ValueError(f"overflow must be 'widen' or 'zero', not {overflow!r}")


def product_sessions(rows: DataFrame) -> DataFrame:
    """Sessions that visited a product page."""
    return rows.where(F.col("name_link").isNotNull())


def purchases_mart(rows: DataFrame, day, overflow: str = "widen") -> DataFrame:
    """Per product: priced sessions and their total.

    ``product_count`` counts present amounts, parseable or not;
    ``product_amount`` sums those that parse as decimals, each rounded to cents.
    """
    totals = (
        product_sessions(rows)
        .groupBy("name_link")
        .agg(
            F.count("purchase_amount").alias("product_count"),
            F.sum(parse_amount(F.col("purchase_amount"))).alias("total"),
        )
    )
    return totals.select(
        day_literal(day).alias("load_date"),
        F.col("name_link").alias("name_product"),
        "product_count",
        money_total(F.col("total"), overflow).cast("double").alias("product_amount"),
    )


# grouping_id() of each grouping set over (device, action_type, traffic_source,
# name_link): a set bit marks a column that is not grouped.
_GROUPING_COLUMNS = ["device", "action_type", "traffic_source", "name_link"]
_MART_OF_SET = {
    "data_mart_device": 0b0111,
    "data_mart_acton": 0b1011,
    "data_mart_traffic": 0b1101,
    "data_mart_purchases": 0b1110,
}


def all_marts(rows: DataFrame, day, load_date: Column | None = None) -> DataFrame:
    """The four marts in one pass, as ``(mart, load_date, dim_value, row_count, amount)``.

    Rows are told apart by ``mart`` (from ``grouping_id``), never by NULL keys.
    ``rows`` may hold several days when ``load_date`` names a column to group
    by as well; then ``day`` is ignored.
    """
    date_cols = [] if load_date is None else [load_date.alias("load_date")]
    prepared = rows.select(
        *date_cols,
        *_GROUPING_COLUMNS,
        F.col("purchase_amount").isNotNull().cast("int").alias("_priced"),
        F.when(F.col("name_link").isNotNull(), parse_amount(F.col("purchase_amount"))).alias("_amount"),
    )
    keys = ["load_date"] if load_date is not None else []
    sets = [[*keys, dim] for dim in (MART_DIMENSIONS[m] for m in _MART_OF_SET)]
    grouped = prepared.groupingSets(sets, *keys, *_GROUPING_COLUMNS).agg(
        F.grouping_id(*keys, *_GROUPING_COLUMNS).alias("_set"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_priced").alias("_priced"),
        F.sum("_amount").alias("_amount"),
    )
    mart = F.lit(None).cast("string")
    dim_value = F.lit(None).cast("string")
    for name, bits in _MART_OF_SET.items():
        mart = F.when(F.col("_set") == bits, F.lit(name)).otherwise(mart)
        dim_value = F.when(F.col("_set") == bits, F.col(MART_DIMENSIONS[name])).otherwise(dim_value)
    is_purchases = F.col("mart") == PURCHASES_MART
    return (
        grouped.select("*", mart.alias("mart"), dim_value.alias("dim_value"))
        .where(~(is_purchases & F.col("dim_value").isNull()))
        .select(
            "mart",
            (F.col("load_date") if load_date is not None else day_literal(day)).alias("load_date"),
            "dim_value",
            F.when(is_purchases, F.col("_priced")).otherwise(F.col("_rows")).cast("long").alias("row_count"),
            F.when(is_purchases, money_total(F.col("_amount"))).cast("double").alias("amount"),
        )
    )


def conform_marts(marts: DataFrame) -> DataFrame:
    """Shape mart rows to the publishing tables: 32-bit counts, double totals,
    NULL dimension stored as ''.  A '' value and a NULL merge into one row."""
    return (
        marts.withColumn("dim_value", F.coalesce(F.col("dim_value"), F.lit("")))
        .groupBy("mart", "load_date", "dim_value")
        .agg(F.sum("row_count").alias("row_count"), F.sum("amount").alias("amount"))
        .select(
            "mart", "load_date", "dim_value",
            F.col("row_count").cast("int").alias("row_count"),
            F.when(F.col("mart") == PURCHASES_MART, F.col("amount")).cast("double").alias("amount"),
        )
    )


def split_marts(marts: DataFrame) -> dict[str, DataFrame]:
    """One DataFrame per mart table, in the tables' column order."""
    out = {}
    for name in COUNT_MARTS:
        out[name] = marts.where(F.col("mart") == name).select(
            "load_date", F.col("dim_value").alias(MART_DIMENSIONS[name]),
            F.col("row_count").alias("users_amount"))
    out[PURCHASES_MART] = marts.where(F.col("mart") == PURCHASES_MART).select(
        "load_date", F.col("dim_value").alias("name_product"),
        F.col("row_count").alias("product_count"), F.col("amount").alias("product_amount"))
    return out


# ------------------------------------------------------------------ jobs

def _lake_and_day(spark: SparkSession, data_dir: str, day):
    lake = read_table(spark, data_dir, "lake_sessions")
    return lake, (latest_day(lake) if day is None else day_literal(day))


def device_mart_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Sessions per device on ``day`` (default: the newest lake day)."""
    lake, d = _lake_and_day(spark, data_dir, day)
    return device_mart(lake_day(lake, d), d)


def action_mart_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Sessions per action type on ``day`` (default: the newest lake day)."""
    lake, d = _lake_and_day(spark, data_dir, day)
    return action_mart(lake_day(lake, d), d)


def traffic_mart_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Sessions per traffic source on ``day`` (default: the newest lake day)."""
    lake, d = _lake_and_day(spark, data_dir, day)
    return traffic_mart(lake_day(lake, d), d)


def purchases_mart_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Priced sessions and their total per product on ``day``, totals of any size."""
    lake, d = _lake_and_day(spark, data_dir, day)
    return purchases_mart(lake_day(lake, d), d, overflow="widen")


def purchases_mart_zero_overflow_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The purchases mart with ten-digit overflow reported as 0."""
    lake, d = _lake_and_day(spark, data_dir, day)
    return purchases_mart(lake_day(lake, d), d, overflow="zero")


def purchases_mart_sql_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The purchases mart written in Spark SQL over the lake."""
    lake = read_table(spark, data_dir, "lake_sessions")
    day_sql = "(SELECT max(event_date) FROM {lake})" if day is None else f"DATE'{day}'"
    return spark.sql(PURCHASES_MART_SPARK_SQL.replace("{day}", day_sql), lake=lake)


def all_marts_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The four marts of ``day`` from one scan."""
    lake, d = _lake_and_day(spark, data_dir, day)
    return all_marts(lake_day(lake, d), d)


def conform_mart_rows_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The four marts of ``day`` shaped for the publishing tables."""
    lake, d = _lake_and_day(spark, data_dir, day)
    return conform_marts(all_marts(lake_day(lake, d), d))


# The purchases mart as Spark SQL over the day's rows.
PURCHASES_MART_SPARK_SQL = """
SELECT first(event_date) AS load_date,
       name_link AS name_product,
       count(purchase_amount) AS product_count,
       CAST(coalesce(sum(CASE WHEN trim(purchase_amount) RLIKE '^[+-]?[0-9]+(\\\\.[0-9]+)?$'
                              THEN try_cast(trim(purchase_amount) AS DECIMAL(38,2)) END),
                     CAST(0 AS DECIMAL(38,2))) AS DOUBLE) AS product_amount
FROM {lake}
WHERE event_date = {day} AND name_link IS NOT NULL
GROUP BY name_link
"""

# ------------------------------------------- expected results as DuckDB SQL
# Each statement states what its query returns over the tables as views, for
# the newest lake day.

_DAY = "(SELECT max(event_date) FROM lake_sessions)"
_AMOUNT = ("CASE WHEN regexp_full_match(trim(purchase_amount), '[+-]?[0-9]+(\\.[0-9]+)?') "
           "THEN TRY_CAST(trim(purchase_amount) AS DECIMAL(38,2)) END")

DEVICE_MART_SQL = f"""
SELECT event_date AS load_date, device, count(*) AS users_amount
FROM lake_sessions WHERE event_date = {_DAY} GROUP BY event_date, device
"""

ACTION_MART_SQL = f"""
SELECT event_date AS load_date, action_type, count(*) AS users_amount
FROM lake_sessions WHERE event_date = {_DAY} GROUP BY event_date, action_type
"""

TRAFFIC_MART_SQL = f"""
SELECT event_date AS load_date, traffic_source, count(*) AS users_amount
FROM lake_sessions WHERE event_date = {_DAY} GROUP BY event_date, traffic_source
"""

PURCHASES_MART_SQL = f"""
SELECT event_date AS load_date, name_link AS name_product,
       count(purchase_amount) AS product_count,
       CAST(coalesce(sum({_AMOUNT}), 0) AS DOUBLE) AS product_amount
FROM lake_sessions WHERE event_date = {_DAY} AND name_link IS NOT NULL
GROUP BY event_date, name_link
"""

PURCHASES_MART_ZERO_OVERFLOW_SQL = f"""
SELECT load_date, name_product, product_count,
       CAST(CASE WHEN abs(coalesce(t, 0)) < 100000000 THEN coalesce(t, 0) ELSE 0 END AS DOUBLE) AS product_amount
FROM (SELECT event_date AS load_date, name_link AS name_product,
             count(purchase_amount) AS product_count, sum({_AMOUNT}) AS t
      FROM lake_sessions WHERE event_date = {_DAY} AND name_link IS NOT NULL
      GROUP BY event_date, name_link)
"""

ALL_MARTS_SQL = f"""
WITH d AS (SELECT * FROM lake_sessions WHERE event_date = {_DAY})
SELECT 'data_mart_device' AS mart, event_date AS load_date, device AS dim_value,
       count(*) AS row_count, CAST(NULL AS DOUBLE) AS amount FROM d GROUP BY event_date, device
UNION ALL
SELECT 'data_mart_acton', event_date, action_type, count(*), NULL FROM d GROUP BY event_date, action_type
UNION ALL
SELECT 'data_mart_traffic', event_date, traffic_source, count(*), NULL FROM d GROUP BY event_date, traffic_source
UNION ALL
SELECT 'data_mart_purchases', event_date, name_link, count(purchase_amount),
       CAST(coalesce(sum({_AMOUNT}), 0) AS DOUBLE)
FROM d WHERE name_link IS NOT NULL GROUP BY event_date, name_link
"""

CONFORM_MART_ROWS_SQL = f"""
SELECT mart, load_date, coalesce(dim_value, '') AS dim_value,
       CAST(sum(row_count) AS INTEGER) AS row_count,
       CASE WHEN mart = 'data_mart_purchases' THEN CAST(sum(amount) AS DOUBLE) END AS amount
FROM ({ALL_MARTS_SQL})
GROUP BY mart, load_date, coalesce(dim_value, '')
"""
