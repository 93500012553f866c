"""Checks of what was published and stored: mart tables against the lake, files per lake day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators.marts import all_marts
from sessionlake.schemas import PURCHASES_MART
from sessionlake.sources.rewrite import TARGET_BYTES, files_needed
from sessionlake.sources.tables import read_table

FIGURE = ["mart", "load_date", "dim_value"]


def publish_reconcile(published: DataFrame, lake: DataFrame) -> DataFrame:
    """Every figure found in the published marts or in the lake, and how the two compare.

    Published rows of one figure add up, repeats included.
    """
    dim = F.coalesce("dim_value", F.lit("")).alias("dim_value")
    sums = lambda rows, side: rows.groupBy("mart", "load_date", dim).agg(
        F.count(F.lit(1)).alias(f"{side}_rows"), F.sum("row_count").alias(f"{side}_count"),
        F.sum("amount").alias(f"{side}_amount"))
    both = sums(published, "published").join(
        sums(all_marts(lake, None, load_date=F.col("event_date")), "lake"), FIGURE, "full")
    or_zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    both = both.select(*FIGURE, "lake_rows", *map(or_zero, ("published_rows", "published_count", "lake_count")),
                       *(F.when(F.col("mart") == PURCHASES_MART, F.coalesce(a, F.lit(0.0))).alias(a)
                         for a in ("published_amount", "lake_amount")))
    near = F.abs(F.col("published_amount") - F.col("lake_amount")) < 0.005
    status = (F.when(F.col("published_rows") == 0, "missing").when(F.col("lake_rows").isNull(), "unexpected")
              .when(F.col("published_count") < F.col("lake_count"), "short")
              .when(F.col("published_count") > F.col("lake_count"), "over")
              .when((F.col("mart") != PURCHASES_MART) | near, "match").otherwise("amount"))
    return both.withColumn("status", status).drop("lake_rows")


def file_compaction_report(files: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Files and bytes per lake day, and the files that the day needs once rewritten."""
    rows = files.where(~F.col("path").rlike(r"(^|/)[_.]") | F.col("path").isNull())
    return rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")).withColumn(
        "files_after", files_needed(F.col("bytes"), target_bytes))


def mart_publish_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published mart figures against those of the lake."""
    return publish_reconcile(read_table(spark, data_dir, "published_marts"), read_table(spark, data_dir, "lake_sessions"))


def lake_file_compaction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake days by files and bytes, now and after a rewrite."""
    return file_compaction_report(read_table(spark, data_dir, "lake_files"))


_PRICE = ("CASE WHEN regexp_full_match(trim(purchase_amount), '[+-]?[0-9]+(\\.[0-9]+)?') "
          "THEN TRY_CAST(trim(purchase_amount) AS DECIMAL(38,2)) END")
MART_PUBLISH_RECONCILE_SQL = f"""
WITH p AS (SELECT mart, load_date, dim_value, count(*) AS n, sum(row_count) AS c, coalesce(sum(amount), 0) AS a
           FROM published_marts GROUP BY ALL),
l AS (SELECT 'data_mart_device' AS mart, event_date AS load_date, coalesce(device, '') AS dim_value, count(*) AS c, 0 AS a
      FROM lake_sessions GROUP BY ALL
      UNION ALL SELECT 'data_mart_acton', event_date, coalesce(action_type, ''), count(*), 0 FROM lake_sessions GROUP BY ALL
      UNION ALL SELECT 'data_mart_traffic', event_date, coalesce(traffic_source, ''), count(*), 0
      FROM lake_sessions GROUP BY ALL
      UNION ALL SELECT 'data_mart_purchases', event_date, name_link, count(purchase_amount), coalesce(sum({_PRICE}), 0)
      FROM lake_sessions WHERE name_link IS NOT NULL GROUP BY ALL),
b AS (SELECT mart, load_date, dim_value, coalesce(p.n, 0) AS published_rows,
             CAST(coalesce(p.c, 0) AS BIGINT) AS published_count, coalesce(l.c, 0) AS lake_count,
             CASE WHEN mart = 'data_mart_purchases' THEN CAST(coalesce(p.a, 0) AS DOUBLE) END AS published_amount,
             CASE WHEN mart = 'data_mart_purchases' THEN CAST(coalesce(l.a, 0) AS DOUBLE) END AS lake_amount,
             l.mart IS NOT NULL AS in_lake
      FROM p FULL JOIN l USING (mart, load_date, dim_value))
SELECT * EXCLUDE in_lake,
       CASE WHEN published_rows = 0 THEN 'missing' WHEN NOT in_lake THEN 'unexpected'
            WHEN published_count < lake_count THEN 'short' WHEN published_count > lake_count THEN 'over'
            WHEN published_amount IS NULL OR abs(published_amount - lake_amount) < 0.005 THEN 'match'
            ELSE 'amount' END AS status
FROM b
"""

LAKE_FILE_COMPACTION_REPORT_SQL = f"""
SELECT event_date, count(*) AS files, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(greatest(ceil(sum(bytes) / {TARGET_BYTES}), 1) AS BIGINT) AS files_after
FROM lake_files
WHERE len(list_filter(string_split(path, '/'), lambda x: x LIKE '\\_%' ESCAPE '\\' OR x LIKE '.%')) = 0
GROUP BY event_date
"""
