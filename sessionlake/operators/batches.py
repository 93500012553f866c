"""Checks of the generated session batches against the source table's rules.

The source table is keyed by ``(user_id, session_id)`` and limits four text
columns; the site's own rules tie products, actions, prices and times
together.  Per-key work aggregates on the key: the anonymous visitor owns many
keys but each key holds only its own copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.schemas import REQUIRED_COLUMNS, SESSION_COLUMNS, TEXT_LIMITS
from sessionlake.sources.tables import read_table

KEY = ["user_id", "session_id"]


def violation_list() -> F.Column:
    """Alphabetical list of the source-table constraints a row breaks."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in REQUIRED_COLUMNS]
    checks += [F.when(F.length(c) > n, F.lit(f"{c}_too_long")) for c, n in TEXT_LIMITS.items()]
    return F.array_sort(F.array_compact(F.array(*checks)))


def constraint_violations(batches: DataFrame) -> DataFrame:
    """Batch rows the source table would refuse, with every broken rule."""
    return (
        batches.select("batch_id", "row_no", "user_id", "session_id", violation_list().alias("violations"))
        .where(F.size("violations") > 0)
    )


def duplicate_keys(batches: DataFrame) -> DataFrame:
    """Keys occurring in two or more rows, with copies and distinct contents."""
    return (
        batches.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("copies"),
             F.count_distinct(F.struct(*SESSION_COLUMNS)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


RULES = ["end_before_start", "product_on_short_visit", "action_without_product",
         "price_without_calculation", "price_out_of_band", "unknown_product"]


def rule_breaks(batches: DataFrame, products: DataFrame) -> DataFrame:
    """One row per batch row and broken site rule.

    The product catalogue is joined on the product name; Spark broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    cat = products.select(F.col("product").alias("_product"), "min_price", "max_price")
    joined = batches.join(cat, batches.name_link == cat._product, "left")
    micros = F.unix_micros("session_end") - F.unix_micros("session_start")
    price, action, link = F.col("purchase_amount"), F.col("action_type"), F.col("name_link")
    rules = F.array_compact(F.array(
        F.when(F.col("session_end") < F.col("session_start"), F.lit(RULES[0])),
        F.when(link.isNotNull() & (micros < 16_000_000), F.lit(RULES[1])),
        F.when(link.isNull() & (action != "view"), F.lit(RULES[2])),
        F.when(price.isNotNull() & (action != "calculation"), F.lit(RULES[3])),
        F.when((price < F.col("min_price")) | (price > F.col("max_price")), F.lit(RULES[4])),
        F.when(link.isNotNull() & F.col("_product").isNull(), F.lit(RULES[5])),
    ))
    return joined.select("batch_id", "row_no", F.explode(rules).alias("rule"))


# ------------------------------------------------------------------ jobs

def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_batches")


def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows the source table would refuse, with the broken rules."""
    return constraint_violations(_batches(spark, data_dir))


def duplicate_session_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring in several batch rows, with copies and versions."""
    return duplicate_keys(_batches(spark, data_dir))


def session_rule_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch row and broken site rule."""
    return rule_breaks(_batches(spark, data_dir), read_table(spark, data_dir, "product_lines"))


# ------------------------------------------- expected results as DuckDB SQL

CONSTRAINT_VIOLATIONS_SQL = """
WITH v AS (
  SELECT batch_id, row_no, user_id, session_id,
         list_sort(list_filter([
           CASE WHEN user_id IS NULL THEN 'user_id_null' END,
           CASE WHEN session_id IS NULL THEN 'session_id_null' END,
           CASE WHEN session_start IS NULL THEN 'session_start_null' END,
           CASE WHEN session_end IS NULL THEN 'session_end_null' END,
           CASE WHEN length(session_id) > 255 THEN 'session_id_too_long' END,
           CASE WHEN length(traffic_source) > 100 THEN 'traffic_source_too_long' END,
           CASE WHEN length(device) > 100 THEN 'device_too_long' END,
           CASE WHEN length(action_type) > 50 THEN 'action_type_too_long' END], lambda x: x IS NOT NULL)) AS violations
  FROM session_batches)
SELECT * FROM v WHERE len(violations) > 0
"""

DUPLICATE_SESSION_KEYS_SQL = """
SELECT user_id, session_id, count(*) AS copies,
       count(DISTINCT (user_id, session_id, traffic_source, session_start, session_end, device,
                       name_link, action_type, purchase_amount)) AS versions
FROM session_batches WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

SESSION_RULE_CHECKS_SQL = """
WITH j AS (SELECT b.*, p.product, p.min_price, p.max_price
           FROM session_batches b LEFT JOIN product_lines p ON b.name_link = p.product)
SELECT batch_id, row_no, 'end_before_start' AS rule FROM j WHERE session_end < session_start
UNION ALL SELECT batch_id, row_no, 'product_on_short_visit' FROM j
  WHERE name_link IS NOT NULL AND epoch_us(session_end) - epoch_us(session_start) < 16000000
UNION ALL SELECT batch_id, row_no, 'action_without_product' FROM j WHERE name_link IS NULL AND action_type <> 'view'
UNION ALL SELECT batch_id, row_no, 'price_without_calculation' FROM j
  WHERE purchase_amount IS NOT NULL AND action_type <> 'calculation'
UNION ALL SELECT batch_id, row_no, 'price_out_of_band' FROM j
  WHERE purchase_amount < min_price OR purchase_amount > max_price
UNION ALL SELECT batch_id, row_no, 'unknown_product' FROM j WHERE name_link IS NOT NULL AND product IS NULL
"""
