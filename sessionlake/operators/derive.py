"""Reproducible stand-in sessions drawn by the site's rules.

One session per key of an input table (here a batch row's
``(batch_id, row_no)``).  Every column is a pure function of the key through
``key_hash``, so the output does not depend on partitioning or retries and
scales with the input like any projection.  The product and its price band
come from the product catalogue; the product is chosen by its draw weight through
a lookup table with one row per possible draw value.  That table has
``DRAW_SCALE`` rows whatever the size of the data or the catalogue, so it is
broadcast, and no row is paired with every product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.functions.draws import key_hash, key_text, uniform_pick, weighted_pick
from sessionlake.sources.tables import read_table

# The site's value lists and weights (percent), as its generator draws them.
DEVICES = [("desktop", 40), ("mobil", 40), ("Tablet", 20)]
TRAFFIC_SOURCES = ["organic", "paid", "social", "email", "referral", "direct"]
ACTIONS = [("calculation", 60), ("view", 30), ("add to cart", 10)]
# A visit shorter than this many whole seconds shows no product page.
MIN_PRODUCT_SECONDS = 16
# Visits last 1 to 1,000 seconds, in milliseconds.
MIN_VISIT_MS, MAX_VISIT_MS = 1_000, 1_000_000

# Product draws are looked up by their slice of the range, then exactly.
DRAW_SLICES = 10_000


def session_ids(key: Column) -> tuple[Column, Column]:
    """A visitor id (100..500,000 times a factor in [0, 10), truncated) and an
    8-hex-digit session id."""
    user = ((F.lit(100) + F.pmod(key_hash("uid", key), F.lit(499_901)))
            * F.pmod(key_hash("mul", key), F.lit(10_000)) / F.lit(1000)).cast("long")
    return user, F.substring(F.md5(F.concat(F.lit("sid:"), key)), 1, 8)


def session_interval(key: Column, start: Column) -> tuple[Column, Column]:
    """Start and an end 1 to 1,000 seconds later (millisecond steps)."""
    ms = F.lit(MIN_VISIT_MS) + F.pmod(key_hash("dur", key), F.lit(MAX_VISIT_MS - MIN_VISIT_MS + 1))
    return start, F.timestamp_add("MILLISECOND", ms, start)


def product_lookup(products: DataFrame) -> DataFrame:
    """Each product's range [lo, hi) of draws in [0, 1), once per slice that it touches.

    Products take consecutive ranges in name order, as wide as their share of
    the draw weights, however small that is.
    """
    w = Window.orderBy("product")
    reach = products.where("draw_weight > 0").select(
        "product", "min_price", "max_price",
        F.sum("draw_weight").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_reach"))
    total = reach.select(F.max("_reach")).scalar()
    ranges = reach.select("product", "min_price", "max_price", (F.col("_reach") / total).alias("hi")).withColumn(
        "lo", F.coalesce(F.lag("hi").over(w), F.lit(0.0)))
    slice_of = lambda c: F.least(F.floor(F.col(c) * DRAW_SLICES), F.lit(DRAW_SLICES - 1))
    return ranges.withColumn("_slice", F.explode(F.sequence(slice_of("lo"), slice_of("hi"))))


def derive_sessions(keys: DataFrame, key_cols: list[str], start_col: str, products: DataFrame) -> DataFrame:
    """Sessions drawn for each distinct key of ``keys``.

    Rules: device by weight; traffic source uniform; a product (by catalogue
    weight) only for visits of at least 16 whole seconds; the action by
    weight when there is a product, else 'view'; a price uniform within the
    product's band, to the cent, only for a calculation.
    """
    base = keys.select(*key_cols, start_col).groupBy(*key_cols).agg(F.min(start_col).alias("_start"))
    k = key_text(*[F.col(c) for c in key_cols])
    user, sid = session_ids(k)
    start, end = session_interval(k, F.col("_start"))
    drawn = base.select(
        *key_cols, user.alias("user_id"), sid.alias("session_id"),
        uniform_pick(TRAFFIC_SOURCES, key_hash("src", k)).alias("traffic_source"),
        start.alias("session_start"), end.alias("session_end"),
        weighted_pick(DEVICES, key_hash("dev", k)).alias("device"),
        (F.pmod(key_hash("prd", k), F.lit(1 << 53)) / F.lit(float(1 << 53))).alias("_u"),
        weighted_pick(ACTIONS, key_hash("act", k)).alias("_action"),
        key_hash("amt", k).alias("_amt"),
    )
    drawn = drawn.withColumn("_slice", F.floor(F.col("_u") * DRAW_SLICES))
    ranges = product_lookup(products)
    joined = drawn.join(ranges, (drawn["_slice"] == ranges["_slice"]) & (F.col("_u") >= F.col("lo"))
                        & (F.col("_u") < F.col("hi")), "left")
    long_enough = (F.unix_millis("session_end") - F.unix_millis("session_start")) >= MIN_PRODUCT_SECONDS * 1000
    product = F.when(long_enough, F.col("product"))
    action = F.when(product.isNotNull(), F.col("_action")).otherwise(F.lit("view"))
    lo_cents = (F.col("min_price") * 100).cast("long")
    hi_cents = (F.col("max_price") * 100).cast("long")
    cents = lo_cents + F.pmod(F.col("_amt"), hi_cents - lo_cents + 1)
    price = F.when(action == "calculation", (cents / F.lit(100)).cast("decimal(18,2)"))
    return joined.select(
        *key_cols, "user_id", "session_id", "traffic_source", "session_start", "session_end", "device",
        product.alias("name_link"), action.alias("action_type"), price.alias("purchase_amount"))


def derive_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stand-in session per batch row key, started when its batch was made."""
    batches = read_table(spark, data_dir, "session_batches")
    return derive_sessions(batches, ["batch_id", "row_no"], "generated_at",
                           read_table(spark, data_dir, "product_lines"))
