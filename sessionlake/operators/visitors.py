"""What visitors do over time: attribution, open quotes, products in common, return visits.

Visitor 0 stands for all unknown visitors.  Every report first reduces each
visitor's rows to something whose size depends on the number of channels,
products or weeks alone, so no visitor's rows are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.sources.tables import read_table

KNOWN = "user_id is not null and user_id <> 0"


def quote_attribution(batches: DataFrame) -> DataFrame:
    """Price calculations by the channel that first brought the visitor and by their own channel."""
    rows = batches.distinct().where("user_id is not null and session_start is not null")
    quoted = F.col("action_type") == "calculation"
    by_source = rows.groupBy("user_id", F.col("traffic_source").alias("quote_source")).agg(
        F.min("session_start").alias("since"), F.count(F.when(quoted, True)).alias("calculations"),
        F.sum(F.when(quoted, F.col("purchase_amount"))).alias("quoted"))
    # The smallest text among channels of the same start; no channel comes last.
    first = F.min(F.struct("since", F.col("quote_source").isNull(), "quote_source"))["quote_source"]
    visitors = (by_source.where("user_id <> 0").groupBy("user_id")
                .agg(first.alias("first_source"), F.collect_list(F.struct("quote_source", "calculations", "quoted")).alias("own"))
                .select("first_source", F.inline("own")))
    unknown = by_source.where("user_id = 0").select(F.col("quote_source").alias("first_source"), "quote_source",
                                                    "calculations", "quoted")
    total = F.coalesce(F.sum("quoted"), F.lit(0)).cast("decimal(38,2)")
    return visitors.union(unknown).where("calculations > 0").groupBy("first_source", "quote_source").agg(
        F.sum("calculations").alias("calculations"), total.alias("quoted"))


def open_quotes(batches: DataFrame) -> DataFrame:
    """Each known visitor's latest quote per product that no later visit put into the cart."""
    rows = batches.where(KNOWN).where("name_link is not null and session_start is not null")
    quote = F.when((F.col("action_type") == "calculation") & F.col("purchase_amount").isNotNull(),
                   F.struct("session_start", "purchase_amount"))
    cart = F.when(F.col("action_type") == "add to cart", F.col("session_start"))
    last = rows.groupBy("user_id", "name_link").agg(F.max(quote).alias("quote"), F.max(cart).alias("cart"))
    return last.where("quote is not null and (cart is null or cart <= quote.session_start)").select(
        "user_id", "name_link", F.col("quote.session_start").alias("quoted_at"), "quote.purchase_amount")


def product_cross_sell(batches: DataFrame) -> DataFrame:
    """Pairs of products that the same visitors look at, and how much more often than chance.

    Visitors are counted by their set of products first, so pairs are made once
    for each different set.
    """
    sets = (batches.where(KNOWN).where("name_link is not null").groupBy("user_id")
            .agg(F.sort_array(F.collect_set("name_link")).alias("products"))
            .groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    single = sets.select("n", F.explode("products").alias("product")).groupBy("product").agg(F.sum("n").alias("visitors"))
    pairs = (sets.select("n", "products", F.posexplode("products").alias("at", "product_a"))
             .select("n", "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("visitors_both")))
    side = lambda x: single.select(F.col("product").alias(f"product_{x}"), F.col("visitors").alias(f"visitors_{x}"))
    everyone = sets.select(F.sum("n")).scalar()
    lift = F.col("visitors_both") * everyone / (F.col("visitors_a").cast("double") * F.col("visitors_b"))
    return pairs.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "visitors_a", "visitors_b", "visitors_both", lift.alias("lift"))


def retention_cohorts(batches: DataFrame) -> DataFrame:
    """Of the visitors first seen in a week, how many come back in each later week."""
    week = F.to_date(F.date_trunc("week", "session_start"))
    weeks = batches.where(KNOWN).where("session_start is not null").groupBy("user_id").agg(
        F.collect_set(week).alias("weeks"))
    seen = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
            .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("visitors")))
    # Every visitor is seen in the first week of their cohort.
    size = seen.where("week = cohort_week").select("cohort_week", F.col("visitors").alias("cohort_size"))
    return seen.join(size, "cohort_week").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_size",
        "visitors", (F.col("visitors") / F.col("cohort_size")).alias("retention"))


def quote_attribution_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price calculations by first and own channel."""
    return quote_attribution(read_table(spark, data_dir, "session_batches"))


def open_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that their visitors have not followed."""
    return open_quotes(read_table(spark, data_dir, "session_batches"))


def product_cross_sell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with visitors in common."""
    return product_cross_sell(read_table(spark, data_dir, "session_batches"))


def visitor_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits by weekly cohort."""
    return retention_cohorts(read_table(spark, data_dir, "session_batches"))


QUOTE_ATTRIBUTION_BY_SOURCE_SQL = """
WITH r AS (SELECT DISTINCT * FROM session_batches WHERE user_id IS NOT NULL AND session_start IS NOT NULL),
f AS (SELECT *, CASE WHEN user_id = 0 THEN traffic_source
                     ELSE first_value(traffic_source) OVER (PARTITION BY user_id
                            ORDER BY session_start, traffic_source NULLS LAST) END AS first_source FROM r)
SELECT first_source, traffic_source AS quote_source, count(*) AS calculations,
       CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(38,2)) AS quoted
FROM f WHERE action_type = 'calculation' GROUP BY ALL
"""

OPEN_QUOTES_SQL = """
WITH r AS (SELECT * FROM session_batches WHERE user_id <> 0 AND name_link IS NOT NULL AND session_start IS NOT NULL),
q AS (SELECT *, row_number() OVER (PARTITION BY user_id, name_link ORDER BY session_start DESC, purchase_amount DESC) AS n
      FROM r WHERE action_type = 'calculation' AND purchase_amount IS NOT NULL)
SELECT user_id, name_link, session_start AS quoted_at, purchase_amount FROM q
WHERE n = 1 AND NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = q.user_id AND r.name_link = q.name_link
                              AND r.action_type = 'add to cart' AND r.session_start > q.session_start)
"""

PRODUCT_CROSS_SELL_SQL = """
WITH v AS (SELECT DISTINCT user_id, name_link AS p FROM session_batches WHERE user_id <> 0 AND name_link IS NOT NULL),
s AS (SELECT p, count(*) AS n FROM v GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, any_value(x.n) AS visitors_a, any_value(y.n) AS visitors_b,
       count(*) AS visitors_both,
       count(*) * (SELECT count(DISTINCT user_id) FROM v) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM v a JOIN v b ON a.user_id = b.user_id AND a.p < b.p JOIN s x ON x.p = a.p JOIN s y ON y.p = b.p
GROUP BY a.p, b.p
"""

VISITOR_RETENTION_COHORTS_SQL = """
WITH v AS (SELECT DISTINCT user_id, CAST(date_trunc('week', session_start) AS DATE) AS week FROM session_batches
           WHERE user_id <> 0 AND session_start IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM v),
s AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS visitors,
       count(*) / cohort_size AS retention
FROM c JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
