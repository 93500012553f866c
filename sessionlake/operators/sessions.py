"""Analytics over generated session rows.

Per-visitor work must survive the anonymous visitor (user_id 0), who can own
a large share of all rows.  Aggregations fold it on the map side.  Jobs that
need each visitor's sessions in time order (visits, overlaps) cut every
visitor's timeline into fixed time chunks: each chunk is ordered on its own,
and what a chunk needs from earlier chunks (the latest end so far, the number
of visits so far) comes from a small per-chunk summary, so no task ever holds
one visitor's whole history.  Chunks are ten minutes by default: an
ordinary visitor has about one session per chunk whatever the size, while
the hot visitor's largest task shrinks with the chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.functions.values import seconds_between, utc_date
from sessionlake.schemas import BATCH_SCHEMA
from sessionlake.session import shared_root
from sessionlake.sources.tables import read_table

BATCH_COLUMNS = [f.name for f in BATCH_SCHEMA.fields]
MICROS = 1_000_000


def price_stats(batches: DataFrame) -> DataFrame:
    """Per product: quotes, lowest, highest, mean and exact total."""
    p = F.col("purchase_amount")
    return (
        batches.where(F.col("name_link").isNotNull() & p.isNotNull())
        .groupBy("name_link")
        .agg(F.count(F.lit(1)).alias("quotes"), F.min(p).alias("min_price"), F.max(p).alias("max_price"),
             F.avg(p.cast("double")).alias("avg_price"), F.sum(p).cast("decimal(38,2)").alias("total"))
    )


def approx_quantiles(df: DataFrame, group: str, value: Column, probs: list[float], names: list[str],
                     count_name: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from fixed-size sketches (rank error 1/accuracy)."""
    q = F.percentile_approx(value, probs, accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return agg.select(group, count_name, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def _timed(batches: DataFrame) -> DataFrame:
    ok = (F.col("session_start").isNotNull() & F.col("session_end").isNotNull()
          & (F.col("session_end") >= F.col("session_start")))
    return batches.where(ok).withColumn("duration", seconds_between(F.col("session_start"), F.col("session_end")))


def approx_duration_quantiles(batches: DataFrame) -> DataFrame:
    return approx_quantiles(_timed(batches), "device", F.col("duration"), [0.5, 0.9, 0.99],
                            ["p50_seconds", "p90_seconds", "p99_seconds"], "sessions")


def approx_price_quantiles(batches: DataFrame) -> DataFrame:
    priced = batches.where(F.col("name_link").isNotNull() & F.col("purchase_amount").isNotNull())
    return approx_quantiles(priced, "name_link", F.col("purchase_amount").cast("double"),
                            [0.25, 0.5, 0.75, 0.95], ["p25", "p50", "p75", "p95"], "quotes")


def lower_median(df: DataFrame, group: str, value: str, width: float = 1.0) -> DataFrame:
    """Exact lower median (the value at position ceil(n/2)) of the non-null values per group.

    Equal values are counted where they are read.  Counts per range of
    ``width`` tell which range holds a group's median, and only the distinct
    values of that range are put in order.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", F.floor(F.col(value) / width)))
    running = Window.partitionBy(group).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_n")).select(
        F.col(group).alias("_group"), F.col("_range").alias("_held"), "_n",
        F.sum("_n").over(running.orderBy("_range")).alias("_upto"),
        F.ceil(F.sum("_n").over(Window.partitionBy(group)) / 2).alias("_middle"))
    place = F.col("_middle") - F.col("_upto") + F.col("_n")
    held = ranges.where(place.between(1, F.col("_n"))).select("_group", "_held", place.alias("_place"))
    inside = counts.join(held, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_held")))
    return (inside.withColumn("_upto", F.sum("_n").over(running.orderBy(value)))
            .where((F.col("_place") <= F.col("_upto")) & (F.col("_place") > F.col("_upto") - F.col("_n")))
            .select(group, F.col(value).alias("median")))


def duration_summary(batches: DataFrame) -> DataFrame:
    """Per device: sessions, shortest, longest, mean and lower median length."""
    timed = _timed(batches)
    stats = timed.groupBy("device").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("duration").alias("min_seconds"),
        F.max("duration").alias("max_seconds"), F.avg("duration").alias("avg_seconds"))
    med = lower_median(timed, "device", "duration").withColumnRenamed("device", "_device")
    return stats.join(med, F.col("device").eqNullSafe(F.col("_device"))).select(
        "device", "sessions", "min_seconds", "max_seconds", "avg_seconds",
        F.col("median").alias("median_seconds"))


def hourly_sessions(batches: DataFrame) -> DataFrame:
    """Sessions and priced sessions per start hour and traffic source."""
    return (
        batches.where(F.col("session_start").isNotNull())
        .groupBy(F.date_trunc("hour", "session_start").alias("hour"), "traffic_source")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count("purchase_amount").alias("priced"))
    )


def top_users(batches: DataFrame, k: int = 10) -> DataFrame:
    """Visitors with the most distinct sessions, ties at rank k kept.

    Ranks come from a histogram of session counts (one row per distinct
    count, a few hundred rows at most), not from a global sort of visitors.
    """
    counts = (batches.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count_distinct("session_id").alias("sessions")))
    hist = counts.groupBy("sessions").agg(F.count(F.lit(1)).alias("_users"))
    w = Window.orderBy(F.desc("sessions")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("sessions", (F.coalesce(F.sum("_users").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks.where(F.col("rank") <= k), "sessions").select("user_id", "sessions", "rank")


def activity_summary(batches: DataFrame) -> DataFrame:
    """Per visitor: first and last start, distinct sessions, total quoted value."""
    rows = batches.where(F.col("user_id").isNotNull()).distinct()
    return rows.groupBy("user_id").agg(
        F.min("session_start").alias("first_start"), F.max("session_start").alias("last_start"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.sum("purchase_amount"), F.lit(0)).cast("decimal(38,2)").alias("quoted"))


def returning_users(batches: DataFrame) -> DataFrame:
    """Per day: visitors, those seen on an earlier day, and new ones.

    Visitor-days are made distinct first, so the first-day window per visitor
    holds one row per active day, however many sessions the visitor has.
    """
    days = (batches.where(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
            .select("user_id", utc_date(F.col("session_start")).alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("user_id"))
    flagged = days.withColumn("_returning", F.col("day") > first)
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("_returning"), True)).alias("returning"),
    ).withColumn("new_users", F.col("users") - F.col("returning"))


def traffic_product_rollup(batches: DataFrame) -> DataFrame:
    """Sessions and quoted value by source and product, per source and overall."""
    agg = batches.rollup("traffic_source", "name_link").agg(
        F.grouping_id("traffic_source", "name_link").alias("_g"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("purchase_amount"), F.lit(0)).cast("decimal(38,2)").alias("quoted"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "traffic_source", "name_link", "sessions", "quoted")


# ------------------------------------------------------- ordered per visitor

def _distinct_sessions(batches: DataFrame) -> DataFrame:
    """Distinct rows with a key and a proper interval, as (user, session, start, end)."""
    ok = (F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
          & F.col("session_start").isNotNull() & F.col("session_end").isNotNull()
          & (F.col("session_end") >= F.col("session_start")))
    return batches.where(ok).distinct().select(
        "user_id", "session_id", F.unix_micros("session_start").alias("s"),
        F.unix_micros("session_end").alias("e"))


def _chunked(sessions: DataFrame, chunk_seconds: int) -> DataFrame:
    return sessions.withColumn("chunk", F.floor(F.col("s") / F.lit(chunk_seconds * MICROS)))


def visits(batches: DataFrame, gap_minutes: int = 30, chunk_seconds: int = 600) -> DataFrame:
    """Group each visitor's sessions into visits split by idle gaps.

    A session opens a new visit when it starts more than ``gap_minutes`` after
    the latest end among the visitor's earlier sessions (order: start, then
    session_id).  Sessions are ordered only within (visitor, time chunk);
    the latest end of all earlier chunks and the visit count of earlier
    chunks come from per-chunk summaries.
    """
    s = _chunked(_distinct_sessions(batches), chunk_seconds)
    by_user = Window.partitionBy("user_id").orderBy("chunk")
    earlier_chunks = by_user.rowsBetween(Window.unboundedPreceding, -1)
    carry = (s.groupBy("user_id", "chunk").agg(F.max("e").alias("chunk_end"))
             .withColumn("carry_end", F.max("chunk_end").over(earlier_chunks)))
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("s", "session_id", "e")
    before = F.greatest(F.max("e").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.col("carry_end"))
    gap = F.lit(gap_minutes * 60 * MICROS)
    # Hash on both keys explicitly: a join whose other side is partitioned by
    # visitor alone would otherwise hand the window one task per visitor.
    joined = s.join(carry.select("user_id", "chunk", "carry_end"), ["user_id", "chunk"]).repartition(
        "user_id", "chunk")
    flagged = (joined
               .withColumn("_new", (before.isNull() | (F.col("s") > before + gap)).cast("long"))
               .withColumn("_local", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))))
    # The summary (one row per visitor and chunk) leaves its window hashed by
    # visitor alone; rehash it so no join result hands the final aggregation
    # one visitor per task.
    offsets = (flagged.groupBy("user_id", "chunk").agg(F.sum("_new").alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier_chunks), F.lit(0)))
               .repartition("user_id", "chunk"))
    numbered = flagged.join(offsets.select("user_id", "chunk", "_offset"), ["user_id", "chunk"]).withColumn(
        "visit_no", (F.col("_offset") + F.col("_local")).cast("int"))
    return numbered.groupBy("user_id", "visit_no").agg(
        F.timestamp_micros(F.min("s")).alias("visit_start"),
        F.timestamp_micros(F.max("e")).alias("visit_end"),
        F.count(F.lit(1)).alias("sessions"))


def overlapping_sessions(batches: DataFrame, chunk_seconds: int = 600) -> DataFrame:
    """Per visitor, sessions whose interval overlaps another of theirs.

    Session x overlaps another exactly when (a) some session starting
    strictly earlier ends after x starts, (b) the next later start comes
    before x ends, or (c) another session with the same start exists and both
    have positive length.  (a) and (b) use running values within time chunks
    plus per-chunk summaries; (c) is a count per (visitor, start).
    """
    s = _chunked(_distinct_sessions(batches), chunk_seconds)
    by_user = Window.partitionBy("user_id").orderBy("chunk")
    summary = (s.groupBy("user_id", "chunk").agg(F.max("e").alias("_cmax"), F.min("s").alias("_cmin"))
               .withColumn("_carry_end", F.max("_cmax").over(by_user.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_next_chunk_start", F.lead("_cmin").over(by_user)))
    j = s.join(summary.select("user_id", "chunk", "_carry_end", "_next_chunk_start"),
               ["user_id", "chunk"]).repartition("user_id", "chunk")
    by_start = Window.partitionBy("user_id", "chunk").orderBy("s")
    earlier_end = F.greatest(F.max("e").over(by_start.rangeBetween(Window.unboundedPreceding, -1)),
                             F.col("_carry_end"))
    # Seen from the end, the later starts are a growing frame, which costs one pass.
    from_end = Window.partitionBy("user_id", "chunk").orderBy(F.desc("s"))
    later_start = F.least(F.min("s").over(from_end.rangeBetween(Window.unboundedPreceding, -1)),
                          F.col("_next_chunk_start"))
    # Sessions of positive length per (visitor, start), by an aggregation that
    # folds on the map side, so a large group of equal starts stays cheap.
    same_start = s.groupBy("user_id", "s").agg(F.sum((F.col("e") > F.col("s")).cast("int")).alias("_pos_here"))
    flagged = j.withColumn("_before", earlier_end).withColumn("_after", later_start) \
        .join(same_start, ["user_id", "s"])
    overlap = (
        (F.coalesce(F.col("_before") > F.col("s"), F.lit(False)))
        | (F.coalesce(F.col("_after") < F.col("e"), F.lit(False)))
        | ((F.col("e") > F.col("s")) & (F.col("_pos_here") >= 2))
    )
    per_user = flagged.withColumn("_o", overlap).groupBy("user_id").agg(
        F.count(F.when(F.col("_o"), True)).alias("overlapping"), F.count(F.lit(1)).alias("sessions"))
    return per_user.where(F.col("overlapping") > 0)


# --------------------------------------------------------- linked visitors

def identity_components(batches: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Connected groups of visitors that share a session id.

    The graph is visitors and session ids; only session ids seen with two or
    more visitors can link anyone, so the rest is dropped first.  Each round
    spreads the smallest visitor id reachable through one session to every
    visitor of that session (min-aggregations over session ids, then over
    visitors, never listing visitor pairs).  Most groups settle in two
    rounds; from the third round on every visitor also takes its label's
    own label (pointer jumping), which halves the distance to the smallest
    id, so long chains settle in a logarithmic number of rounds.  Labels
    only decrease, so a round that leaves their sum unchanged has changed
    none, and the loop runs until that happens.  Lineage is cut with
    checkpoints every few rounds.
    """
    pairs = (batches.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
             .select("user_id", "session_id").distinct())
    shared = pairs.groupBy("session_id").agg(F.count(F.lit(1)).alias("_u")).where("_u >= 2").select("session_id")
    edges = pairs.join(shared, "session_id").persist()
    labels = edges.select("user_id").distinct().withColumn("label", F.col("user_id")).persist()

    def label_sum(df):
        return df.select(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]

    # Round one always lowers a label when any session is shared, so there is
    # no need to sum the starting labels.
    total = None
    round_no = 0
    while True:
        round_no += 1
        by_session = edges.join(labels, "user_id").groupBy("session_id").agg(F.min("label").alias("slabel"))
        hop = edges.join(by_session, "session_id").groupBy("user_id").agg(F.min("slabel").alias("label"))
        before_jump = None
        if round_no >= 3:
            # Still changing after two rounds: a long path; jump along labels.
            before_jump = hop.persist()
            parent = hop.select(F.col("user_id").alias("label"), F.col("label").alias("_parent"))
            hop = hop.join(parent, "label", "left").select(
                "user_id", F.least("label", F.coalesce("_parent", "label")).alias("label"))
        new = hop.checkpoint() if round_no % checkpoint_every == 0 else hop.persist()
        new_total = label_sum(new)
        if before_jump is not None:
            before_jump.unpersist()
        labels.unpersist()
        labels = new
        if new_total is None or (round_no > 1 and new_total == total):
            break
        total = new_total
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, "label").select("user_id", F.col("label").alias("component"), "size")
    edges.unpersist()
    return out.where(F.col("size") >= 2)


# ------------------------------------------------------------------ jobs

def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_batches")


def price_stats_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes, lowest, highest, mean and total price per product."""
    return price_stats(_batches(spark, data_dir))


def approx_duration_quantiles_by_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile visit length per device."""
    return approx_duration_quantiles(_batches(spark, data_dir))


def approx_price_quantiles_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles and 95th percentile of prices per product."""
    return approx_price_quantiles(_batches(spark, data_dir))


def session_duration_by_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit length statistics per device with the exact lower median."""
    return duration_summary(_batches(spark, data_dir))


def hourly_sessions_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and priced sessions per start hour and traffic source."""
    return hourly_sessions(_batches(spark, data_dir))


def top_users_by_sessions_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Visitors with the most distinct sessions, ties at rank k kept."""
    return top_users(_batches(spark, data_dir), k)


def user_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: first and last start, sessions and quoted value."""
    return activity_summary(_batches(spark, data_dir))


def returning_users_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: visitors, those seen on an earlier day, and new ones."""
    return returning_users(_batches(spark, data_dir))


def traffic_product_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and value by source and product, with subtotals and a total."""
    return traffic_product_rollup(_batches(spark, data_dir))


def user_visit_sessionization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each visitor, split by 30 idle minutes."""
    return visits(_batches(spark, data_dir))


def overlapping_sessions_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with sessions overlapping another of theirs."""
    return overlapping_sessions(_batches(spark, data_dir))


def identity_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors linked through shared session ids, grouped."""
    shared_root(spark)
    return identity_components(_batches(spark, data_dir))


# ------------------------------------------- expected results as DuckDB SQL

PRICE_STATS_BY_PRODUCT_SQL = """
SELECT name_link, count(*) AS quotes, min(purchase_amount) AS min_price, max(purchase_amount) AS max_price,
       avg(CAST(purchase_amount AS DOUBLE)) AS avg_price, CAST(sum(purchase_amount) AS DECIMAL(38,2)) AS total
FROM session_batches WHERE name_link IS NOT NULL AND purchase_amount IS NOT NULL GROUP BY name_link
"""

SESSION_DURATION_BY_DEVICE_SQL = """
WITH t AS (SELECT device, (epoch_us(session_end) - epoch_us(session_start)) / 1000000.0 AS d
           FROM session_batches WHERE session_start IS NOT NULL AND session_end IS NOT NULL
             AND session_end >= session_start),
r AS (SELECT *, row_number() OVER (PARTITION BY device ORDER BY d) AS rn, count(*) OVER (PARTITION BY device) AS n FROM t)
SELECT device, any_value(n) AS sessions, min(d) AS min_seconds, max(d) AS max_seconds, avg(d) AS avg_seconds,
       max(d) FILTER (WHERE rn = ceil(n / 2.0)) AS median_seconds
FROM r GROUP BY device
"""

HOURLY_SESSIONS_BY_SOURCE_SQL = """
SELECT date_trunc('hour', session_start) AS hour, traffic_source, count(*) AS sessions,
       count(purchase_amount) AS priced
FROM session_batches WHERE session_start IS NOT NULL GROUP BY ALL
"""

TOP_USERS_BY_SESSIONS_SQL = """
WITH c AS (SELECT user_id, count(DISTINCT session_id) AS sessions FROM session_batches
           WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT user_id, sessions, CAST(rank() OVER (ORDER BY sessions DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM session_batches WHERE user_id IS NOT NULL)
SELECT user_id, min(session_start) AS first_start, max(session_start) AS last_start,
       count(DISTINCT session_id) AS sessions,
       CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(38,2)) AS quoted
FROM d GROUP BY user_id
"""

RETURNING_USERS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS day FROM session_batches
           WHERE user_id IS NOT NULL AND session_start IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d)
SELECT day, count(*) AS users, count(*) FILTER (WHERE day > first_day) AS returning,
       count(*) FILTER (WHERE day = first_day) AS new_users
FROM f GROUP BY day
"""

TRAFFIC_PRODUCT_ROLLUP_SQL = """
SELECT CAST(CASE grouping(traffic_source, name_link) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       traffic_source, name_link, count(*) AS sessions,
       CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(38,2)) AS quoted
FROM session_batches GROUP BY ROLLUP (traffic_source, name_link)
"""

USER_VISIT_SESSIONIZATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM session_batches
           WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND session_start IS NOT NULL
             AND session_end IS NOT NULL AND session_end >= session_start),
o AS (SELECT user_id, session_id, session_start, session_end,
             max(session_end) OVER (PARTITION BY user_id ORDER BY session_start, session_id, session_end
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM d),
n AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR session_start > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY session_start, session_id, session_end
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
      FROM o)
SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, min(session_start) AS visit_start,
       max(session_end) AS visit_end, count(*) AS sessions
FROM n GROUP BY user_id, visit_no
"""

OVERLAPPING_SESSIONS_BY_USER_SQL = """
WITH d AS (SELECT DISTINCT user_id, session_id, session_start, session_end, traffic_source, device,
                  name_link, action_type, purchase_amount, batch_id, row_no, generated_at
           FROM session_batches
           WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND session_start IS NOT NULL
             AND session_end IS NOT NULL AND session_end >= session_start),
k AS (SELECT row_number() OVER () AS id, * FROM d),
o AS (SELECT a.user_id, a.id, bool_or(b.id IS NOT NULL) AS hit
      FROM k a LEFT JOIN k b ON a.user_id = b.user_id AND a.id <> b.id
        AND a.session_start < b.session_end AND b.session_start < a.session_end
      GROUP BY a.user_id, a.id)
SELECT user_id, count(*) FILTER (WHERE hit) AS overlapping, count(*) AS sessions
FROM o GROUP BY user_id HAVING count(*) FILTER (WHERE hit) > 0
"""

IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT user_id, session_id FROM session_batches
                     WHERE user_id IS NOT NULL AND session_id IS NOT NULL),
e AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM p a JOIN p b USING (session_id)),
reach(u, v) AS (SELECT u, v FROM e UNION SELECT r.u, e.v FROM reach r JOIN e ON r.v = e.u),
comp AS (SELECT u AS user_id, min(v) AS component FROM reach GROUP BY u),
sz AS (SELECT component, count(*) AS size FROM comp GROUP BY component)
SELECT user_id, component, size FROM comp JOIN sz USING (component) WHERE size >= 2
"""
