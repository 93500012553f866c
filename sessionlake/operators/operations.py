"""Operations reports: the ingest run log, volume per stage, key reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.functions.envelope import encode_envelope, encode_key, with_identity
from sessionlake.functions.values import seconds_between, utc_date
from sessionlake.sources.tables import read_table

# Offsets that one task puts in order when matching messages to offset ranges.
OFFSET_CHUNK = 100_000


def run_stats(runs: DataFrame) -> DataFrame:
    """Per run day and partition: runs, failures, retries, messages read, longest run."""
    ok = F.col("status") == "success"
    return runs.groupBy("run_day", "partition").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "failed", True)).alias("failed"),
        F.count(F.when(F.col("status") == "running", True)).alias("running"),
        F.count(F.when(F.col("try_number") > 1, True)).alias("retries"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_read"))), F.lit(0)).cast("long").alias("rows_read"),
        F.max(F.when(F.col("finished_at").isNotNull(),
                     seconds_between(F.col("started_at"), F.col("finished_at")))).alias("max_seconds"),
    )


def offset_audit(runs: DataFrame, messages: DataFrame, chunk_offsets: int = OFFSET_CHUNK) -> DataFrame:
    """Runs of present offsets never read successfully, and runs read twice or more.

    Messages and the boundaries of the runs' ranges (+1 at a start, -1 at an
    end) are put in order within chunks of ``chunk_offsets`` offsets.  A chunk
    starts with the coverage that the chunks before it sum up to, and islands
    of equal kind that cross chunks are joined over their summaries.  Offsets
    without a message or boundary cost nothing, however wide a gap is.
    """
    ok = runs.where((F.col("status") == "success") & (F.col("from_offset") < F.col("until_offset")))
    bounds = [ok.select("topic", "partition", F.col(c).alias("offset"), F.lit(d).cast("long").alias("step"))
              for c, d in (("from_offset", 1), ("until_offset", -1))]
    place, chunk = ["topic", "partition"], F.floor(F.col("offset") / chunk_offsets).alias("chunk")
    steps = bounds[0].union(bounds[1]).groupBy(*place, chunk, "offset").agg(F.sum("step").alias("step"))
    before = Window.partitionBy(*place).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    present = messages.select(*place, chunk, "offset", F.lit(0).cast("long").alias("step"), F.lit(True).alias("present"))
    marks = (present.unionByName(steps.withColumn("present", F.lit(False)))
             .repartition(*place, "chunk").groupBy(*place, "chunk", "offset")
             .agg(F.sum("step").alias("step"), F.max("present").alias("present")))
    carried = (marks.groupBy(*place, "chunk").agg(F.sum("step").alias("step"))
               .withColumn("carried", F.coalesce(F.sum("step").over(before), F.lit(0))).drop("step"))
    in_chunk = Window.partitionBy(*place, "chunk").orderBy("offset")
    cover = F.col("carried") + F.sum("step").over(in_chunk)
    kind = F.when(F.col("cover") == 0, "unread").when(F.col("cover") >= 2, "reread").otherwise("ok")
    kinds = (marks.join(carried, [*place, "chunk"]).withColumn("cover", cover)
             .where("present").withColumn("kind", kind))
    parts = _islands(kinds, in_chunk).groupBy(*place, "chunk", "kind", "island").agg(
        F.min("offset").alias("offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"))
    whole = _islands(parts.drop("island"), Window.partitionBy(*place).orderBy("offset"))
    return (whole.where(F.col("kind") != "ok").groupBy(*place, "kind", "island")
            .agg(F.min("offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 F.sum("messages").alias("messages"))
            .drop("island"))


def _islands(rows: DataFrame, order) -> DataFrame:
    """Number the runs of rows of the same ``kind`` in a window's order."""
    starts = F.coalesce(F.lag("kind").over(order) != F.col("kind"), F.lit(True)).cast("int")
    return rows.withColumn("_start", starts).withColumn("island", F.sum("_start").over(order)).drop("_start")


def stage_counts(batches: DataFrame, messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Per day: generated rows, change messages and lake rows (repeats included)."""
    b = batches.groupBy(utc_date(F.col("generated_at")).alias("day")).agg(F.count(F.lit(1)).alias("batch_rows"))
    m = messages.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    lk = lake.groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("lake_rows"))
    j = b.join(m, "day", "full").join(lk, "day", "full")
    return j.where(F.col("day").isNotNull()).select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("batch_rows", "messages", "lake_rows")])


def source_topic_reconcile(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Per session day: generated keys, those seen in the change log, and the rest."""
    keys = (batches.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
                          & F.col("session_start").isNotNull())
            .groupBy("user_id", "session_id").agg(utc_date(F.min("session_start")).alias("day")))
    logged = (with_identity(messages).select(F.col("key_user_id").alias("user_id"),
                                            F.col("key_session_id").alias("session_id"))
              .distinct().withColumn("_seen", F.lit(True)))
    j = keys.join(logged, ["user_id", "session_id"], "left")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("batch_keys"), F.count("_seen").alias("in_log"),
    ).withColumn("missing", F.col("batch_keys") - F.col("in_log"))


def encode_changes(batches: DataFrame, op: str = "c") -> DataFrame:
    """Each batch row as a change message in the connector's envelope."""
    return batches.select("batch_id", "row_no", encode_key(F.col("user_id"), F.col("session_id")).alias("key"),
                          encode_envelope(batches, op).alias("value"))


# ------------------------------------------------------------------ jobs

def ingest_run_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report of ingest runs per partition."""
    return run_stats(read_table(spark, data_dir, "ingest_runs"))


def ingest_run_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges never read successfully, and ranges read twice or more."""
    return offset_audit(read_table(spark, data_dir, "ingest_runs"), read_table(spark, data_dir, "change_messages"))


def stage_counts_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: generated rows, change messages and lake rows."""
    return stage_counts(read_table(spark, data_dir, "session_batches"),
                        read_table(spark, data_dir, "change_messages"),
                        read_table(spark, data_dir, "lake_sessions"))


def source_topic_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session day: generated keys and those seen in the change log."""
    return source_topic_reconcile(read_table(spark, data_dir, "session_batches"),
                                  read_table(spark, data_dir, "change_messages"))


def encode_changes_job(spark: SparkSession, data_dir: str, op: str = "c") -> DataFrame:
    """Every batch row as a change message in the connector's envelope."""
    return encode_changes(read_table(spark, data_dir, "session_batches"), op)


# ------------------------------------------- expected results as DuckDB SQL

INGEST_RUN_STATS_SQL = """
SELECT run_day, "partition", count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running, count(*) FILTER (WHERE try_number > 1) AS retries,
       CAST(coalesce(sum(rows_read) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_read,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS max_seconds
FROM ingest_runs GROUP BY ALL
"""

INGEST_RUN_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM change_messages),
c AS (SELECT p.topic, p."partition", p."offset",
             count(r.run_id) AS cover
      FROM p LEFT JOIN ingest_runs r ON r.topic = p.topic AND r."partition" = p."partition"
        AND r.status = 'success' AND r.until_offset IS NOT NULL
        AND p."offset" >= r.from_offset AND p."offset" < r.until_offset
      GROUP BY ALL),
k AS (SELECT *, CASE WHEN cover = 0 THEN 'unread' WHEN cover >= 2 THEN 'reread' ELSE 'ok' END AS kind FROM c),
i AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset")
              - row_number() OVER (PARTITION BY topic, "partition", kind ORDER BY "offset") AS island FROM k)
SELECT topic, "partition", kind, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages
FROM i WHERE kind <> 'ok' GROUP BY topic, "partition", kind, island
"""

STAGE_COUNTS_BY_DAY_SQL = """
WITH b AS (SELECT CAST(generated_at AS DATE) AS day, count(*) AS batch_rows FROM session_batches GROUP BY 1),
m AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS messages FROM change_messages GROUP BY 1),
l AS (SELECT event_date AS day, count(*) AS lake_rows FROM lake_sessions GROUP BY 1)
SELECT day, coalesce(batch_rows, 0) AS batch_rows, coalesce(messages, 0) AS messages,
       coalesce(lake_rows, 0) AS lake_rows
FROM b FULL JOIN m USING (day) FULL JOIN l USING (day) WHERE day IS NOT NULL
"""

SOURCE_TOPIC_RECONCILE_SQL = """
WITH k AS (SELECT user_id, session_id, CAST(min(session_start) AS DATE) AS day FROM session_batches
           WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND session_start IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT json_extract(decode(key), '$.user_id')::BIGINT AS user_id,
             json_extract_string(decode(key), '$.session_id') AS session_id FROM change_messages)
SELECT day, count(*) AS batch_keys, count(l.user_id) AS in_log, count(*) - count(l.user_id) AS missing
FROM k LEFT JOIN l USING (user_id, session_id) GROUP BY day
"""
