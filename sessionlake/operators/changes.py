"""Operators over the change log.

Each message carries the key of one source row and an envelope with the
change.  Per-key work (current state, version history, deletes) groups or
windows by the key's ``(user_id, session_id)``: the anonymous visitor has
many sessions but each session is its own key, so no group is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.functions.envelope import (
    CHANGE_OPS, UPSERT_OPS, failure_reason, with_decoded, with_identity,
)
from sessionlake.functions.values import parse_instant, seconds_between, utc_date
from sessionlake.schemas import SESSION_COLUMNS, TEXT_COLUMNS
from sessionlake.session import work_dir
from sessionlake.sources.change_log import change_log_window
from sessionlake.sources.tables import read_table, stored

IDENTITY = ["key_user_id", "key_session_id"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: operation, row image, and empty/corrupt flags."""
    return with_decoded(messages).select(
        "partition", "offset", "op", "is_empty", "is_corrupt", *SESSION_COLUMNS)


def decode_failures(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read as intended, each with its first reason.

    Tombstones are normal and deletes (``after`` null) are not failures.
    """
    return (
        with_decoded(messages)
        .withColumn("reason", failure_reason())
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "timestamp", "reason", F.col("_text").alias("value_text"))
    )


def message_kind():
    return (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("valid_json"), F.lit("invalid"))
        .when(~F.col("has_payload"), F.lit("no_payload"))
        .otherwise(F.col("op"))
    )


def change_ops_daily(messages: DataFrame) -> DataFrame:
    """Messages per UTC day of message time and kind of change."""
    return (
        with_decoded(messages)
        .groupBy(utc_date(F.col("timestamp")).alias("day"), message_kind().alias("kind"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def _relevant(decoded: DataFrame) -> DataFrame:
    """Tombstones and readable envelopes of a known change kind."""
    change = F.col("valid_json") & F.col("has_payload") & F.col("op").isin(CHANGE_OPS)
    return decoded.where(F.col("value").isNull() | change)


STATE_COLUMNS = ["user_id", "session_id", *TEXT_COLUMNS[1:], "last_offset", "last_partition",
                 "last_timestamp", "deleted"]


def change_states(messages: DataFrame) -> DataFrame:
    """The latest relevant change of every key, as a state row.

    ``deleted`` marks a key whose latest change removes it (a delete, a
    tombstone, or an upsert without a row image); keeping such rows makes a
    later replay of older messages unable to bring the row back.
    """
    d = _relevant(with_identity(with_decoded(messages)))
    keeps = F.col("value").isNotNull() & F.col("op").isin(UPSERT_OPS) & F.col("has_after")
    fields = [F.col(c) for c in TEXT_COLUMNS[1:]]
    latest = F.max(F.struct(
        F.col("offset"), F.col("partition"), F.col("timestamp"), (~keeps).alias("deleted"), *fields,
    )).alias("s")
    return (
        d.groupBy(*IDENTITY).agg(latest)
        .select(
            F.col("key_user_id").alias("user_id"), F.col("key_session_id").alias("session_id"),
            *[F.col(f"s.{c}").alias(c) for c in TEXT_COLUMNS[1:]],
            F.col("s.offset").alias("last_offset"), F.col("s.partition").alias("last_partition"),
            F.col("s.timestamp").alias("last_timestamp"), F.col("s.deleted").alias("deleted"),
        )
    )


def removed_keys(messages: DataFrame) -> DataFrame:
    """user_id, session_id of the keys whose latest relevant change is a delete or a tombstone."""
    d = _relevant(with_identity(with_decoded(messages)))
    removes = F.col("value").isNull() | (F.col("op") == "d")
    last = d.groupBy(*IDENTITY).agg(F.max(F.struct("offset", "partition", removes.alias("removed"))).alias("last"))
    return last.where("last.removed").select(
        F.col("key_user_id").alias("user_id"), F.col("key_session_id").alias("session_id"))


def current_rows(states: DataFrame) -> DataFrame:
    """The live source table from state rows."""
    return states.where(~F.col("deleted")).select(
        "user_id", "session_id", *TEXT_COLUMNS[1:], "last_offset", "last_timestamp")


def change_history(messages: DataFrame, chunk_offsets: int = 10_000) -> DataFrame:
    """Every version of every key with its validity interval.

    A version is an upsert with a row image; deletes and tombstones end the
    current version; consecutive upserts with identical images (redeliveries,
    re-reads) merge into the earlier one.

    A key's messages are ordered within (key, chunk of ``chunk_offsets``
    offsets) only, so a key with a huge share of the log is spread over many
    tasks.  What a chunk needs from its neighbours (the last message before
    it, the first version boundary after it) comes from per-chunk summaries.
    """
    d = with_identity(with_decoded(messages))
    is_version = (F.col("valid_json") & F.col("has_payload") & F.col("op").isin(UPSERT_OPS)
                  & F.col("has_after"))
    is_end = F.col("value").isNull() | (F.col("valid_json") & F.col("has_payload") & (F.col("op") == "d"))
    # Read several times below, so the log is decoded once and written out.
    rel = stored(d.where(is_version | is_end).select(
        *IDENTITY, "partition", "offset", "timestamp", is_version.alias("is_version"),
        F.struct(*[F.col(c) for c in SESSION_COLUMNS]).alias("img"),
        F.floor(F.col("offset") / chunk_offsets).alias("chunk"),
    ), "relevant-changes").repartition(*IDENTITY, "chunk")
    by_key = Window.partitionBy(*IDENTITY).orderBy("chunk")
    # The last message of the previous non-empty chunk of the same key.
    carry = (rel.groupBy(*IDENTITY, "chunk")
             .agg(F.max(F.struct("offset", "partition", "is_version", "img")).alias("_last"))
             .withColumn("_carry", F.lag("_last").over(by_key))
             .select(*IDENTITY, "chunk", "_carry")
             .repartition(*IDENTITY, "chunk"))
    in_chunk = Window.partitionBy(*IDENTITY, "chunk").orderBy("offset", "partition")
    prev_version = F.coalesce(F.lag("is_version").over(in_chunk), F.col("_carry.is_version"))
    prev_img = F.when(F.lag("is_version").over(in_chunk).isNotNull(), F.lag("img").over(in_chunk)) \
        .otherwise(F.col("_carry.img"))
    same_as_prev = F.coalesce(prev_version, F.lit(False)) & prev_img.eqNullSafe(F.col("img"))
    marks = (rel.join(carry, [*IDENTITY, "chunk"])
             .withColumn("starts", F.col("is_version") & ~same_as_prev)
             .where(F.col("starts") | ~F.col("is_version"))
             .drop("_carry"))
    # The first boundary (version start, delete or tombstone) after each chunk.
    following = (marks.groupBy(*IDENTITY, "chunk")
                 .agg(F.min(F.struct("offset", "partition", "timestamp")).alias("_first"))
                 .withColumn("_next", F.lead("_first.timestamp").over(by_key))
                 .select(*IDENTITY, "chunk", "_next")
                 .repartition(*IDENTITY, "chunk"))
    versions = (marks.join(following, [*IDENTITY, "chunk"])
                .withColumn("valid_to", F.coalesce(F.lead("timestamp").over(in_chunk), F.col("_next")))
                .where("starts"))
    return versions.select(
        F.col("key_user_id").alias("user_id"), F.col("key_session_id").alias("session_id"),
        F.col("timestamp").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"img.{c}").alias(c) for c in TEXT_COLUMNS[1:]],
    )


def deleted_sessions(messages: DataFrame) -> DataFrame:
    """Keys whose latest change is a delete, when it happened, and whether a
    tombstone came after it."""
    d = with_identity(with_decoded(messages))
    change = F.col("valid_json") & F.col("has_payload") & F.col("op").isin(CHANGE_OPS)
    agg = d.groupBy(*IDENTITY).agg(
        F.max(F.when(change, F.struct("offset", "partition", "op", "timestamp"))).alias("last"),
        F.max(F.when(F.col("value").isNull(), F.col("offset"))).alias("last_tombstone"),
    )
    return agg.where(F.col("last.op") == "d").select(
        F.col("key_user_id").alias("user_id"), F.col("key_session_id").alias("session_id"),
        F.col("last.timestamp").alias("deleted_at"),
        F.coalesce(F.col("last_tombstone") > F.col("last.offset"), F.lit(False)).alias("tombstoned"),
    )


def redelivered(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once (equal key and value bytes).

    Values are grouped by their SHA-256 digest and length rather than by the
    bytes themselves, so the shuffle carries 40 bytes per message instead of
    the whole envelope.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("key", F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("n"))
        .agg(
            F.min(F.struct("offset", "partition")).alias("first"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("first.partition").alias("partition"), F.col("first.offset").alias("first_offset"),
                "last_offset", "copies")
    )


def frequent_users(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Visitors holding at least ``share`` of all messages (the hot keys).

    Counts are exact: a partial aggregation per task folds the hot visitor
    before the shuffle, so only one row per visitor and task moves.  The
    message total is a scalar subquery.
    """
    total = messages.select(F.count(F.lit(1))).scalar()
    counts = (with_identity(messages).groupBy("key_user_id")
              .agg(F.count(F.lit(1)).cast("double").alias("approx_messages")))
    return counts.where(F.col("approx_messages") >= F.lit(share) * total).select(
        F.col("key_user_id").alias("user_id"), "approx_messages",
        (F.col("approx_messages") / total).alias("share"))


def message_latency(messages: DataFrame) -> DataFrame:
    """How long after a session ended its insert message was written, per day."""
    d = with_decoded(messages)
    ended = parse_instant(F.col("session_end"))
    rows = d.where(F.col("has_payload") & (F.col("op") == "c")).select(
        ended.alias("ended"), "timestamp").where(F.col("ended").isNotNull())
    lag = seconds_between(F.col("ended"), F.col("timestamp"))
    return rows.groupBy(utc_date(F.col("ended")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(lag > 3600, True)).alias("late_1h"),
        F.count(F.when(lag > 86400, True)).alias("late_1d"),
        F.max(lag).alias("max_lag_seconds"),
    )


# ------------------------------------------------------------------ jobs

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_messages")


def change_log_scan_window_job(spark: SparkSession, data_dir: str, since=None, until=None) -> DataFrame:
    """The change log as a batch, whole or within ``[since, until)``."""
    return change_log_window(_messages(spark, data_dir), since, until)


def decode_change_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded, with empty and corrupt flags."""
    return decode_messages(_messages(spark, data_dir))


def message_decode_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable messages, written to a quarantine table apart from the lake."""
    root = f"{work_dir(spark, 'quarantine')}/messages"
    decode_failures(_messages(spark, data_dir)).write.parquet(root)
    return spark.read.schema(
        "partition int, offset long, timestamp timestamp, reason string, value_text string").parquet(root)


def change_ops_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC day and kind of change."""
    return change_ops_daily(_messages(spark, data_dir))


def session_change_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every key with its validity interval."""
    return change_history(_messages(spark, data_dir))


def deleted_sessions_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest change is a delete."""
    return deleted_sessions(_messages(spark, data_dir))


def redelivered_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return redelivered(_messages(spark, data_dir))


def frequent_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors holding at least 1% of all messages."""
    return frequent_users(_messages(spark, data_dir))


def message_latency_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late insert messages are written after their session ended."""
    return message_latency(_messages(spark, data_dir))


# ------------------------------------------- expected results as DuckDB SQL

# Messages with the envelope decoded the way the jobs decode it.
DECODED_SQL = """
WITH m AS (
  SELECT *, decode(value) AS t,
         json_extract(decode(key), '$.user_id')::BIGINT AS key_user_id,
         json_extract_string(decode(key), '$.session_id') AS key_session_id
  FROM change_messages),
v AS (SELECT *, coalesce(json_valid(t), false) AS valid_json FROM m),
j AS (SELECT *, CASE WHEN valid_json THEN t END AS jt FROM v),
p AS (SELECT *, coalesce(json_type(jt, '$.payload') = 'OBJECT', false) AS has_payload FROM j),
a AS (SELECT *, coalesce(json_type(jt, '$.payload.after') = 'OBJECT', false) AS has_after,
             json_type(jt, '$.payload.after.user_id') AS uid_type FROM p)
SELECT *,
  CASE WHEN has_payload THEN json_extract_string(jt, '$.payload.op') END AS op,
  NOT has_after AS is_empty,
  coalesce(has_after AND uid_type IS NOT NULL AND uid_type NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false) AS bad_field,
  CASE WHEN has_after AND uid_type IN ('BIGINT', 'UBIGINT') THEN json_extract(jt, '$.payload.after.user_id')::BIGINT END AS user_id,
  CASE WHEN has_after THEN json_extract_string(jt, '$.payload.after.session_id') END AS session_id,
  CASE WHEN has_after THEN json_extract_string(jt, '$.payload.after.traffic_source') END AS traffic_source,
  CASE WHEN has_after THEN json_extract_string(jt, '$.payload.after.session_start') END AS session_start,
  CASE WHEN has_after THEN json_extract_string(jt, '$.payload.after.session_end') END AS session_end,
  CASE WHEN has_after THEN json_extract_string(jt, '$.payload.after.device') END AS device,
  CASE WHEN has_after THEN json_extract_string(jt, '$.payload.after.name_link') END AS name_link,
  CASE WHEN has_after THEN json_extract_string(jt, '$.payload.after.action_type') END AS action_type,
  CASE WHEN has_after THEN json_extract_string(jt, '$.payload.after.purchase_amount') END AS purchase_amount
FROM a
"""

CHANGE_LOG_SCAN_WINDOW_SQL = "SELECT * FROM change_messages"

DECODE_CHANGE_MESSAGES_SQL = f"""
SELECT "partition", "offset", op, is_empty,
       value IS NOT NULL AND (NOT valid_json OR bad_field) AS is_corrupt,
       user_id, session_id, traffic_source, session_start, session_end, device, name_link,
       action_type, purchase_amount
FROM ({DECODED_SQL})
"""

MESSAGE_DECODE_FAILURES_SQL = f"""
SELECT "partition", "offset", "timestamp",
       CASE WHEN NOT valid_json THEN 'invalid_json' WHEN NOT has_payload THEN 'no_payload'
            ELSE 'bad_field' END AS reason,
       t AS value_text
FROM ({DECODED_SQL})
WHERE value IS NOT NULL AND (NOT valid_json OR NOT has_payload OR bad_field)
"""

CHANGE_OPS_DAILY_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day,
       CASE WHEN value IS NULL THEN 'tombstone' WHEN NOT valid_json THEN 'invalid'
            WHEN NOT has_payload THEN 'no_payload' ELSE op END AS kind,
       count(*) AS messages
FROM ({DECODED_SQL}) GROUP BY ALL
"""

RELEVANT_SQL = f"""
SELECT * FROM ({DECODED_SQL})
WHERE value IS NULL OR (valid_json AND has_payload AND op IN ('c', 'r', 'u', 'd'))
"""

CHANGE_LOG_CURRENT_STATE_SQL = f"""
WITH r AS ({RELEVANT_SQL}),
last AS (SELECT *, row_number() OVER (PARTITION BY key_user_id, key_session_id
                                      ORDER BY "offset" DESC, "partition" DESC) AS rn FROM r)
SELECT key_user_id AS user_id, key_session_id AS session_id, traffic_source, session_start,
       session_end, device, name_link, action_type, purchase_amount,
       "offset" AS last_offset, "timestamp" AS last_timestamp
FROM last WHERE rn = 1 AND value IS NOT NULL AND op IN ('c', 'r', 'u') AND has_after
"""

CURRENT_STATE_SQL = f"SELECT * EXCLUDE last_timestamp FROM ({CHANGE_LOG_CURRENT_STATE_SQL})"

SESSION_CHANGE_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, (valid_json AND has_payload AND op IN ('c','r','u') AND has_after) AS is_version,
         struct_pack(user_id, session_id, traffic_source, session_start, session_end, device,
                     name_link, action_type, purchase_amount) AS img
  FROM ({DECODED_SQL})
  WHERE value IS NULL OR (valid_json AND has_payload AND (op = 'd' OR (op IN ('c','r','u') AND has_after)))),
s AS (
  SELECT *, is_version AND NOT coalesce(
           lag(is_version) OVER w AND (lag(img) OVER w IS NOT DISTINCT FROM img), false) AS starts
  FROM r WINDOW w AS (PARTITION BY key_user_id, key_session_id ORDER BY "offset", "partition")),
k AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY key_user_id, key_session_id
                                    ORDER BY "offset", "partition") AS valid_to
  FROM s WHERE starts OR NOT is_version)
SELECT key_user_id AS user_id, key_session_id AS session_id, "timestamp" AS valid_from, valid_to,
       valid_to IS NULL AS is_current, traffic_source, session_start, session_end, device,
       name_link, action_type, purchase_amount
FROM k WHERE starts
"""

DELETED_SESSIONS_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({DECODED_SQL})),
c AS (SELECT key_user_id, key_session_id, arg_max(op, "offset") AS last_op,
             arg_max("timestamp", "offset") AS deleted_at, max("offset") AS last_offset
      FROM r WHERE valid_json AND has_payload AND op IN ('c','r','u','d')
      GROUP BY ALL),
t AS (SELECT key_user_id, key_session_id, max("offset") AS tomb FROM r WHERE value IS NULL GROUP BY ALL)
SELECT c.key_user_id AS user_id, c.key_session_id AS session_id, deleted_at,
       coalesce(t.tomb > c.last_offset, false) AS tombstoned
FROM c LEFT JOIN t USING (key_user_id, key_session_id)
WHERE last_op = 'd'
"""

REDELIVERED_MESSAGES_SQL = """
SELECT arg_min("partition", "offset") AS "partition", min("offset") AS first_offset,
       max("offset") AS last_offset, count(*) AS copies
FROM change_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2
"""

FREQUENT_USERS_SQL = """
WITH c AS (SELECT json_extract(decode(key), '$.user_id')::BIGINT AS user_id, count(*) AS n
           FROM change_messages GROUP BY 1),
t AS (SELECT count(*) AS total FROM change_messages)
SELECT user_id, CAST(n AS DOUBLE) AS approx_messages, n / total AS share
FROM c, t WHERE n >= 0.01 * total
"""

MESSAGE_LATENCY_BY_DAY_SQL = f"""
WITH r AS (
  SELECT "timestamp", TRY_CAST(session_end AS TIMESTAMPTZ) AS ended
  FROM ({DECODED_SQL}) WHERE has_payload AND op = 'c'),
l AS (SELECT CAST(ended AS DATE) AS day,
             (epoch_us("timestamp") - epoch_us(ended)) / 1000000.0 AS lag FROM r WHERE ended IS NOT NULL)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE lag > 3600) AS late_1h,
       count(*) FILTER (WHERE lag > 86400) AS late_1d, max(lag) AS max_lag_seconds
FROM l GROUP BY day
"""

