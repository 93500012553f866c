"""Quarantine of unreadable change messages, and the replay of those that can be repaired.

The ingest lands readable messages in the lake and keeps the others whole, with
the reason.  Many still hold their session: the payload wrapper is missing, or
the row image's user_id isn't a number while the message key has it.  The
replay lands these in the lake together with the partition and offset they came
from, which ordinary lake readers don't see.  Rows and their origin are the same
files, so a replay that was stopped adds only what is missing when it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.envelope import decode_text_images, failure_reason, with_decoded, with_identity
from sessionlake.functions.values import utc_date
from sessionlake.operators.changes import DECODED_SQL
from sessionlake.schemas import LANDED_SCHEMA, MESSAGE_SCHEMA, ORIGIN, SESSION_COLUMNS, TEXT_COLUMNS
from sessionlake.session import work_dir
from sessionlake.sources.lake import lake_scan, lake_write, read_partitioned, write_partitioned
from sessionlake.sources.tables import read_table, stored

HELD_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("reason", T.StringType())])


def ingest_with_quarantine(messages: DataFrame, lake_root: str, quarantine_root: str) -> None:
    """Append readable messages to the lake and all others, whole, to the quarantine."""
    names = [f.name for f in MESSAGE_SCHEMA.fields]
    decoded = stored(with_decoded(messages).withColumn("reason", failure_reason()), "decoded-messages")
    decoded.where("reason is not null").select(*names, "reason").write.mode("append").parquet(quarantine_root)
    good = decoded.where("reason is null and has_after")
    lake_write(good.select(*SESSION_COLUMNS, utc_date(F.col("timestamp")).alias("event_date")), lake_root, mode="append")


def repaired_rows(held: DataFrame) -> DataFrame:
    """The sessions of quarantined messages that can be repaired, with partition and offset.

    The row image is payload.after, or the value's own after where there is no
    payload object; user_id comes from the message key.
    """
    text = F.col("value").cast("string")
    found = with_identity(held.withColumn("_images", decode_text_images(text)))
    image = F.when(F.col("reason") == "no_payload", F.col("_images.after")).when(
        F.col("reason") == "bad_field", F.col("_images.payload.after"))
    found = found.withColumn("_image", image).where("_image is not null and key_user_id is not null")
    return found.select(*ORIGIN, F.col("key_user_id").alias("user_id"), *(F.col(f"_image.{c}").alias(c) for c in TEXT_COLUMNS),
                        utc_date(F.col("timestamp")).alias("event_date"))


def replayed_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Lake rows that a replay has added, with their messages' partition and offset."""
    return lake_scan(spark, lake_root, LANDED_SCHEMA).where("offset is not null").select(LANDED_SCHEMA.names)


def open_quarantine(spark: SparkSession, quarantine_root: str, lake_root: str) -> DataFrame:
    """Quarantined messages that no replay has landed in the lake."""
    held = read_partitioned(spark, quarantine_root, HELD_SCHEMA)
    return held.join(replayed_rows(spark, lake_root).select(*ORIGIN), ORIGIN, "left_anti")


def replay_quarantine(spark: SparkSession, quarantine_root: str, lake_root: str) -> None:
    """Add what can be repaired to the lake days of its messages, each message once.

    What can't be repaired stays in the quarantine for a later attempt.
    """
    new = stored(repaired_rows(open_quarantine(spark, quarantine_root, lake_root)), "repaired-rows")
    write_partitioned(new, lake_root, ["event_date"], mode="append")


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change log with a quarantine, replay it, and return the repaired rows from the lake."""
    base = work_dir(spark, "quarantine-replay")
    ingest_with_quarantine(read_table(spark, data_dir, "change_messages"), f"{base}/lake", f"{base}/quarantine")
    replay_quarantine(spark, f"{base}/quarantine", f"{base}/lake")
    return replayed_rows(spark, f"{base}/lake")


_TEXTS = ",\n       ".join(f"json_extract_string(image, '$.{c}') AS {c}" for c in TEXT_COLUMNS)
QUARANTINE_REPLAY_SQL = f"""
WITH d AS (SELECT *, CASE WHEN NOT has_payload THEN json_extract(jt, '$.after')
                          WHEN bad_field THEN json_extract(jt, '$.payload.after') END AS image
           FROM ({DECODED_SQL}) WHERE value IS NOT NULL AND valid_json)
SELECT "partition", "offset", key_user_id AS user_id, {_TEXTS},
       CAST("timestamp" AS DATE) AS event_date
FROM d WHERE json_type(image) = 'OBJECT' AND key_user_id IS NOT NULL
"""
