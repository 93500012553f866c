"""Streaming jobs over the change log.

Every job keeps its progress in a checkpoint folder and can be stopped and
started again.  Sinks are Spark's file sink (exactly once through its commit
log), ``foreachBatch`` writers that put each micro-batch's output under its
batch id and overwrite it there, or keyed tables, which keep the last change
of each key; either way a batch replayed after a restart replaces or repeats
its own effect instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sessionlake.functions.envelope import failure_reason, with_decoded
from sessionlake.functions.values import parse_amount, utc_date
from sessionlake.operators.changes import (
    CHANGE_LOG_CURRENT_STATE_SQL, DECODED_SQL, MESSAGE_DECODE_FAILURES_SQL, change_states, current_rows,
)
from sessionlake.plans.state import state_table
from sessionlake.schemas import LAKE_SCHEMA, MESSAGE_SCHEMA, SESSION_COLUMNS
from sessionlake.session import work_dir
from sessionlake.sources.keyed import KeyedTable
from sessionlake.sources.lake import path_exists
from sessionlake.streaming.source import table_stream

LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEDUPE_BUCKETS = 64   # of a topic partition; each is one group of the state store


def _run(query_builder, checkpoint: str, available_now: bool = True, wait: bool = True):
    """Start a stream with its checkpoint; with ``available_now`` drain what is
    there in as many micro-batches as the source allows, then stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now and wait:
        query.awaitTermination()
    return query


def lake_stream_rows(stream: DataFrame) -> DataFrame:
    """Row images of non-empty messages under the UTC day of message time."""
    d = with_decoded(stream)
    return d.where(F.col("has_after")).select(*SESSION_COLUMNS, utc_date(F.col("timestamp")).alias("event_date"))


def incremental_ingest(stream: DataFrame, lake_root: str, checkpoint: str, available_now: bool = True):
    """Drain the change log into its own lake folder, each message once."""
    rows = lake_stream_rows(stream)
    builder = rows.writeStream.format("parquet").partitionBy("event_date").outputMode("append").option(
        "path", lake_root)
    return _run(builder, checkpoint, available_now)


def read_stream_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows committed by the streaming file sink (its commit log decides)."""
    if not path_exists(spark, lake_root):
        return spark.createDataFrame([], LAKE_SCHEMA)
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_root).select(*LAKE_COLUMNS)


# ---------------------------------------------------------- hourly counts

def hourly_device_counts(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Counted messages per hourly window of message time and device.

    Without ``watermark`` no message is late: every window stays in the
    state store.  With one, messages older than the watermark are dropped
    and finished windows leave the state.
    """
    d = with_decoded(stream).where(F.col("has_after"))
    if watermark:
        d = d.withWatermark("timestamp", watermark)
    agg = d.groupBy(F.window("timestamp", "1 hour").alias("w"), "device").agg(F.count(F.lit(1)).alias("sessions"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "device", "sessions")


def _changed_rows_writer(table: KeyedTable):
    """foreachBatch writer for update-mode results: the rows that a batch changed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.withColumn("batch", F.lit(batch_id).cast("long")))
    return write


def hourly_table(root: str) -> KeyedTable:
    """Hourly device counts; ``batch`` is the micro-batch of the checkpoint that changed a row last."""
    return KeyedTable(root, "window_start timestamp, window_end timestamp, device string, sessions long, batch long",
                      ("window_start", "device"), ("batch",))


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return hourly_table(root).rows(spark).drop("batch")


def streaming_hourly_counts(stream: DataFrame, root: str, checkpoint: str, watermark: str | None = None,
                            available_now: bool = True):
    """Keep the hourly device counts as a keyed table, updated per batch."""
    counts = hourly_device_counts(stream, watermark)
    builder = counts.writeStream.outputMode("update").foreachBatch(
        _changed_rows_writer(hourly_table(root)))
    return _run(builder, checkpoint, available_now)


# --------------------------------------------------- purchases by message day

def purchases_table(root: str) -> KeyedTable:
    """Purchases per message day and product; ``batch`` as in ``hourly_table``."""
    return KeyedTable(root, "day date, name_product string, product_count long, product_amount double, batch long",
                      ("day", "name_product"), ("batch",))


def read_purchases(spark: SparkSession, root: str) -> DataFrame:
    return purchases_table(root).rows(spark).drop("batch")


def purchases_by_day(stream: DataFrame) -> DataFrame:
    """Running purchases mart per message day and product."""
    d = with_decoded(stream).where(F.col("has_after") & F.col("name_link").isNotNull())
    agg = d.groupBy(utc_date(F.col("timestamp")).alias("day"), F.col("name_link").alias("name_product")).agg(
        F.count("purchase_amount").alias("product_count"),
        F.sum(parse_amount(F.col("purchase_amount"))).alias("_total"))
    return agg.select("day", "name_product", "product_count",
                      F.coalesce(F.col("_total"), F.lit(0).cast("decimal(38,2)")).cast("double").alias("product_amount"))


def streaming_purchases(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    builder = purchases_by_day(stream).writeStream.outputMode("update").foreachBatch(
        _changed_rows_writer(purchases_table(root)))
    return _run(builder, checkpoint, available_now)


# ---------------------------------------------------------- current state

def streaming_current_state(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                            wait: bool = True):
    """Merge every micro-batch of changes into the keyed table at ``root``.

    The merge keeps the latest offset per key, so a batch replayed after a
    restart merges to the same table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        state_table(root).append(change_states(batch))

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now, wait)


def compacted_current_state(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> int:
    """Drain the stream into the keyed table and compact it meanwhile, whenever its changes outgrow it.

    Returns how often the table was compacted before the stream had ended.
    """
    table, runs = state_table(root), 0
    query = streaming_current_state(stream, root, checkpoint, wait=False)
    while not query.awaitTermination(1):
        if table.outgrown(spark):
            runs += table.compact(spark)
    table.compact(spark)
    table.clear_compacted(spark)
    return runs


def read_current_state(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(state_table(root).rows(spark)).drop("last_offset", "last_timestamp")


# ------------------------------------------------------------- deduplication

class FirstCopies(StatefulProcessor):
    """Passes a bucket's messages that no earlier batch had; their digests are the state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "digest binary", "offset long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("offset")
        passed = batch["value"].isna().to_numpy()
        for i in np.flatnonzero(~passed & ~batch["digest"].duplicated().to_numpy()):
            digest = (batch["digest"].iat[i],)
            if not self.seen.containsKey(digest):
                self.seen.updateValue(digest, (int(batch["offset"].iat[i]),))
                passed[i] = True
        yield batch.loc[passed, MESSAGE_SCHEMA.names]

    def close(self) -> None:
        pass


def streaming_dedupe(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Pass each distinct message once; tombstones always pass.

    A message is a copy when an earlier offset of its partition has equal key
    and value bytes.  Digests of what has passed are kept in Spark's state
    store, where a batch looks up its own messages only.
    """
    spark = stream.sparkSession
    digest = F.unhex(F.sha2(F.concat(F.sha2("key", 256), F.sha2("value", 256)), 256))
    bucket = F.pmod(F.xxhash64("key", "value"), F.lit(DEDUPE_BUCKETS))
    passed = (stream.withColumn("digest", digest).withColumn("bucket", bucket).groupBy("topic", "partition", "bucket")
              .transformWithStateInPandas(FirstCopies(), MESSAGE_SCHEMA, outputMode="append", timeMode="none"))
    before = spark.conf.get(STATE_STORE)
    # A query keeps the settings that it starts with.
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return _run(passed.writeStream.format("parquet").option("path", f"{root}/messages"), checkpoint, available_now)
    finally:
        spark.conf.set(STATE_STORE, before)


def read_deduped(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root}/messages"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder).select(*[f.name for f in MESSAGE_SCHEMA.fields])


# ---------------------------------------------------------------- quarantine

QUARANTINE_SCHEMA = "partition int, offset long, timestamp timestamp, reason string, value_text string"


def streaming_quarantine(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Good rows to the lake, unreadable messages to the quarantine, per batch.

    Tombstones go to neither.  Both outputs of a batch live under its batch
    id, so a replayed batch replaces them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        d = with_decoded(batch).withColumn("reason", failure_reason()).persist()
        good = d.where(F.col("reason").isNull() & F.col("has_after")).select(
            *SESSION_COLUMNS, utc_date(F.col("timestamp")).alias("event_date"))
        bad = d.where(F.col("reason").isNotNull()).select(
            "partition", "offset", "timestamp", "reason", F.col("_text").alias("value_text"))
        good.write.mode("overwrite").partitionBy("event_date").parquet(f"{root}/lake/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        d.unpersist()

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root}/quarantine"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(folder).select(
        *[c.split()[0] for c in QUARANTINE_SCHEMA.split(", ")])


# ------------------------------------------------------------------ jobs

def _stream_job_dirs(spark: SparkSession, name: str):
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def incremental_ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_job_dirs(spark, "stream-ingest")
    incremental_ingest(table_stream(spark, data_dir), out, ckpt)
    return read_stream_lake(spark, out)


def streaming_hourly_device_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_job_dirs(spark, "stream-hourly")
    streaming_hourly_counts(table_stream(spark, data_dir), out, ckpt)
    return read_hourly_counts(spark, out)


def streaming_purchases_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_job_dirs(spark, "stream-purchases")
    streaming_purchases(table_stream(spark, data_dir), out, ckpt)
    return read_purchases(spark, out)


def streaming_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_job_dirs(spark, "stream-state")
    streaming_current_state(table_stream(spark, data_dir), out, ckpt)
    return read_current_state(spark, out)


def streaming_dedupe_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_job_dirs(spark, "stream-dedupe")
    streaming_dedupe(table_stream(spark, data_dir), out, ckpt)
    return read_deduped(spark, out)


def streaming_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_job_dirs(spark, "stream-quarantine")
    streaming_quarantine(table_stream(spark, data_dir), out, ckpt)
    return read_quarantine(spark, out)


# ------------------------------------------- expected results as DuckDB SQL


INCREMENTAL_INGEST_STREAM_SQL = f"""
SELECT user_id, session_id, traffic_source, session_start, session_end, device, name_link, action_type,
       purchase_amount, CAST("timestamp" AS DATE) AS event_date
FROM ({DECODED_SQL}) WHERE has_after
"""

STREAMING_HOURLY_DEVICE_COUNTS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end, device, count(*) AS sessions
FROM ({DECODED_SQL}) WHERE has_after GROUP BY ALL
"""

STREAMING_PURCHASES_BY_DAY_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day, name_link AS name_product, count(purchase_amount) AS product_count,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(purchase_amount), '[+-]?[0-9]+(\\.[0-9]+)?')
                              THEN TRY_CAST(trim(purchase_amount) AS DECIMAL(38,2)) END), 0) AS DOUBLE) AS product_amount
FROM ({DECODED_SQL}) WHERE has_after AND name_link IS NOT NULL GROUP BY ALL
"""

STREAMING_CURRENT_STATE_SQL = f"""
SELECT user_id, session_id, traffic_source, session_start, session_end, device, name_link, action_type,
       purchase_amount
FROM ({CHANGE_LOG_CURRENT_STATE_SQL})
"""

STREAMING_DEDUPE_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM (SELECT *, min("offset") OVER (PARTITION BY "partition", key, value) AS first_offset FROM change_messages)
WHERE value IS NULL OR "offset" = first_offset
"""

STREAMING_QUARANTINE_SQL = MESSAGE_DECODE_FAILURES_SQL
