"""Read the change log: Kafka in production, or files in Kafka's record layout."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.schemas import MESSAGE_SCHEMA
from sessionlake.session import ensure_utc


def _instant(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    return F.lit(str(value)).cast("timestamp")


def change_log_window(messages: DataFrame, since=None, until=None) -> DataFrame:
    """Messages with ``since <= timestamp < until``; a missing bound is open."""
    out = messages
    if since is not None:
        out = out.where(F.col("timestamp") >= _instant(since))
    if until is not None:
        out = out.where(F.col("timestamp") < _instant(until))
    return out


def change_log_files(spark: SparkSession, path: str, since=None, until=None) -> DataFrame:
    """Change-log files (Parquet, Kafka record layout), optionally windowed.

    The time bounds reach the Parquet reader as pushed filters, so row groups
    outside the window are skipped.
    """
    ensure_utc(spark)
    return change_log_window(spark.read.schema(MESSAGE_SCHEMA).parquet(path), since, until)


def _epoch_ms(value) -> int:
    if isinstance(value, (int, float)):
        return int(value)
    ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1000)


def kafka_options(bootstrap: str, topic: str, since=None, extra: dict | None = None,
                  offsets: dict[tuple[str, int], int] | None = None, partitions: int = 0) -> dict:
    """Reader options for one topic, from message time ``since`` when asked.

    Without bounds the whole retained topic is read (earliest to latest).
    ``since`` uses Kafka's timestamp lookup on every partition, so a day's read
    starts at that day's first offset; a partition without later messages gives
    none.  ``until`` is left to the exact filter on message time, because a
    message may have an earlier time than one before it.  Offsets that have
    expired since they were planned fail the read instead of being skipped.

    ``offsets`` starts each of the topic's ``partitions`` at its own offset, by
    (topic, partition); those not in it start at the earliest.
    """
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": topic, "failOnDataLoss": "true"}
    if offsets is not None:
        # -2 is the earliest offset.
        count = max([partitions, *(p + 1 for t, p in offsets if t == topic)])
        opts["startingOffsets"] = json.dumps({topic: {str(p): offsets.get((topic, p), -2) for p in range(count)}})
    elif since is None:
        opts["startingOffsets"] = "earliest"
    else:
        opts["startingTimestamp"] = str(_epoch_ms(since))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    opts["endingOffsets"] = "latest"
    opts.update(extra or {})
    return opts


def change_log_kafka(spark: SparkSession, bootstrap: str, topic: str, since=None, until=None,
                     extra: dict | None = None, offsets: dict[tuple[str, int], int] | None = None,
                     partitions: int = 0) -> DataFrame:
    """Batch read of a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.read.format("kafka").options(**kafka_options(bootstrap, topic, since, extra, offsets, partitions))
    return change_log_window(reader.load(), since, until)
