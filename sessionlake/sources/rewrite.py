"""Rewrites of whole lake days that leave every day complete wherever they stop.

1. The days' new rows are written to a copy inside the lake, in a folder that
   readers pass over.
2. A list of the days is written last and makes the copy valid.  From then on
   ``lake_scan`` takes these days from the copy.
3. The days are replaced from the copy, which is marked as done and removed.

A stop during the first step leaves the old days in place.  After a later stop
readers use the copy until ``finish_rewrites`` or the next rewrite puts it in
place; other writes to the lake are refused until then.  Nothing else may write
to the days during a rewrite.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.schemas import LANDED_SCHEMA
from sessionlake.sources.lake import (
    COPY_PREFIX, copied_days, folder_names, lake_scan, read_partitioned, unfinished_copies, write_partitioned,
)

TARGET_BYTES = 128 << 20
# A day is worth a rewrite if it has more files than a tenth more bytes would need:
# the same rows take slightly other sizes in other files.
SLACK = 1.1


def day_files(spark: SparkSession, root: str) -> DataFrame:
    """event_date, files, bytes of every lake day, from the listing alone."""
    if not any(name.startswith("event_date=") for name in folder_names(spark, root)):
        return spark.createDataFrame([], "event_date date, files long, bytes long")
    listing = spark.read.format("binaryFile").load(root).select(F.col("event_date").cast("date"), "length")
    return listing.groupBy("event_date").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def files_needed(size, target_bytes: int):
    """How many files of ``target_bytes`` hold ``size`` bytes, at least one."""
    return F.greatest(F.ceil(size / F.lit(target_bytes)), F.lit(1)).cast("long")


def _in_files(rows: DataFrame, files: dict) -> DataFrame:
    """``rows`` dealt out so that each day is written as the number of files that ``files`` has for it."""
    plan, total = [], 0
    for day, n in files.items():
        plan.append((day, total, n))
        total += n
    if not plan:
        return rows
    days = rows.sparkSession.createDataFrame(plan, "event_date date, first int, files int")
    place = F.col("first") + F.pmod(F.xxhash64(*rows.columns), F.col("files")).cast("int")
    # One small row per day.
    return rows.join(F.broadcast(days), "event_date").withColumn("place", place).repartitionById(
        total, F.col("place")).select(*rows.columns)


def _put_in_place(spark: SparkSession, root: str, copy: str, target_bytes: int) -> None:
    """Replace the copied days and mark the copy as done."""
    days = copied_days(spark, copy)
    before = {r.event_date: r.files for r in day_files(spark, root).collect()}
    needed = day_files(spark, f"{copy}/rows").withColumn("files", files_needed(F.col("bytes"), target_bytes))
    files = {r.event_date: min(r.files, before.get(r.event_date) or r.files) for r in needed.collect()}
    rows = read_partitioned(spark, f"{copy}/rows", LANDED_SCHEMA)
    write_partitioned(_in_files(rows, files), root, ["event_date"], replaced=[f"event_date={d}" for d in days])
    done, fs = _path(spark, f"{copy}/_DONE")
    fs.create(done).close()


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finish_rewrites(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> None:
    """Put in place what stopped rewrites have left complete."""
    for copy in unfinished_copies(spark, root):
        _put_in_place(spark, root, copy, target_bytes)


def rewrite_days(spark: SparkSession, root: str, days: list, change: Callable[[DataFrame], DataFrame],
                 target_bytes: int = TARGET_BYTES) -> None:
    """Replace the rows of ``days`` by what ``change`` makes of them, in few files.

    The rows have the lake's columns and, where a row was repaired from a
    quarantined message, that message's partition and offset; ``change`` keeps them all.
    """
    if "_spark_metadata" in folder_names(spark, root):
        raise ValueError(f"{root} is written by a stream that keeps its own list of files; land its days in a lake first")
    finish_rewrites(spark, root, target_bytes)
    copy = f"{root}/{COPY_PREFIX}{uuid.uuid4().hex[:12]}"
    rows = change(lake_scan(spark, root, LANDED_SCHEMA).where(F.col("event_date").isin(days)))
    sizes = {r.event_date: r.files for r in day_files(spark, root).where(F.col("event_date").isin(days)).withColumn(
        "files", files_needed(F.col("bytes"), target_bytes)).collect()}
    write_partitioned(_in_files(rows, sizes), f"{copy}/rows", ["event_date"])
    spark.createDataFrame([(d,) for d in days], "event_date date").coalesce(1).write.parquet(f"{copy}/days")
    _put_in_place(spark, root, copy, target_bytes)
    made_here, fs = _path(spark, copy)
    fs.delete(made_here, True)
