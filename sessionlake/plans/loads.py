"""Loading the source table from batches, and resuming the ingest from its log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.envelope import with_decoded
from sessionlake.functions.values import utc_date
from sessionlake.operators.batches import violation_list
from sessionlake.schemas import SESSION_COLUMNS, SESSION_SCHEMA
from sessionlake.session import shared_root
from sessionlake.sources.jdbc import source_table_load, table_snapshot_scan
from sessionlake.sources.lake import lake_write, read_partitioned

KEY = ["user_id", "session_id"]
ORIGIN = ["batch_id", "row_no"]
SOURCE_SCHEMA = T.StructType([*SESSION_SCHEMA.fields, T.StructField("batch_id", T.LongType()),
                              T.StructField("row_no", T.IntegerType()), T.StructField("row_hash", T.LongType())])
QUARANTINE_SCHEMA = ("batch_id long, row_no int, user_id long, session_id string, reasons array<string>, "
                     "row_hash long")


def counted_rows(batches: DataFrame) -> DataFrame:
    """Each distinct batch row once, with its copies, a hash and its broken constraints."""
    columns = [*ORIGIN, *SESSION_COLUMNS]
    return batches.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).select(
        "*", F.xxhash64(*SESSION_COLUMNS).alias("row_hash"), violation_list().alias("reasons"))


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Rows the source table accepts, taken in (batch_id, row_no) order.

    A row passing every constraint is accepted unless an earlier accepted row
    has its key, so exact repeats load once.  The first row per key comes
    from a min-aggregation, so each key is reduced where it is read.
    """
    order = [*ORIGIN, *[c for c in SESSION_COLUMNS if c not in KEY], "row_hash"]
    first = rows.where(F.size("reasons") == 0).groupBy(*KEY).agg(F.min(F.struct(*order)).alias("r"))
    return first.select(*[F.col(f.name) if f.name in KEY else F.col(f"r.{f.name}").alias(f.name)
                          for f in SOURCE_SCHEMA.fields])


def rejected_rows(rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every row that isn't the loaded one of its key, with ``n``, how often it is rejected.

    The reasons are the broken constraints, or 'duplicate_key'.
    """
    chosen = loaded.select(*KEY, *ORIGIN, "row_hash", F.lit(1).alias("_loaded"))
    valid = F.size("reasons") == 0
    good = rows.where(valid).join(chosen, [*KEY, *ORIGIN, "row_hash"], "left").withColumn(
        "reasons", F.array(F.lit("duplicate_key"))).withColumn("n", F.col("copies") - F.coalesce("_loaded", F.lit(0)))
    names = ["batch_id", "row_no", "user_id", "session_id", "reasons", "row_hash", "n"]
    return good.select(names).where("n > 0").union(rows.where(~valid).withColumn("n", F.col("copies")).select(names))


def session_batch_load(spark: SparkSession, batches: DataFrame, source_root: str, quarantine_root: str) -> DataFrame:
    """Append accepted rows to the source table, quarantine all others.

    Every row of ``batches`` ends up in one of the two.  Source rows keep their
    batch and row number, so that loading the same batches again adds nothing
    to either table, while another row with a known key is quarantined.
    """
    rows = counted_rows(batches)
    existing = read_partitioned(spark, source_root, SOURCE_SCHEMA)
    new = accepted_rows(rows).join(existing.select(*KEY), KEY, "left_anti")
    new.write.mode("append").parquet(source_root)
    rejected = rejected_rows(rows, read_partitioned(spark, source_root, SOURCE_SCHEMA))
    held = read_partitioned(spark, quarantine_root, QUARANTINE_SCHEMA).groupBy(
        *(F.col(c).alias(f"_{c}") for c in ("batch_id", "row_no", "reasons", "row_hash"))).agg(
        F.count(F.lit(1)).alias("_held"))
    same = [rejected[c].eqNullSafe(held[f"_{c}"]) for c in ("batch_id", "row_no", "reasons", "row_hash")]
    missing = F.col("n") - F.coalesce("_held", F.lit(0))
    (rejected.join(held, reduce(Column.__and__, same), "left").where(missing > 0)
     .withColumn("_again", F.explode(F.sequence(F.lit(1), missing)))
     .select("batch_id", "row_no", "user_id", "session_id", "reasons", "row_hash")
     .write.mode("append").parquet(quarantine_root))
    return read_partitioned(spark, source_root, SESSION_SCHEMA)


def database_load(spark: SparkSession, batches: DataFrame, url: str, table: str, **options) -> None:
    """Append accepted rows to a source table in a database, except keys that it has."""
    held = table_snapshot_scan(spark, url, table, **options).select(*KEY)
    new = accepted_rows(counted_rows(batches)).join(held, KEY, "left_anti")
    source_table_load(new.select(*SESSION_COLUMNS), url, table, **options)


def resume_points(runs: DataFrame) -> DataFrame:
    """Per topic partition, the end of the last successful read."""
    return (runs.where(F.col("status") == "success")
            .groupBy("topic", "partition").agg(F.max("until_offset").alias("resume_at")))


def collected_points(runs: DataFrame) -> dict[tuple[str, int], int]:
    """The resume points by topic and partition: one entry for each partition of the topics."""
    return {(r.topic, r.partition): r.resume_at for r in resume_points(runs).collect() if r.resume_at is not None}


def messages_after(messages: DataFrame, points: dict[tuple[str, int], int]) -> DataFrame:
    """Messages from each partition's offset in ``points`` on; all of a partition that isn't there.

    The offsets are literals, so a reader of files skips what lies before them.
    """
    known, later = F.lit(False), F.lit(False)
    for (topic, partition), offset in points.items():
        own = (F.col("topic") == topic) & (F.col("partition") == partition)
        known, later = known | own, later | (own & (F.col("offset") >= offset))
    return messages.where(later | ~known)


def ingest_resume(spark: SparkSession, messages: DataFrame, runs: DataFrame, lake_root: str,
                  runs_root: str, run_day=None) -> DataFrame:
    """Read only messages after each partition's last committed offset.

    The rows are appended to the lake and one new run per partition is
    recorded with its offset range.  The run is recorded only after the lake
    append has committed, so a failure in between makes the next run read
    the range again: delivery is at least once.  ``incremental_ingest`` in
    ``sessionlake.streaming.jobs`` is the exactly-once path.  ``messages`` may
    come from ``change_log_kafka`` with the same resume points, which reads
    nothing before them.
    """
    todo = messages_after(messages, collected_points(runs))
    shared_root(spark)
    # Rows and recorded offsets come from this one read, as messages may arrive meanwhile.
    read = with_decoded(todo).select("topic", "partition", "offset", "has_after", *SESSION_COLUMNS,
                                     utc_date(F.col("timestamp")).alias("event_date")).checkpoint()
    rows = read.where("has_after").drop("topic", "has_after")
    lake_write(rows.drop("partition", "offset"), lake_root, mode="append")
    started = F.current_timestamp()
    day = F.current_date() if run_day is None else F.lit(str(run_day)).cast("date")
    new_runs = read.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("rows_read"))
    next_id = runs.select(F.coalesce(F.max("run_id"), F.lit(0))).scalar()
    record = new_runs.select(
        (next_id + F.row_number().over(Window.orderBy("topic", "partition"))).cast("long").alias("run_id"),
        day.alias("run_day"), "topic", F.col("partition").cast("int"), "from_offset", "until_offset", "rows_read",
        F.lit("success").alias("status"), F.lit(1).alias("try_number"), started.alias("started_at"),
        started.alias("finished_at"))
    record.write.mode("append").parquet(runs_root)
    return rows
