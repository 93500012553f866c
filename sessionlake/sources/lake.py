"""The day-partitioned Parquet lake: ``<root>/event_date=YYYY-MM-DD/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.values import day_literal
from sessionlake.schemas import LAKE_SCHEMA
from sessionlake.session import ensure_utc

# Folders of rewrites in progress; readers of the lake pass over names that start with "_".
COPY_PREFIX = "_rewrite-"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_partitioned(spark: SparkSession, root: str, schema) -> DataFrame:
    """A partitioned Parquet table with a fixed schema; a missing root is empty."""
    ensure_utc(spark)
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def unfinished_copies(spark: SparkSession, root: str) -> list[str]:
    """Complete copies of lake days that have yet to replace them (see ``sources.rewrite``)."""
    copies = [f"{root}/{name}" for name in folder_names(spark, root) if name.startswith(COPY_PREFIX)]
    return [c for c in copies if path_exists(spark, f"{c}/days/_SUCCESS") and not path_exists(spark, f"{c}/_DONE")]


def copied_days(spark: SparkSession, copy: str) -> list:
    return [r.event_date for r in spark.read.schema("event_date date").parquet(f"{copy}/days").collect()]


def lake_scan(spark: SparkSession, root: str, schema=LAKE_SCHEMA) -> DataFrame:
    """All rows of the lake.  Days whose rewrite was stopped are read from its complete copy."""
    lake = read_partitioned(spark, root, schema)
    for copy in unfinished_copies(spark, root):
        own = F.coalesce(F.col("event_date").isin(copied_days(spark, copy)), F.lit(False))
        lake = lake.where(~own).unionByName(read_partitioned(spark, f"{copy}/rows", schema))
    return lake


def lake_day_scan(spark: SparkSession, root: str, day) -> DataFrame:
    """One ingest day with all ten columns; partition pruning reads one folder.

    A day with no folder gives an empty frame with the full schema.
    """
    return lake_scan(spark, root).where(F.col("event_date") == day_literal(day))


def write_partitioned(df: DataFrame, root: str, partition_by: list[str], mode: str = "replace",
                      sort_by: list[str] | None = None, cluster: bool = False,
                      replaced: list[str] | None = None) -> None:
    """Write Parquet partitioned by ``partition_by``.

    ``"replace"`` overwrites only the partitions present in ``df`` (dynamic
    partition overwrite); ``"append"`` adds files.  By default every task
    writes its own rows, so one large day is written by as many tasks as read
    it; ``cluster`` gathers each partition into one task first, meant for
    small tables such as marts whose files must be sorted.

    ``replaced`` names the partitions (``event_date=2024-03-12``) that the rows
    replace as a whole.  One that gets no rows is overwritten with none, after
    all others are written; without the list it would keep its old rows.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    out = df.repartition(*partition_by) if cluster else df
    if sort_by:
        # The writer needs rows ordered by the partition columns; leading with
        # them keeps the requested order inside each file instead of having
        # the writer re-sort by partition columns alone.
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.partitionBy(*partition_by)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    spark = df.sparkSession
    before = {p: set(folder_names(spark, f"{root}/{p}")) for p in replaced or []}
    writer.parquet(root)
    nothing = df.limit(0).drop(*partition_by)
    for partition, files in before.items():
        # A partition with new rows has new files only.
        if files & set(folder_names(spark, f"{root}/{partition}")) - {"_SUCCESS"}:
            nothing.write.mode("overwrite").parquet(f"{root}/{partition}")


def lake_write(df: DataFrame, root: str, mode: str = "replace", files_per_day: int | None = None,
               days: list | None = None) -> None:
    """Land lake rows; ``replace`` rewrites only the days present in ``df``.

    By default each task writes its own rows (no shuffle).  A backfill that
    spans many days can pass ``files_per_day``: rows are then hashed over
    that many writers per day, so each day gets that many evenly sized files
    instead of one small file from every input task.  ``days`` are replaced
    even if they get no rows.
    """
    if unfinished_copies(df.sparkSession, root):
        raise RuntimeError(f"a rewrite of {root} was stopped; run finish_rewrites of sessionlake.sources.rewrite first")
    rows = df.select(*[f.name for f in LAKE_SCHEMA.fields])
    if files_per_day:
        spread = F.pmod(F.xxhash64(*rows.columns), F.lit(files_per_day))
        rows = rows.repartition("event_date", spread)
    write_partitioned(rows, root, ["event_date"], mode, replaced=[f"event_date={day}" for day in days or []])
