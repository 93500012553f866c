"""JDBC readers and writers for the source table and the mart tables.

Credentials and URLs are parameters; nothing is read from the environment.
The JDBC driver of the target database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, **extra) -> dict:
    opts = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 1000, connections: int = 1,
                **options) -> None:
    """Append rows in multi-row batches over at most ``connections`` connections."""
    opts = jdbc_options(url, table, batchsize=batch_size, numPartitions=connections, **options)
    df.write.format("jdbc").options(**opts).mode("append").save()


def mart_jdbc_write(marts: dict[str, DataFrame], url: str, batch_size: int = 100, **options) -> None:
    """Append each mart to the table of the same name (see ``split_marts``)."""
    for table, df in marts.items():
        jdbc_append(df, url, table, batch_size=batch_size, connections=1, **options)


def source_table_load(df: DataFrame, url: str, table: str, batch_size: int = 1000, **options) -> None:
    """Append accepted session rows to the source table."""
    jdbc_append(df, url, table, batch_size=batch_size, connections=4, **options)


def table_snapshot_scan(spark: SparkSession, url: str, table: str, split_column: str | None = None,
                        lower: int | None = None, upper: int | None = None, partitions: int = 8,
                        **options) -> DataFrame:
    """Read a table in ``partitions`` parallel ranges of ``split_column``.

    Bounds that are not given are the column's least and largest value.
    """
    opts = jdbc_options(url, table, **options)
    if split_column is not None:
        if lower is None or upper is None:
            ends = jdbc_options(url, f"(SELECT min({split_column}) AS lo, max({split_column}) AS hi FROM {table}) ends",
                                **options)
            least, largest = spark.read.format("jdbc").options(**ends).load().first()
            lower = (least or 0) if lower is None else lower
            upper = max((largest or 0) if upper is None else upper, lower + 1)
        opts.update(partitionColumn=split_column, lowerBound=str(lower), upperBound=str(upper),
                    numPartitions=str(partitions))
    return spark.read.format("jdbc").options(**opts).load()
