"""Tables that operators write between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sessionlake.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the cluster's shared folder and read back.

    Later steps then survive the loss of executors without repeating this one.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
