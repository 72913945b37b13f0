"""Keep intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.workspace import new_run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    Later jobs then neither work it out again nor depend on the executors that
    did.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
