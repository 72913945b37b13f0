"""Tables written one micro-batch at a time, safely under retries and restarts.

Structured Streaming runs a ``foreachBatch`` function at least once per
batch: after a failure the last batch is run again with the same id and the
same input files.  Each batch therefore writes its rows into the partition
``batch_id=<id>`` with dynamic partition overwrite, so a repeated batch
replaces its own output instead of appending it twice.  A batch records that
it finished in a small ``commits`` table, last of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of ``table`` with ``df``."""
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(table)
    )


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All partitions of ``table`` (with ``batch_id``); empty when nothing was written yet."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType())])
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


_COMMIT_SCHEMA = StructType([StructField("last_id", LongType())])


def mark_committed(spark: SparkSession, table: str, batch_id: int, last_id: int) -> None:
    """Record that ``batch_id`` is complete and the highest id it assigned.

    Repeated calls for the same batch replace the record.
    """
    write_batch(spark.createDataFrame([(int(last_id),)], _COMMIT_SCHEMA), f"{table}/_commits", batch_id)


def _commits_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    return read_batches(spark, f"{table}/_commits", _COMMIT_SCHEMA).where(F.col(BATCH_COL) < batch_id)


def last_committed_before(spark: SparkSession, table: str, batch_id: int) -> int | None:
    """The newest committed batch id below ``batch_id``, or None."""
    return _commits_before(spark, table, batch_id).agg(F.max(BATCH_COL)).first()[0]


def last_id_before(spark: SparkSession, table: str, batch_id: int) -> int:
    """The highest id assigned by committed batches below ``batch_id`` (0 when none).

    Read from the one-row-per-batch commit records, not from the table.
    """
    value = _commits_before(spark, table, batch_id).agg(F.max("last_id")).first()[0]
    return int(value or 0)


def committed(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of every committed batch, without the batch column."""
    commits = read_batches(spark, f"{table}/_commits", _COMMIT_SCHEMA).select(BATCH_COL)
    rows = read_batches(spark, table, schema)
    return rows.join(commits, BATCH_COL, "left_semi").drop(BATCH_COL)
