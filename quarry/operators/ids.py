"""Dense 1-based row ids in a given order, without funnelling rows into one task.

A global ``row_number()`` window would move every row to a single partition.
Instead the rows are range-partitioned on the (unique) order key and sorted
within each partition, and every row records its partition and its position
there.  That layout is checkpointed to reliable storage, because range bounds
come from sampling and must not change if a stage is recomputed after an
executor is lost.  The per-partition row counts (one number per partition, so
their size is bounded by the partition count, not by the data) give each
partition's offset, joined back to the rows as a broadcast table of that size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import checkpoint_dir

_PART = "__part"
_POS = "__pos"


def assign_dense_ids(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str = "id",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``order_by`` must be unique per row; ties would be numbered in an
    arbitrary order.  ``start`` is the current maximum id when continuing an
    existing table.  The result is ordered by id only within partitions.
    """
    numbered, _ = assign_dense_ids_with_count(df, order_by, id_col, start, num_partitions)
    return numbered


def assign_dense_ids_with_count(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str = "id",
    start: int = 0,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``assign_dense_ids`` that also returns the number of rows numbered."""
    checkpoint_dir(df.sparkSession)
    # Without an explicit count the range shuffle starts from
    # spark.sql.shuffle.partitions and AQE may coalesce small ranges; partition
    # ids and positions are taken after that, so they stay consistent.
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    laid_out = (
        ranged.sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + position in partition
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    # One row per non-empty partition: the collected list is bounded by the
    # partition count, never by the data.
    counts = dict(laid_out.groupBy(_PART).count().collect())
    offsets, running = [], int(start)
    for part in sorted(counts):
        offsets.append((part, running))
        running += counts[part]
    offset_table = df.sparkSession.createDataFrame(offsets, f"{_PART} int, __offset bigint")
    numbered = (
        laid_out.join(F.broadcast(offset_table), _PART)
        .withColumn(id_col, (F.col("__offset") + F.col(_POS) + 1).cast("bigint"))
        .drop(_PART, _POS, "__offset")
    )
    return numbered, running - int(start)


def running_offsets(
    df: DataFrame, order_by: list[str | Column], weight_col: str, offset_col: str = "offset"
) -> tuple[DataFrame, int]:
    """Add ``offset_col``: the sum of ``weight_col`` over all rows before each row.

    Rows are ordered by ``order_by`` (unique per row).  Returns the rows and
    the total weight.  The layout is the one of ``assign_dense_ids``: range
    partitions are checkpointed, per-partition totals (bounded by the
    partition count) give each partition's base, and a window inside each
    range partition adds the running sum within it.
    """
    checkpoint_dir(df.sparkSession)
    laid_out = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    totals = dict(laid_out.groupBy(_PART).agg(F.sum(weight_col)).collect())
    bases, running = [], 0
    for part in sorted(totals):
        bases.append((part, running))
        running += int(totals[part] or 0)
    base_table = df.sparkSession.createDataFrame(bases, f"{_PART} int, __base bigint")
    before = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    out = (
        laid_out.join(F.broadcast(base_table), _PART)
        .withColumn(
            offset_col,
            (F.col("__base") + F.coalesce(F.sum(weight_col).over(before), F.lit(0))).cast("bigint"),
        )
        .drop(_PART, _POS, "__base")
    )
    return out, running


def assign_ids_by_file(
    df: DataFrame,
    file_cols: list[str],
    position_col: str,
    id_col: str = "id",
    start: int = 0,
) -> tuple[DataFrame, int]:
    """Dense ids in (file, position) order for records that come from whole files.

    An id is ``start`` plus the record counts of all earlier files (a prefix
    sum over one row per file) plus the record's rank inside its file.  The
    rank is a window over one file's records, which is bounded by the size of
    that one file row, so no checkpoint of the records is needed.  Returns the
    records and how many were numbered.
    """
    per_file = df.groupBy(*file_cols).agg(F.count(F.lit(1)).alias("__records"))
    offsets, total = running_offsets(per_file, file_cols, "__records", "__file_offset")
    in_file = Window.partitionBy(*file_cols).orderBy(position_col)
    numbered = (
        df.join(offsets.select(*file_cols, "__file_offset"), file_cols)
        .withColumn(id_col, (F.lit(int(start)) + F.col("__file_offset") + F.row_number().over(in_file)).cast("bigint"))
        .drop("__file_offset")
    )
    return numbered, total
