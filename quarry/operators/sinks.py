"""Table writes and JSON exports.

Every write names its mode explicitly.  Tables are Parquet folders.  Exports
are UTF-8 text with non-ASCII letters written literally and nulls kept:

* ``export_json_records`` - one JSON object per row (JSON Lines), written in
  parallel by every task; right for results of any size;
* ``export_json_list`` - one JSON array document holding all rows in report
  order; only for results with a known small bound, such as a top-k;
* ``export_json_arrays`` - one positional JSON array per row, mixed types kept;
* ``export_json_object`` - a one-row result as one (possibly nested) object.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def create_table(spark, name: str, columns: list[tuple[str, str, str | None]], path: str) -> None:
    """Declare a Parquet table at ``path`` if it does not exist yet (idempotent).

    ``columns`` lists ``(name, type, default)``; ``default`` is a SQL literal
    such as ``'Unknown'`` or ``0``, or None.  Inserts that leave a column out
    get its default.
    """
    cols = ", ".join(
        f"`{c}` {t}" + (f" DEFAULT {d}" if d is not None else "") for c, t, d in columns
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{path}'")


def _insert(df: DataFrame, table: str, verb: str) -> None:
    spark = df.sparkSession
    view = f"insert_rows_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    try:
        spark.sql(f"INSERT {verb} {table} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to a declared table, matching columns by name; missing ones take defaults."""
    _insert(df, table, "INTO")


def replace_rows(df: DataFrame, table: str) -> None:
    """Replace all rows of a declared table by ``df``; missing columns take defaults."""
    _insert(df, table, "OVERWRITE")


def write_table(df: DataFrame, path: str, mode: str) -> None:
    """Write ``df`` as a Parquet table; ``mode`` is ``overwrite`` or ``append``."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    df.write.mode(mode).parquet(path)


def labelled(df: DataFrame, labels: dict[str, str] | None) -> DataFrame:
    """Select the columns, relabelled where ``labels`` maps a column to a label."""
    labels = labels or {}
    return df.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])


def json_object_lines(df: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """One ``line`` per row: a JSON object keyed by (relabelled) column name, nulls kept."""
    relabelled = labelled(df, labels)
    return relabelled.select(
        F.to_json(F.struct(*relabelled.columns), _KEEP_NULLS).alias("line")
    )


def json_array_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: a JSON array of the row's values in column order.

    Values are cast to ``variant`` so an array can mix text and numbers.
    """
    return df.select(
        F.to_json(F.array(*[F.col(c).cast("variant") for c in df.columns])).alias("line")
    )


def export_json_records(df: DataFrame, path: str, labels: dict[str, str] | None = None) -> None:
    """Write one JSON object per row as JSON Lines under ``path``."""
    json_object_lines(df, labels).write.mode("overwrite").text(path)


def export_json_arrays(df: DataFrame, path: str) -> None:
    """Write one positional JSON array per row as JSON Lines under ``path``."""
    json_array_lines(df).write.mode("overwrite").text(path)


def export_json_list(
    df: DataFrame, path: str, order_by: list[Column], labels: dict[str, str] | None = None
) -> None:
    """Write all rows as one JSON array of objects, in ``order_by`` order.

    The rows are gathered into one document, so this is only for bounded
    results (a top-k report); the bound is the caller's ``limit``.
    """
    relabelled = labelled(df.withColumn("__ord", F.row_number().over(Window.orderBy(*order_by))), labels)
    fields = [c for c in relabelled.columns if c != "__ord"]
    rows = F.array_sort(F.collect_list(F.struct(F.col("__ord"), F.struct(*fields).alias("r"))))
    doc = relabelled.agg(F.to_json(F.transform(rows, lambda x: x["r"]), _KEEP_NULLS).alias("doc"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def export_json_object(df: DataFrame, path: str, shape: Column) -> None:
    """Write a one-row result as one JSON object; ``shape`` is the struct to write."""
    df.select(F.to_json(shape, _KEEP_NULLS).alias("doc")).coalesce(1).write.mode("overwrite").text(path)
