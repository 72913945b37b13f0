"""Files that hold one JSON array of flat objects.

Parsed with ``from_json`` against an explicit array-of-struct schema (values
read as text, whatever their JSON type), then exploded with the 0-based
position of each object.  The parse runs in the JVM, file by file in
parallel; no record passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _objects(keys: list[str], content_col: str) -> Column:
    schema = "array<struct<" + ",".join(f"`{k}`:string" for k in keys) + ">>"
    return F.from_json(F.col(content_col), schema)


def explode_json_array(
    files: DataFrame, keys: list[str], content_col: str = "content"
) -> DataFrame:
    """One row per object: the file's other columns, ``rec_idx`` and one text column per key.

    A key missing from an object gives null; values are kept as text.
    """
    keep = [c for c in files.columns if c != content_col]
    parsed = files.select(*keep, F.posexplode(_objects(keys, content_col)).alias("rec_idx", "rec"))
    return parsed.select(
        *keep,
        F.col("rec_idx").cast("bigint").alias("rec_idx"),
        *[F.col("rec").getField(k).alias(k) for k in keys],
    )


def unread_json_files(files: DataFrame, keys: list[str], content_col: str = "content") -> DataFrame:
    """The files that ``explode_json_array`` can't read: missing, empty or broken content."""
    return files.where(_objects(keys, content_col).isNull()).drop(content_col)
