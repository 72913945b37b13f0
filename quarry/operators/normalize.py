"""Normalise wide records into a dimension table and keyed fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ids import assign_dense_ids


def dimension_ids(df: DataFrame, column: str, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """One row per distinct value of ``column`` (null included), numbered 1.. in value order.

    Values compare by code point and the null value comes first.  The
    distinct is a partial-aggregated shuffle; numbering uses range-partitioned
    dense ids, so no step gathers the dimension into one task.
    """
    values = df.select(F.col(column).alias(name_col)).distinct()
    numbered = assign_dense_ids(values, [F.col(name_col).asc_nulls_first()], id_col=id_col)
    return numbered.select(id_col, name_col)


def lookup_ids(
    facts: DataFrame,
    dimension: DataFrame,
    fact_col: str,
    id_col: str,
    name_col: str,
    out_col: str,
    strict: bool = False,
) -> DataFrame:
    """Add ``out_col``, the id of the dimension row whose name equals ``fact_col``.

    A missing name matches the missing name (null-safe equality).  A name
    with no dimension row gets a null id, or fails the job when ``strict``.
    """
    dim = dimension.select(F.col(id_col).alias(out_col), F.col(name_col).alias("__dim_name"))
    joined = facts.join(dim, facts[fact_col].eqNullSafe(dim["__dim_name"]), "left").drop("__dim_name")
    if strict:
        missing = F.raise_error(F.concat(F.lit(f"no {name_col} for {fact_col} '"), F.col(fact_col), F.lit("'")))
        joined = joined.withColumn(out_col, F.when(F.col(out_col).isNull(), missing).otherwise(F.col(out_col)))
    return joined
