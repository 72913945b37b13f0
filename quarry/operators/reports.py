"""Report operators: filters, top-k, summaries, frequencies and joins.

Each is a small composition of DataFrame operations, written so that Catalyst
gets the plan it wants:

* top-k keeps the sort and the limit adjacent, which plans as
  ``TakeOrderedAndProject`` (a per-partition top-k, then one small merge);
* aggregates are plain ``groupBy``/``agg`` so partial aggregation runs before
  the shuffle and a hot group costs one row per partition, not all its rows;
* joins that only feed an aggregate are pre-aggregated on both sides first,
  so a title sold a million times never fans out against its catalogue rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (all rows if fewer)."""
    return df.orderBy(*order_by).limit(k)


def filter_expression(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where a caller-written predicate is true; null counts as false."""
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(condition)


def numeric_summary(df: DataFrame, column: str, names: tuple[str, str, str, str]) -> DataFrame:
    """One row: sum, min, max and mean of ``column`` over non-null values (all null if none)."""
    c = F.col(column).cast("double")
    total, low, high, mean = names
    return df.agg(
        F.sum(c).alias(total), F.min(c).alias(low), F.max(c).alias(high), F.avg(c).alias(mean)
    )


def frequency_rows(df: DataFrame, column: str, key_name: str, count_name: str) -> DataFrame:
    """Rows per value of ``column``; the null value is one group counting its rows."""
    return df.groupBy(F.col(column).alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))


def frequency_values(df: DataFrame, column: str, key_name: str, count_name: str) -> DataFrame:
    """Non-null values per value of ``column``; a null group therefore reports 0."""
    return df.groupBy(F.col(column).alias(key_name)).agg(F.count(F.col(column)).alias(count_name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` once, a missing (null) value included."""
    return df.select(column).distinct()


def grouped_summary(df: DataFrame, group: str, measure: str, prefix: str) -> DataFrame:
    """Per group: sum, min, max and mean of non-null ``measure`` values and the row count."""
    m = F.col(measure).cast("double")
    return df.groupBy(group).agg(
        F.sum(m).alias(f"{prefix}_sum"),
        F.min(m).alias(f"{prefix}_min"),
        F.max(m).alias(f"{prefix}_max"),
        F.avg(m).alias(f"{prefix}_avg"),
        F.count(F.lit(1)).alias("row_count"),
    )


def filter_at_max(df: DataFrame, column: str) -> DataFrame:
    """All rows whose ``column`` equals its maximum, ties included.

    The maximum is an uncorrelated scalar subquery: one aggregate pass whose
    result is a single value, then a filter.
    """
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())


def join_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on ``key``: every pair of matching rows, nothing de-duplicated.

    A null key matches nothing.  A key that is hot on one side is split by
    AQE's skew-join handling at run time.
    """
    return left.join(right, key, "inner")


def pair_weighted_average(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    group: str,
    value: str,
    avg_name: str,
    count_name: str,
) -> DataFrame:
    """Average and count of non-null ``value`` over all (fact, dim) pairs with equal ``key``, per ``group``.

    Equivalent to joining every fact row to every dim row with the same key and
    aggregating by the dim's group, but the pairs are never built: facts are
    reduced to (sum, count) per key and dims to a multiplicity per (key,
    group), so each side shuffles at most one row per key per partition.
    Integer values are summed exactly before the single division.
    """
    fact_totals = facts.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(F.col(value)).alias("__sum"), F.count(F.col(value)).alias("__cnt")
    )
    dim_weights = dims.where(F.col(key).isNotNull()).groupBy(key, group).agg(
        F.count(F.lit(1)).alias("__mult")
    )
    return (
        fact_totals.join(dim_weights, key, "inner")
        .groupBy(group)
        .agg(
            # decimal keeps the weighted integer sum exact and free of overflow
            F.sum(F.col("__sum").cast("decimal(38,0)") * F.col("__mult")).alias("__total"),
            F.sum(F.col("__cnt") * F.col("__mult")).alias(count_name),
        )
        .select(
            group,
            F.when(F.col(count_name) > 0, F.col("__total").cast("double") / F.col(count_name)).alias(
                avg_name
            ),
            F.col(count_name).cast("bigint").alias(count_name),
        )
    )


def join_extremes(
    facts: DataFrame, dims: DataFrame, key: str, value: str
) -> DataFrame:
    """The smallest and largest non-null ``value`` among matched pairs, with the key of each.

    A pair exists whenever the fact's key occurs among the dims.  Facts are
    first reduced to their min and max per key (partial aggregation, so a
    hot key costs one row per partition), kept by a left-semi join on the
    dims' keys (no fan-out), and finished by one ``min``/``max`` of
    ``struct(value, key)``; ties go to the smallest key for the minimum and
    the largest key for the maximum.  Empty input gives one row of nulls.
    """
    per_key = (
        facts.where(F.col(value).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias("__min"), F.max(value).alias("__max"))
    )
    matched = per_key.join(dims.select(key).where(F.col(key).isNotNull()), key, "left_semi")
    return matched.agg(
        F.min(F.struct(F.col("__min").alias("v"), F.col(key).alias("k"))).alias("__lo"),
        F.max(F.struct(F.col("__max").alias("v"), F.col(key).alias("k"))).alias("__hi"),
    )


def join_dimension_average(
    facts: DataFrame,
    dims: DataFrame,
    fact_key: str,
    dim_key: str,
    dim_label: str,
    value: str,
    label_name: str,
    avg_name: str,
) -> DataFrame:
    """Mean of non-null ``value`` per dimension label, joining facts to the dimension.

    Facts are reduced to (sum, count) per key before the join, so the join and
    the final aggregate see one row per key.
    """
    per_key = facts.groupBy(fact_key).agg(
        F.sum(F.col(value)).alias("__sum"), F.count(F.col(value)).alias("__cnt")
    )
    joined = per_key.join(dims, per_key[fact_key] == dims[dim_key], "inner")
    totals = joined.groupBy(F.col(dim_label).alias(label_name)).agg(
        F.sum("__sum").alias("__total"), F.sum("__cnt").alias("__count")
    )
    return totals.select(
        label_name,
        F.when(F.col("__count") > 0, F.col("__total") / F.col("__count")).alias(avg_name),
    )
