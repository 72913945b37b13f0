"""Dense ids are 1..n in key order, whatever the partitioning, and continue from a start."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.ids import assign_dense_ids, assign_dense_ids_with_count, assign_ids_by_file, running_offsets
from quarry.operators.normalize import dimension_ids


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.tuples(st.sampled_from(["a", "b", "ё", "Z"]), st.integers(0, 10_000)), unique=True, max_size=60),
    partitions=st.integers(1, 7),
    start=st.integers(0, 50),
)
def test_dense_and_ordered(spark, keys, partitions, start):
    df = spark.createDataFrame(keys, "f string, pos bigint").repartition(3)
    numbered, count = assign_dense_ids_with_count(df, ["f", "pos"], start=start, num_partitions=partitions)
    got = [(r.f, r.pos) for r in numbered.orderBy("id").collect()]
    ids = sorted(r.id for r in numbered.collect())
    assert count == len(keys)
    assert ids == list(range(start + 1, start + len(keys) + 1))
    assert got == sorted(keys)


def test_dimension_ids_null_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("Б",), (None,)], "m string")
    rows = dimension_ids(df, "m").orderBy("id").collect()
    assert [(r.id, r.name) for r in rows] == [(1, None), (2, "a"), (3, "b"), (4, "Б")]


def test_no_global_window_in_plan(spark):
    df = spark.range(100).select(F.col("id").alias("k"))
    plan = assign_dense_ids(df, ["k"], id_col="n")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(weights=st.dictionaries(st.text("abcё", min_size=1, max_size=3), st.integers(0, 1000), max_size=40))
def test_running_offsets(spark, weights):
    df = spark.createDataFrame(sorted(weights.items()), "k string, w bigint").repartition(3)
    out, total = running_offsets(df, ["k"], "w", "off")
    got = {r.k: r.off for r in out.collect()}
    running, want = 0, {}
    for k in sorted(weights):
        want[k] = running
        running += weights[k]
    assert got == want and total == running


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    records=st.lists(st.tuples(st.sampled_from(["b.text", "a.text", "ё.text", "c.txt"]), st.integers(1, 500)), unique=True, max_size=50),
    start=st.integers(0, 20),
)
def test_ids_by_file(spark, records, start):
    df = spark.createDataFrame(records, "file_name string, position bigint").repartition(3)
    numbered, count = assign_ids_by_file(df, ["file_name"], "position", start=start)
    got = [(r.file_name, r.position) for r in numbered.orderBy("id").collect()]
    assert count == len(records)
    assert sorted(r.id for r in numbered.collect()) == list(range(start + 1, start + len(records) + 1))
    assert got == sorted(records)


def test_ids_by_file_never_use_a_single_partition(spark):
    df = spark.range(200).select((F.col("id") % 7).cast("string").alias("file_name"), F.col("id").alias("position"))
    numbered, _ = assign_ids_by_file(df, ["file_name"], "position")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Window" in plan
