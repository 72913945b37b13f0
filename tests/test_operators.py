"""Table declaration and appends, strict lookups and casts, distinct values, sinks."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.functions.conform import Field, conform
from quarry.operators.normalize import lookup_ids
from quarry.operators.reports import distinct_values, filter_at_max, frequency_rows, frequency_values
from quarry.operators.sinks import (
    append_rows,
    create_table,
    export_json_list,
    json_array_lines,
    json_object_lines,
)


def test_create_table_is_idempotent_and_fills_defaults(spark, tmp_path):
    columns = [("name", "string", "'Unknown'"), ("price", "double", "0.0"), ("update_counter", "bigint", "0")]
    path = str(tmp_path / "products")
    create_table(spark, "products_declared", columns, path)
    create_table(spark, "products_declared", columns, path)
    append_rows(spark.createDataFrame([("kettle", 5.0)], "name string, price double"), "products_declared")
    append_rows(spark.createDataFrame([(7.5,)], "price double"), "products_declared")
    rows = sorted(tuple(r) for r in spark.table("products_declared").collect())
    assert rows == [("Unknown", 7.5, 0), ("kettle", 5.0, 0)]
    spark.sql("DROP TABLE products_declared")


def test_strict_lookup_fails_on_a_miss(spark):
    dim = spark.createDataFrame([(1, None), (2, "A")], "id bigint, name string")
    facts = spark.createDataFrame([("A",), (None,), ("B",)], "m string")
    loose = {r.m: r.mid for r in lookup_ids(facts, dim, "m", "id", "name", "mid").collect()}
    assert loose == {"A": 2, None: 1, "B": None}
    with pytest.raises(PySparkException):
        lookup_ids(facts, dim, "m", "id", "name", "mid", strict=True).collect()


def test_strict_conform_aborts(spark):
    df = spark.createDataFrame([("1",), ("x",)], "n string")
    assert conform(df, [Field("n", "long")]).where("reject_reason is not null").count() == 1
    with pytest.raises(PySparkException):
        conform(df, [Field("n", "long")], on_error="fail").collect()


def test_distinct_and_frequencies_with_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), (None,), ("b",)], "g string")
    assert sorted(distinct_values(df, "g").collect(), key=str) == sorted([("a",), (None,), ("b",)], key=str)
    rows = {r.g: r.n for r in frequency_rows(df, "g", "g", "n").collect()}
    values = {r.g: r.n for r in frequency_values(df, "g", "g", "n").collect()}
    assert rows == {"a": 2, None: 2, "b": 1}
    assert values == {"a": 2, None: 0, "b": 1}


def test_filter_at_max_keeps_ties(spark):
    df = spark.createDataFrame([(1, 8.0), (2, 3.0), (3, 8.0), (4, None)], "id int, e double")
    assert sorted(r.id for r in filter_at_max(df, "e").collect()) == [1, 3]


def test_json_lines_keep_nulls_and_letters(spark):
    df = spark.createDataFrame([("Ёжик", None, 4.5), (None, 3, None)], "t string, n bigint, x double")
    objects = [json.loads(r.line) for r in json_object_lines(df, {"t": "Книга"}).collect()]
    assert objects == [{"Книга": "Ёжик", "n": None, "x": 4.5}, {"Книга": None, "n": 3, "x": None}]
    assert "Ёжик" in json_object_lines(df).first().line
    arrays = [json.loads(r.line) for r in json_array_lines(df).collect()]
    assert arrays == [["Ёжик", None, 4.5], [None, 3, None]]


def test_json_list_in_report_order(spark, tmp_path):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, None)], "k int, v string")
    path = str(tmp_path / "list")
    export_json_list(df, path, [F.col("k").desc()])
    doc = json.loads("".join(r.value for r in spark.read.text(path).collect()))
    assert doc == [{"k": 3, "v": "c"}, {"k": 2, "v": None}, {"k": 1, "v": "a"}]
