"""Damaged or unusual input gives a reject row or the right fields, and never stops a job."""

from __future__ import annotations

import csv
import pickle

import pytest
from pyspark.sql import functions as F

from quarry.plans.cars import car_listings_rejected, car_specs_conform, car_specs_rejected, facts_of, manufacturers_of
from quarry.sources.csv_lines import csv_fields, read_named_csv
from quarry.sources.pickle_files import decode_pickle_files


@pytest.mark.parametrize("line", ['price_abs,6" nail,5', '"a,b",c', '"say ""hi""",,', "", ",", 'x,"a",'])
def test_quotes_count_only_where_a_field_starts(spark, line):
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).first().f
    assert fields == (next(csv.reader([line]), [""]) or [""])


def test_unfit_pickled_values_refuse_only_their_file(spark):
    # made up: a price beyond 64 bits, half a surrogate pair, and a good file
    payloads = {"big": {"price": 2**70}, "half": {"title": "\ud800"}, "good": {"title": "t", "price": 1}}
    files = [(n, bytearray(pickle.dumps([r]))) for n, r in payloads.items()]
    rows = decode_pickle_files(
        spark.createDataFrame(files, "file_name string, payload binary"), [("title", "text"), ("price", "long")]
    ).collect()
    assert {r.file_name: r.refusal is None for r in rows} == {"big": False, "half": False, "good": True}


def test_only_decimal_text_is_a_sales_number(spark):
    rows = [("A", "m", "1d", "NaN"), ("A", "n", "2.5", "")]
    listings = spark.createDataFrame(rows, "Manufacturer string, Model string, Sales_in_thousands string, __year_resale_value string")
    facts = facts_of(listings, manufacturers_of(listings)).orderBy("Model").collect()
    assert [(r.Sales_in_thousands, r["__year_resale_value"]) for r in facts] == [(None, None), (2.5, None)]


def test_lines_of_a_file_without_header_are_set_aside(spark):
    rows = [("a", 1, "name,param"), ("a", 2, "x,1"), ("a", 3, "x,1,2"), ("b", 2, "y,1"), (None, 2, "z,1")]
    read, malformed = read_named_csv(spark.createDataFrame(rows, "file_name string, line_no long, line string"), ["name"])
    assert [r.name for r in read.collect()] == ["x"]
    assert {(r.line, r.reason) for r in malformed.collect()} == {
        ("x,1,2", "line has 3 fields, header has 2"),
        ("y,1", "file has no header"),
        ("z,1", "file has no header"),
    }


def test_listing_files_that_are_no_json_array_are_listed(spark, tmp_path):
    # made up: a good file, an empty array, one cut off, one of plain words, an empty one and a missing one
    contents = ['[{"Model": "m", "Sales_in_thousands": "x"}]', "[]", '[{"Model": "m"}, {"Mod', "no json", "", None]
    files = spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "file_name string, content string")
    files.write.parquet(str(tmp_path / "car_listing_files.parquet"))
    rows = car_listings_rejected(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.rec_idx) for r in rows if r.rec_idx is not None) == [("f0", 0)]
    assert sorted(r.file_name for r in rows if r.rec_idx is None) == ["f2", "f3", "f4", "f5"]


def test_blank_spec_fields_are_null_and_padded_dates_rejected(spark, tmp_path):
    good = "Car,1.5,2,100, ,5,6,7,8,9,2/2/2012,\t"
    lines = ["header", good, good.replace("2/2/2012", "02/2/2012"), good.replace("100", "1.5"), "Car,1"]
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "car_spec_lines.parquet"))
    kept = car_specs_conform(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [(r.car_id, r.Wheelbase, r.Power_perf_factor, r.Width) for r in kept] == [(1, None, None, 5.0)]
    rejected = car_specs_rejected(spark, str(tmp_path), str(tmp_path / "out2")).collect()
    assert sorted(r.line_no for r in rejected) == [3, 4, 5]
