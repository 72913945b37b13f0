"""Readers: block text, delimited lines, CSV by header, JSON arrays, MessagePack, pickle."""

from __future__ import annotations

import datetime
import pickle
import struct

from pyspark.sql import functions as F

from quarry.sources.csv_lines import csv_fields, read_named_csv
from quarry.sources.json_array import explode_json_array
from quarry.sources.kv_blocks import block_field, block_lines, explode_blocks, explode_lines
from quarry.sources.pickle_files import decode_pickle_files


def test_blocks_split_on_separator_lines_only(spark):
    # made-up product blocks: CRLF file, blank blocks, a near-separator line
    lf = "name::a\nprice::1\n=====\n\n=====\nname::b\n======\nprice::2\n=====\n"
    crlf = "name::c\r\nprice::3\r\n=====\r\nname::d\r\n=====\r\n  \r\n"
    files = spark.createDataFrame([("f1", lf), ("f2", crlf)], "file_name string, content string")
    rows = explode_blocks(files).orderBy("file_name", "block_no").collect()
    assert [(r.file_name, r.block_no) for r in rows] == [("f1", 1), ("f1", 2), ("f2", 1), ("f2", 2)]
    assert "======" in rows[1].block


def test_block_field_rules(spark):
    block = "price::1\nname:: b  \nname::second\nnote::x::y\nprice2::9\nbad line"
    df = spark.createDataFrame([(block,)], "block string").select(block_lines(F.col("block")).alias("l"))
    row = df.select(
        block_field(F.col("l"), "name"),
        block_field(F.col("l"), "note"),
        block_field(F.col("l"), "price"),
        block_field(F.col("l"), "missing"),
    ).first()
    assert tuple(row) == ("b", "x", "1", None)


def test_explode_lines_skips_blank_and_trims(spark):
    files = spark.createDataFrame([("t.txt", "a  b\r\n\n   \n  c  d  \n")], "file_name string, content string")
    rows = explode_lines(files).collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "a  b"), (2, "c  d")]


def test_csv_fields_quotes(spark):
    lines = ['a,b,c', '"x, y",m,1', '"say ""hi""",m,', 'a,"",b', ' "q",m,p']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got == [
        ["a", "b", "c"],
        ["x, y", "m", "1"],
        ['say "hi"', "m", ""],
        ["a", "", "b"],
        [' "q"', "m", "p"],
    ]


def test_named_csv_by_header(spark):
    rows = [
        ("a.csv", 1, "name,method,param"),
        ("a.csv", 2, "kettle,price_abs,10"),
        ("a.csv", 3, "kettle,price_abs"),  # too few fields: set aside
        ("b.csv", 1, "method,name"),
        ("b.csv", 2, "remove,kettle"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    good, bad = read_named_csv(lines, ["name", "method", "param"])
    assert sorted(tuple(r) for r in good.collect()) == [
        ("a.csv", 2, "kettle", "price_abs", "10"),
        ("b.csv", 2, "kettle", "remove", ""),
    ]
    assert [(r.file_name, r.line_no) for r in bad.collect()] == [("a.csv", 3)]


def test_json_array_objects(spark):
    content = '[{"Manufacturer": "A", "Model": "x", "Sales_in_thousands": "1.5"}, {"Model": "y", "Extra": 1}]'
    files = spark.createDataFrame([("c.json", content)], "file_name string, content string")
    rows = explode_json_array(files, ["Manufacturer", "Model", "Sales_in_thousands"]).collect()
    assert [tuple(r) for r in rows] == [("c.json", 0, "A", "x", "1.5"), ("c.json", 1, None, "y", None)]


# A small MessagePack encoder written for these tests from the public format.
def _pack(value) -> bytes:
    if value is None:
        return b"\xc0"
    if value is True:
        return b"\xc3"
    if value is False:
        return b"\xc2"
    if isinstance(value, int):
        if 0 <= value < 128:
            return bytes([value])
        if -32 <= value < 0:
            return struct.pack(">b", value)
        return b"\xd3" + struct.pack(">q", value)
    if isinstance(value, float):
        return b"\xcb" + struct.pack(">d", value)
    if isinstance(value, str):
        raw = value.encode()
        if len(raw) < 32:
            return bytes([0xA0 | len(raw)]) + raw
        return b"\xda" + struct.pack(">H", len(raw)) + raw
    if isinstance(value, list):
        return b"\xdc" + struct.pack(">H", len(value)) + b"".join(_pack(v) for v in value)
    if isinstance(value, dict):
        body = b"".join(_pack(k) + _pack(v) for k, v in value.items())
        return b"\xde" + struct.pack(">H", len(value)) + body
    raise TypeError(value)


def test_pickle_refuses_classes(spark):
    plain = pickle.dumps([{"title": "t", "price": 5, "place": "p", "date": "2024-06-01", "x": 1}, {"title": "u"}], protocol=4)
    # made-up batch whose record holds a date object, so its pickle names a class
    with_class = pickle.dumps([{"title": "t", "price": 5, "date": datetime.date(2024, 6, 1)}], protocol=4)
    not_list = pickle.dumps({"title": "t"}, protocol=4)
    files = spark.createDataFrame(
        [("a.pkl", plain), ("b.pkl", with_class), ("c.pkl", not_list), ("d.pkl", b"garbage")],
        "file_name string, payload binary",
    )
    fields = [("title", "text"), ("price", "long"), ("place", "text"), ("date", "text")]
    rows = decode_pickle_files(files, fields).orderBy("file_name", "rec_idx").collect()
    records = [tuple(r)[:6] for r in rows if r.refusal is None]
    assert records == [("a.pkl", 0, "t", 5, "p", "2024-06-01"), ("a.pkl", 1, "u", None, None, None)]
    refused = {r.file_name: r.refusal for r in rows if r.refusal is not None}
    assert set(refused) == {"b.pkl", "c.pkl", "d.pkl"}
    assert "datetime" in refused["b.pkl"]
