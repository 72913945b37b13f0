"""Loads and the replay equal plain-Python versions of the same rules on whole tables."""

from __future__ import annotations

import csv
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from quarry.plans import products, songs
from tests.test_changes import assert_rows_close, model_replay

FOLDERS = ["sf0.001", "odd"]
INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
SEPARATOR = re.compile(r"(?:^|\r?\n)=====\r?(?=\n|$)")
WS = re.compile(r"^\s+|\s+$", re.ASCII)


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _strip(s):
    return WS.sub("", s)


def _field(lines, key):
    for line in lines:
        if line.startswith(key + "::"):
            return _strip(line.split("::")[1])
    return None


def _blocks(content):
    return [b for b in SEPARATOR.split(content) if re.search(r"\S", b)]


def _typed(raw, kind, default):
    """(value, ok) for one raw field under the load rules."""
    if raw is None:
        return default, True
    if kind == "long":
        return (int(_strip(raw)), True) if INT.match(raw) else (None, False)
    if kind == "double":
        return (float(_strip(raw)), True) if DEC.match(raw) else (None, False)
    return raw, True


def model_products(data_dir):
    kinds = {f.name: (f.kind, f.default) for f in products.PRODUCT_FIELDS}
    rows, rejected, next_id = [], [], 1
    for file in sorted(_table(data_dir, "product_texts"), key=lambda r: r["file_name"]):
        for block_no, block in enumerate(_blocks(file["content"]), 1):
            lines = re.split(r"\r?\n", block)
            raw = {k: _field(lines, k) for k in products.PRODUCT_KEYS}
            values, ok = {}, True
            for key in products.PRODUCT_KEYS:
                kind, default = kinds[key]
                if kind == "flag_exact":
                    values[key] = raw[key] == "True"
                    continue
                values[key], good = _typed(raw[key], kind, default)
                ok = ok and good
            if not ok:
                rejected.append((file["file_name"], block_no))
                continue
            rows.append((next_id, *[values[k] for k in products.PRODUCT_KEYS], 0))
            next_id += 1
    return rows, rejected


def model_change_log(data_dir):
    lines = sorted(_table(data_dir, "change_lines"), key=lambda r: (r["file_name"], r["line_no"]))
    headers = {r["file_name"]: next(csv.reader([r["line"]])) for r in lines if r["line_no"] == 1}
    out = []
    for r in lines:
        if r["line_no"] == 1 or r["file_name"] not in headers:
            continue
        header = headers[r["file_name"]]
        fields = next(csv.reader([r["line"]])) if r["line"] else [""]
        if len(fields) != len(header):
            continue
        pick = {c: (fields[header.index(c)] if c in header else "") for c in ("name", "method", "param")}
        out.append((r["file_name"], r["line_no"], pick["name"], pick["method"], pick["param"]))
    return out


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert a is not None and (a == b or (math.isnan(a) and math.isnan(b))), (g, w)
            else:
                assert a == b, (g, w)


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_load(spark, data_root, folder, out_dir):
    data_dir = f"{data_root}/{folder}"
    want, want_rejected = model_products(data_dir)
    got = [tuple(r) for r in products.products_load(spark, data_dir, out_dir).orderBy("id").collect()]
    _same(got, want)
    rejected = products.products_rejected(spark, data_dir, out_dir + "-r").collect()
    assert sorted((r.file_name, r.block_no) for r in rejected) == sorted(want_rejected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_songs_append_equals_load(spark, data_root, folder, out_dir):
    data_dir = f"{data_root}/{folder}"
    whole = [tuple(r) for r in songs.songs_load(spark, data_dir, out_dir).orderBy("id").collect()]
    appended = [tuple(r) for r in songs.songs_append_batch(spark, data_dir, out_dir + "-a").orderBy("id").collect()]
    _same(appended, whole)


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_log_read(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in products.change_log_read(spark, data_dir).collect())
    assert got == sorted(model_change_log(data_dir))


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_change_replay(spark, data_root, folder, out_dir):
    data_dir = f"{data_root}/{folder}"
    base, _ = model_products(data_dir)
    snapshot = [(r[0], r[1], r[2], float(r[3]), r[4], r[5], r[6], r[7], r[8]) for r in base]
    log = [(i + 1, *line) for i, line in enumerate(model_change_log(data_dir))]
    want = model_replay(snapshot, log)
    got = {r.id: tuple(r) for r in products.products_change_replay(spark, data_dir, out_dir).collect()}
    assert_rows_close(got, want)
    two_runs = {r.id: tuple(r) for r in products.products_incremental_replay(spark, data_dir, out_dir + "-2").collect()}
    assert_rows_close(two_runs, want)


METHOD_JOBS = {
    "available": products.change_available,
    "price_percent": products.change_price_percent,
    "price_abs": products.change_price_abs,
    "quantity_add": products.change_quantity_add,
    "quantity_sub": products.change_quantity_sub,
    "remove": products.change_remove,
}


@pytest.mark.parametrize("method", METHOD_JOBS)
def test_replay_of_one_method(spark, data_root, method, out_dir):
    data_dir = f"{data_root}/odd"
    base, _ = model_products(data_dir)
    snapshot = [(r[0], r[1], r[2], float(r[3]), r[4], r[5], r[6], r[7], r[8]) for r in base]
    log = [(i + 1, *line) for i, line in enumerate(model_change_log(data_dir)) if method in line]
    assert log
    got = {r.id: tuple(r) for r in METHOD_JOBS[method](spark, data_dir, out_dir).collect()}
    assert_rows_close(got, model_replay(snapshot, log))


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_lines_malformed(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    kept = {(f, n) for f, n, *_ in model_change_log(data_dir)}
    lines = [r for r in _table(data_dir, "change_lines") if r["line_no"] > 1]
    want = sorted((r["file_name"], r["line_no"]) for r in lines if (r["file_name"], r["line_no"]) not in kept)
    got = sorted((r.file_name, r.line_no) for r in products.change_lines_malformed(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.01"])
def test_sale_packs_decode_matches_standard_unpickler(spark, data_root, folder, out_dir):
    import pickle
    import pickletools

    from quarry.plans import books

    data_dir = f"{data_root}/{folder}"
    want_records, want_refused = [], set()
    for f in _table(data_dir, "sale_packs"):
        names_global = any(op.name in ("GLOBAL", "STACK_GLOBAL", "INST", "OBJ") for op, _, _ in pickletools.genops(f["payload"]))
        if names_global:
            want_refused.add(f["file_name"])
            continue
        # only payloads that name no class or global reach the standard unpickler
        for i, rec in enumerate(pickle.loads(f["payload"])):
            want_records.append((f["file_name"], i, rec.get("title"), rec.get("price"), rec.get("place"), rec.get("date")))
    got = sorted(tuple(r) for r in books.sale_packs_decode(spark, data_dir, out_dir).collect())
    assert got == sorted(want_records)
    assert {r.file_name for r in books.sale_packs_refused(spark, data_dir).collect()} == want_refused


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.01"])
def test_song_pack_record_counts_match_array_headers(spark, data_root, folder):
    import struct

    data_dir = f"{data_root}/{folder}"
    want = {}
    for f in _table(data_dir, "song_packs"):
        payload = f["payload"]
        head = payload[0]
        if 0x90 <= head <= 0x9F:
            want[f["file_name"]] = head & 0x0F
        elif head == 0xDC:
            want[f["file_name"]] = struct.unpack(">H", payload[1:3])[0]
        elif head == 0xDD:
            want[f["file_name"]] = struct.unpack(">I", payload[1:5])[0]
    rows = songs.song_packs_decode(spark, data_dir).groupBy("file_name").count().collect()
    assert {r.file_name: r["count"] for r in rows} == {k: v for k, v in want.items() if v}


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_reports(spark, data_root, folder, out_dir):
    data_dir = f"{data_root}/{folder}"
    base, _ = model_products(data_dir)
    snapshot = [(r[0], r[1], r[2], float(r[3]), r[4], r[5], r[6], r[7], r[8]) for r in base]
    log = [(i + 1, *line) for i, line in enumerate(model_change_log(data_dir))]
    final = sorted(model_replay(snapshot, log).values())
    top = sorted(final, key=lambda r: (-r[8], r[0]))[:10]
    got = [tuple(r) for r in products.products_top_updated(spark, data_dir, out_dir + "-1").collect()]
    assert got == [(r[1], r[8]) for r in top]
    groups = {}
    for r in final:
        groups.setdefault(r[4], []).append(r[2])
    got = {r.category: r for r in products.products_price_by_category(spark, data_dir, out_dir + "-2").collect()}
    assert set(got) == set(groups)
    for category, prices in groups.items():
        present = [p for p in prices if p is not None]
        row = got[category]
        assert row.row_count == len(prices)
        if present:
            assert math.isclose(row.price_sum, sum(present), rel_tol=1e-9)
            assert math.isclose(row.price_min, min(present), rel_tol=1e-9)
            assert math.isclose(row.price_max, max(present), rel_tol=1e-9)
        else:
            assert row.price_sum is None and row.price_avg is None
    low = sorted((r[1], r[2], r[3]) for r in final if r[2] is not None and r[3] is not None and r[2] > 50000 and r[3] < 50)
    got = sorted(tuple(r) for r in products.products_expensive_low_stock(spark, data_dir, out_dir + "-3").collect())
    assert [n for n, _, _ in got] == [n for n, _, _ in low]
    for (_, price, qty), (_, want_price, want_qty) in zip(got, low):
        assert math.isclose(price, want_price, rel_tol=1e-9)
        assert math.isclose(qty, want_qty, rel_tol=1e-9, abs_tol=1e-9)
