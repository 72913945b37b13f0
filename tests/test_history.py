"""The history of products equals replaying the log file by file, however it is split."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from quarry.operators.history import change_history
from quarry.plans import products
from tests.test_brute_force import model_change_log, model_products
from tests.test_changes import SNAPSHOT_DDL, model_replay

LOG_DDL = "file_name string, line_no bigint, name string, method string, param string"


def model_history(loaded, log):
    """Replay one file after another and note each product's values when its counter has risen."""
    versions = {p[0]: [[None, None, p[2], float(p[3]), p[6], p[8]]] for p in loaded}
    now = {p[0]: tuple(p) for p in loaded}
    for file in sorted({line[0] for line in log}):
        lines = [(n, f, n, *rest) for f, n, *rest in log if f == file]
        after = model_replay(list(now.values()), lines)
        for key, old in now.items():
            new = after.get(key)
            if new is None or new[8] > old[8]:
                versions[key][-1][1] = file
            if new is not None and new[8] > old[8]:
                versions[key].append([file, None, new[2], new[3], new[6], new[8]])
        now = after
    return {(key, i): tuple(v) for key, states in versions.items() for i, v in enumerate(states)}


def assert_same_history(rows, want):
    got = {(r.id, r.version): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    for key, values in want.items():
        for a, b in zip(got[key], values):
            same = math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) if isinstance(a, float) and isinstance(b, float) else a == b
            assert same, (key, got[key], values)


@pytest.mark.parametrize("chunk,block", [(1 << 16, 1024), (2, 2)])
def test_versions_follow_the_files(spark, chunk, block):
    loaded = [(i, name, 100.0, 8.0, "tools", "Тверь", True, 1, 0) for i, name in enumerate(["a", "a", "b", "c", "d"])]
    log = [
        ("1", 2, "a", "price_percent", "0.5"), ("1", 3, "a", "price_abs", "10"), ("1", 4, "b", "remove", ""),
        ("2", 2, "x", "price_abs", "1"), ("2", 3, "c", "discount", "1"),
        ("3", 2, "a", "available", "0"), ("3", 3, "b", "price_abs", "1"), ("3", 4, "c", "quantity_sub", "9"),
        ("4", 2, "a", "price_abs", ""), ("4", 3, "c", "quantity_add", "1"), ("4", 4, "c", "remove", "n/a"),
        ("5", 2, "a", "price_abs", "5"), ("5", 3, "c", "quantity_add", "1"), ("5", 4, "a", "price_abs", "n/a"),
    ]
    table = spark.createDataFrame(log, LOG_DDL)
    rows = change_history(spark.createDataFrame(loaded, SNAPSHOT_DDL), table, chunk, block).collect()
    assert_same_history(rows, model_history(loaded, log))
    assert len(change_history(spark.createDataFrame(loaded, SNAPSHOT_DDL), table.limit(0)).collect()) == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_of_whole_tables(spark, data_root, folder, out_dir):
    data_dir = f"{data_root}/{folder}"
    loaded, _ = model_products(data_dir)
    want = model_history(loaded, model_change_log(data_dir))
    assert_same_history(products.products_change_history(spark, data_dir, out_dir).collect(), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_name_collisions(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    names = Counter(p[1] for p in model_products(data_dir)[0])
    got = products.products_name_collisions(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == sorted((name, n) for name, n in names.items() if n > 1)
