"""Change replay equals applying the log one line at a time, whatever the chunking."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.changes import SNAPSHOT_COLUMNS, rejected_lines, replay

SNAPSHOT_DDL = (
    "id bigint, name string, price double, quantity double, category string, fromCity string, "
    "isAvailable boolean, views bigint, update_counter bigint"
)
LOG_DDL = "seq bigint, file_name string, line_no bigint, name string, method string, param string"
UPDATING = {"available", "price_percent", "price_abs", "quantity_add", "quantity_sub"}
NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def model_replay(products: list[tuple], log: list[tuple]) -> dict[int, tuple]:
    """Apply each line in seq order to every product with that name."""
    rows = {p[0]: list(p) for p in products}
    for _seq, _f, _l, name, method, param in sorted(log):
        param = param or ""
        number = float(param.strip()) if NUMBER.match(param) else None
        word = param.strip().lower()
        truth = {"true": True, "false": False}.get(word)
        if method in UPDATING and not (param == "" or number is not None or (method == "available" and truth is not None)):
            continue
        hits = [r for r in rows.values() if r[1] == name]
        if method == "remove":
            for r in hits:
                del rows[r[0]]
            continue
        if method not in UPDATING:
            continue
        for r in hits:
            if method == "available":
                r[6] = (number != 0.0) if number is not None else truth
            elif method == "price_percent":
                r[2] = None if r[2] is None or number is None else r[2] * (1 + number)
            elif method == "price_abs":
                r[2] = None if r[2] is None or number is None else r[2] + number
            elif method == "quantity_add":
                r[3] = None if r[3] is None or number is None else r[3] + number
            else:
                r[3] = None if r[3] is None or number is None else r[3] - number
            r[8] += 1
    return {k: tuple(v) for k, v in rows.items()}


def assert_rows_close(got: dict, want: dict, rel: float = 1e-9):
    assert set(got) == set(want)
    for key in want:
        for a, b in zip(got[key], want[key]):
            if isinstance(b, float) or isinstance(a, float):
                assert (a is None) == (b is None), (got[key], want[key])
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (got[key], want[key])
            else:
                assert a == b, (got[key], want[key])


def run_replay(spark, products, log, chunk):
    snapshot = spark.createDataFrame(products, SNAPSHOT_DDL)
    lines = spark.createDataFrame(log, LOG_DDL)
    max_seq = max([r[0] for r in log], default=0)
    out = replay(snapshot, lines, max_seq, chunk).select(*SNAPSHOT_COLUMNS).collect()
    return {r.id: tuple(r) for r in out}


def _product(i, name, price=100.0, quantity=8.0, available=True):
    return (i, name, price, quantity, "tools", "Тверь", available, 12, 0)


def _log(*lines):
    return [(i + 1, "f.csv", i + 2, name, method, param) for i, (name, method, param) in enumerate(lines)]


WORKED = [
    ([("k", "price_percent", "0.5"), ("k", "price_abs", "10")], (160.0, 8.0, True, 2)),
    ([("k", "price_abs", "10"), ("k", "price_percent", "0.5")], (165.0, 8.0, True, 2)),
    ([("k", "quantity_add", "1.5"), ("k", "quantity_sub", "10")], (100.0, -0.5, True, 2)),
    ([("k", "available", "1"), ("k", "available", "0")], (100.0, 8.0, False, 2)),
    ([("k", "price_abs", ""), ("k", "price_abs", "1")], (None, 8.0, True, 2)),
    ([("k", "discount", "5")], (100.0, 8.0, True, 0)),
    ([("k", "price_abs", "n/a"), ("k", "available", "FALSE")], (100.0, 8.0, False, 1)),
    ([("k", "available", "")], (100.0, 8.0, None, 1)),
]


def test_worked_examples(spark):
    for lines, (price, quantity, available, counter) in WORKED:
        for chunk in (2, 1 << 16):
            got = run_replay(spark, [_product(1, "k")], _log(*lines), chunk)[1]
            assert (got[2], got[3], got[6], got[8]) == (price, quantity, available, counter), (lines, got)


def test_remove_is_final_and_shared_names(spark):
    products = [_product(1, "k"), _product(2, "k"), _product(3, "other")]
    log = _log(("k", "remove", "x"), ("k", "price_abs", "1"), ("nobody", "price_abs", "5"))
    got = run_replay(spark, products, log, 2)
    assert set(got) == {3}
    assert got[3][2] == 100.0 and got[3][8] == 0


def test_empty_log(spark):
    products = [_product(1, "k", price=None)]
    got = run_replay(spark, products, [], 4)
    assert got[1][2] is None and got[1][3] == 8.0


def test_rejected_lines_listed(spark):
    log = spark.createDataFrame(
        _log(("k", "price_abs", "1,5"), ("k", "remove", "n/a"), ("k", "available", "yes"), ("k", "quantity_add", " 2 ")),
        LOG_DDL,
    )
    got = sorted((r.line_no, r.param) for r in rejected_lines(log).collect())
    assert got == [(2, "1,5"), (4, "yes")]


NAMES = ["kettle", "saw", "набор отвёрток Кварц-12", ""]
METHODS = ["available", "price_percent", "price_abs", "quantity_add", "quantity_sub", "remove", "discount", "Price_abs"]
PARAMS = ["", "0", "1", "0.25", "-0.1", " 3 ", "-7.5", "12", "true", "FALSE", "n/a", "1,5", "2e1"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    products=st.lists(
        st.tuples(
            st.sampled_from(NAMES),
            st.one_of(st.none(), st.floats(0, 1000, allow_nan=False)),
            st.one_of(st.none(), st.integers(-5, 50).map(float)),
        ),
        max_size=6,
    ),
    log=st.lists(
        st.tuples(st.sampled_from(NAMES[:3]), st.sampled_from(METHODS), st.sampled_from(PARAMS)),
        max_size=25,
    ),
    chunk=st.sampled_from([2, 3, 5, 1 << 16]),
)
def test_replay_matches_sequential_model(spark, products, log, chunk):
    snapshot = [_product(i + 1, n, p, q) for i, (n, p, q) in enumerate(products)]
    lines = _log(*log)
    assert_rows_close(run_replay(spark, snapshot, lines, chunk), model_replay(snapshot, lines))


def test_two_runs_equal_one(spark):
    products = [_product(1, "k"), _product(2, "saw", price=50.0)]
    lines = _log(
        ("k", "price_percent", "0.1"), ("saw", "quantity_add", "3"), ("k", "price_abs", "-4"),
        ("k", "available", "0"), ("saw", "price_percent", "-0.2"), ("k", "price_percent", "0.05"),
    )
    whole = run_replay(spark, products, lines, 2)
    first = run_replay(spark, products, lines[:3], 2)
    second = run_replay(spark, list(first.values()), [(s - 3, f, l, n, m, p) for s, f, l, n, m, p in lines[3:]], 2)
    assert_rows_close(second, whole)
