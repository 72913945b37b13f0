"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "books",
    "book_sales",
    "sale_arrivals",
    "sale_packs",
    "song_packs",
    "song_texts",
    "product_texts",
    "change_lines",
    "car_listing_files",
    "car_spec_lines",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if hasattr(value, "date") and callable(value.date) and type(value).__name__ == "datetime":
        return value.date()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9):
    """The Spark rows equal the DuckDB rows as a multiset (or list when ``ordered``)."""
    names, expected = duckdb_rows(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
