"""Text-to-type rules: which texts are numbers, flags and dates, and reject reasons."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from quarry.functions.conform import (
    Field,
    blank_to_null,
    conform,
    flag_exact,
    flag_ignore_case,
    parse_month_day_year,
    strip_blanks,
    to_double,
    to_long,
)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_integer_text(spark):
    values = ["12", " 12 ", "+7", "-3", "12.5", "1e5", "", "abc", "1_000", "0x10", None, "99999999999999999999"]
    got = [r[0] for r in _one_col(spark, values).select(to_long(F.col("s"))).collect()]
    assert got == [12, 12, 7, -3, None, None, None, None, None, None, None, None]


def test_decimal_text(spark):
    values = ["120.5", "-0.5", ".5", "5.", "1e5", "2E-3", " 7 ", "120,5", "n/a", "1d", "", "inf", None]
    got = [r[0] for r in _one_col(spark, values).select(to_double(F.col("s"))).collect()]
    assert got == [120.5, -0.5, 0.5, 5.0, 100000.0, 0.002, 7.0, None, None, None, None, None, None]


def test_flags(spark):
    values = ["True", "true", "TRUE", "False", "yes", "1", "", None]
    rows = _one_col(spark, values).select(flag_ignore_case(F.col("s")), flag_exact(F.col("s"))).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False]
    assert [r[1] for r in rows] == [True, False, False, False, False, False, False, False]


def test_month_day_year(spark):
    values = ["2/2/2012", "12/18/2020", "2/30/2015", "13/1/2015", "2012-02-02", None, "02/2/2012", "2/02/2012"]
    got = [r[0] for r in _one_col(spark, values).select(parse_month_day_year(F.col("s"))).collect()]
    assert got == [datetime.date(2012, 2, 2), datetime.date(2020, 12, 18)] + [None] * 6


def test_blank_and_strip(spark):
    rows = _one_col(spark, ["", " a\t", "\r\nb ", None, " \t"]).select(
        blank_to_null(F.col("s")), strip_blanks(F.col("s"))
    ).collect()
    assert [r[0] for r in rows] == [None, " a\t", "\r\nb ", None, None]
    assert [r[1] for r in rows] == ["", "a", "b", None, ""]


def test_conform_defaults_and_reasons(spark):
    fields = [Field("name", "text", "Unknown"), Field("n", "long", 0), Field("x", "double", 0.0)]
    df = spark.createDataFrame(
        [(None, None, None), ("a", "5", "1.5"), ("b", "", "2"), ("c", "7", "n/a")],
        "name string, n string, x string",
    )
    rows = conform(df, fields).collect()
    assert tuple(rows[0]) == ("Unknown", 0, 0.0, None)
    assert tuple(rows[1]) == ("a", 5, 1.5, None)
    assert rows[2]["reject_reason"] == "n is not integer text: ''"
    assert rows[3]["reject_reason"] == "x is not a number: 'n/a'"
