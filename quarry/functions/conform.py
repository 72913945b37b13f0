"""Conform raw text fields to typed columns, flagging values that do not read.

A raw field is a string column.  ``null`` means the field was absent (or nil)
and takes the field's default; a present value must read as its type or the
whole record is rejected with a reason.  Which texts read as numbers is fixed
here by regular expressions, so the rule is the same on every engine version:

* integer text: optional sign and decimal digits, blanks around allowed;
* decimal text: optional sign, digits with an optional fraction (or a bare
  fraction), an optional exponent, blanks around allowed.

``1d``, ``1_000``, ``0x10``, ``n/a`` and ``120,5`` are therefore not numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
MONTH_DAY_YEAR = r"^[1-9][0-9]?/[1-9][0-9]?/[0-9]{4}\z"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """A text that is empty or only white space becomes null; any other is kept."""
    return F.when(c.rlike(r"\S"), c)


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_TEXT)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def to_long(c: Column) -> Column:
    """Integer text to bigint; null when the text is not integer text or overflows."""
    return F.when(is_integer_text(c), strip_blanks(c).try_cast("bigint"))


def to_double(c: Column) -> Column:
    """Decimal text to double; null when the text is not decimal text."""
    return F.when(is_decimal_text(c), strip_blanks(c).try_cast("double"))


def flag_ignore_case(c: Column) -> Column:
    """True exactly when the text, lower-cased, is ``true``; anything else is false."""
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def flag_exact(c: Column) -> Column:
    """True only for the exact text ``True``."""
    return F.coalesce(c == F.lit("True"), F.lit(False))


def parse_month_day_year(c: Column) -> Column:
    """Unpadded month/day/year text (``2/2/2012``) to a date; null if no such day."""
    return F.when(c.rlike(MONTH_DAY_YEAR), F.try_to_date(c, "M/d/yyyy"))


@dataclass(frozen=True)
class Field:
    """How one raw text field becomes a typed column.

    kind is one of ``text``, ``long``, ``double``, ``flag_ci`` (true when the
    lower-cased text is ``true``), ``flag_exact`` (true only for ``True``) and
    ``date_mdy`` (month/day/year).  ``default`` replaces an absent value.
    """

    name: str
    kind: str
    default: Any = None


_READERS = {
    "long": (to_long, "is not integer text"),
    "double": (to_double, "is not a number"),
    "date_mdy": (parse_month_day_year, "is not a month/day/year date"),
}


def _typed(field: Field, raw: Column) -> tuple[Column, Column | None]:
    """Typed value and, for checked kinds, a column that is true when the value fails."""
    if field.kind == "text":
        value = raw
        failed = None
    elif field.kind == "flag_ci":
        value = flag_ignore_case(raw)
        failed = None
    elif field.kind == "flag_exact":
        value = flag_exact(raw)
        failed = None
    elif field.kind in _READERS:
        reader, _ = _READERS[field.kind]
        value = reader(raw)
        failed = raw.isNotNull() & value.isNull()
    else:
        raise ValueError(f"unknown field kind {field.kind!r}")
    if field.default is not None and field.kind not in ("flag_ci", "flag_exact"):
        value = F.when(raw.isNull(), F.lit(field.default)).otherwise(value)
    return value, failed


def conform(
    df: DataFrame, fields: list[Field], reason_col: str = "reject_reason", on_error: str = "reject"
) -> DataFrame:
    """Replace each raw field column by its typed value and add a reject reason.

    The reason names every field that failed, with its raw text; it is null
    when the record is accepted.  Other columns pass through unchanged.  With
    ``on_error="fail"`` the first failing record aborts the job instead.

    Each value is parsed once into a column of its own; the failure checks
    and the reason then read that column instead of parsing again.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    parsed = {}
    for field in fields:
        value, _ = _typed(field, F.col(field.name))
        parsed[f"__typed_{field.name}"] = value
    staged = df.withColumns(parsed)
    problems = []
    for field in fields:
        if field.kind in _READERS:
            _, message = _READERS[field.kind]
            raw, typed = F.col(field.name), F.col(f"__typed_{field.name}")
            failed = raw.isNotNull() & typed.isNull()
            problems.append(F.when(failed, F.concat(F.lit(f"{field.name} {message}: '"), raw, F.lit("'"))))
    reason = F.nullif(F.concat_ws("; ", *problems) if problems else F.lit(""), F.lit(""))
    if on_error == "fail":
        reason = F.when(reason.isNotNull(), F.raise_error(reason))
    typed_out = {field.name: F.col(f"__typed_{field.name}") for field in fields}
    return staged.withColumn(reason_col, reason).withColumns(typed_out).drop(*parsed)
