"""Column expressions that turn raw text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from quarry.functions.conform import (
    Field,
    blank_to_null,
    conform,
    flag_exact,
    flag_ignore_case,
    is_decimal_text,
    is_integer_text,
    parse_month_day_year,
    strip_blanks,
    to_double,
    to_long,
)
from quarry.functions.dates import sale_day

__all__ = [
    "Field",
    "blank_to_null",
    "conform",
    "flag_exact",
    "flag_ignore_case",
    "is_decimal_text",
    "is_integer_text",
    "parse_month_day_year",
    "sale_day",
    "strip_blanks",
    "to_double",
    "to_long",
]
