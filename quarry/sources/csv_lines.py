"""CSV files stored one line per row: ``file_name, line_no, line``.

Line 1 of each file is its header.  Two readings are supported:

* by header name (``read_named_csv``): fields may be quoted, with doubled
  quotes inside; a named column missing from the header reads as ``''``; a
  line whose field count differs from its header's, or whose file has no
  header, is set aside;
* by position (``positional_fields``): no quoting, fields split at commas.

Headers are joined back to their data lines by file name.  The header side
has one row per file, so the join never fans out; Spark sizes it at run time
(AQE turns it into a broadcast when the header table is small, and splits a
file with very many lines as a skewed partition otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma and the field after it.  A quote opens a quoted field only where the
# field starts; anywhere else it is an ordinary character.
_COMMA_AND_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, removing quotes and undoubling inner ones."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), F.lit(1))
    return F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r'(?s)^".*"$'),
            F.regexp_replace(F.regexp_extract(p, r'(?s)^"(.*)"$', 1), '""', '"'),
        ).otherwise(p),
    )


def positional_fields(line: Column) -> Column:
    """Split an unquoted CSV line at every comma, keeping empty fields."""
    return F.split(line, ",", -1)


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and its header fields as ``header``."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", csv_fields(F.col("line")).alias("header")
    )


def read_named_csv(lines: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Data lines as rows of ``file_name, line_no`` and the named columns.

    Returns ``(rows, malformed)``; ``malformed`` holds the lines whose field
    count differs from their header's, or whose file has no line 1, with a reason.
    """
    headers = header_columns(lines)
    data = lines.where(F.col("line_no") > 1).withColumn(
        "fields", csv_fields(F.col("line"))
    )
    joined = data.join(headers, "file_name", "left")
    headless = F.col("header").isNull()
    fits = ~headless & (F.size("fields") == F.size("header"))
    picked = [
        F.when(
            F.array_position("header", name) > 0,
            F.element_at("fields", F.array_position("header", name).cast("int")),
        )
        .otherwise(F.lit(""))
        .alias(name)
        for name in columns
    ]
    rows = joined.where(fits).select("file_name", "line_no", *picked)
    malformed = joined.where(~fits).select(
        "file_name",
        "line_no",
        "line",
        F.when(headless, F.lit("file has no header"))
        .otherwise(F.format_string("line has %d fields, header has %d", F.size("fields"), F.size("header")))
        .alias("reason"),
    )
    return rows, malformed
