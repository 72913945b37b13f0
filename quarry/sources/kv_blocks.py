"""Block text: records of ``key::value`` lines, each ended by a line ``=====``.

A file is split at separator lines (LF or CRLF line ends), blank blocks are
skipped, and each remaining block keeps its 1-based ordinal among the file's
non-blank blocks.  A field is the first line that starts exactly with
``key::``; its value runs from that ``::`` to any next ``::``, blanks trimmed.
Later lines with the same key are ignored and unknown keys are never read.

All of it is done with built-in array and string expressions: one pass over
the file rows, no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.conform import strip_blanks

# A separator is a whole line "=====": at the start of the text or after a line
# break, followed by an optional CR and then a line break or the end.
SEPARATOR_LINE = r"(?:^|\r?\n)=====\r?(?=\n|$)"
LINE_BREAK = r"\r?\n"


def _has_text(c: Column) -> Column:
    return c.rlike(r"\S")


def explode_blocks(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per non-blank block: the file's other columns, ``block_no`` and ``block``."""
    blocks = F.filter(F.split(F.col(content_col), SEPARATOR_LINE, -1), _has_text)
    keep = [c for c in files.columns if c != content_col]
    return files.select(*keep, F.posexplode(blocks).alias("block_no", "block")).withColumn(
        "block_no", F.col("block_no").cast("bigint") + 1
    )


def explode_lines(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per line that is not blank: ``line_no`` (1-based among them) and ``line``.

    ``line`` is the trimmed text.
    """
    lines = F.filter(
        F.transform(F.split(F.col(content_col), LINE_BREAK, -1), strip_blanks),
        lambda s: s != F.lit(""),
    )
    keep = [c for c in files.columns if c != content_col]
    return files.select(*keep, F.posexplode(lines).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("bigint") + 1
    )


def block_lines(block: Column) -> Column:
    """The lines of a block (LF or CRLF), to be shared by several ``block_field`` calls."""
    return F.split(block, LINE_BREAK, -1)


def block_field(lines: Column, key: str) -> Column:
    """Value of ``key`` in a block's lines: first ``key::`` line, up to any next ``::``, trimmed.

    Null when no line starts with ``key::``.
    """
    prefix = key + "::"
    first = F.get(F.filter(lines, lambda line: line.startswith(prefix)), 0)
    return strip_blanks(F.split_part(first, F.lit("::"), F.lit(2)))
