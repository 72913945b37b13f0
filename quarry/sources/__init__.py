"""Readers that turn raw file tables into one row per record.

Raw inputs arrive as tables of files (``file_name`` plus text ``content`` or
binary ``payload``) or of lines (``file_name, line_no, line``).  Each reader
keeps the file name and the record's position so that load order, dense ids
and quarantine reasons can be traced back to the file.
"""

from quarry.sources.csv_lines import (
    csv_fields,
    header_columns,
    positional_fields,
    read_named_csv,
)
from quarry.sources.json_array import explode_json_array, unread_json_files
from quarry.sources.kv_blocks import block_field, block_lines, explode_blocks, explode_lines
from quarry.sources.pickle_files import decode_pickle_files
from quarry.sources.tables import read_table, spread_files

__all__ = [
    "block_field",
    "block_lines",
    "csv_fields",
    "decode_pickle_files",
    "explode_blocks",
    "explode_json_array",
    "unread_json_files",
    "explode_lines",
    "header_columns",
    "positional_fields",
    "read_named_csv",
    "read_table",
    "spread_files",
]
