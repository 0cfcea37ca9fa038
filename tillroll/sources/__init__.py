"""Readers for raw export files and the retail chain's Parquet tables."""

from tillroll.sources.export_files import read_export_lines
from tillroll.sources.export_text import (
    find_malformed,
    inspect_lines,
    parse_pos,
    read_pos,
    read_text_lines,
)
from tillroll.sources.tables import read_table, stream_table, table_path

__all__ = [
    "find_malformed",
    "inspect_lines",
    "parse_pos",
    "read_export_lines",
    "read_pos",
    "read_table",
    "read_text_lines",
    "stream_table",
    "table_path",
]
