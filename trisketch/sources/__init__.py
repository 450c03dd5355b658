"""Readers that turn stored text and tables into typed DataFrames."""

from trisketch.sources.tables import read_table
from trisketch.sources.item_stream import (
    distinct_lines,
    malformed_stream_lines,
    parse_stream_lines,
    stream_items,
    stream_source,
)

__all__ = [
    "read_table",
    "distinct_lines",
    "malformed_stream_lines",
    "parse_stream_lines",
    "stream_items",
    "stream_source",
]
