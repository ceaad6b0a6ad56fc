"""Readers and writers."""

from quarry.sources.tables import read_table, from_rows
from quarry.sources.delimited import read_delimited, read_csv, parse_fields
from quarry.sources.documents import read_documents
from quarry.sources.sinks import write_csv, write_text, write_table

__all__ = [
    "read_table", "from_rows", "read_delimited", "read_csv", "parse_fields", "read_documents",
    "write_csv", "write_text", "write_table",
]
