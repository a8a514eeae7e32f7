"""Readers and writers: raw crawl tables, JSON landing, typed tables, run log, CSV, fetching."""

from nestmart.sources.raw import read_raw
from nestmart.sources.landing import write_documents, read_documents
from nestmart.sources.tables import write_table, append_table, publish_view
from nestmart.sources.csvfile import write_lines

__all__ = [
    "read_raw",
    "write_documents",
    "read_documents",
    "write_table",
    "append_table",
    "publish_view",
    "write_lines",
]
