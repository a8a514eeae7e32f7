"""Structured Streaming jobs: file-triggered staging, merges into current state, log parsing."""

from nestmart.streaming.ingest import auto_ingest, landing_stream
from nestmart.streaming.merge import (
    category_counts_snapshot,
    current_snapshot,
    merge_staged_changes,
    staged_stream,
)
from nestmart.streaming.runlog import stream_run_log

__all__ = [
    "auto_ingest",
    "landing_stream",
    "merge_staged_changes",
    "staged_stream",
    "current_snapshot",
    "category_counts_snapshot",
    "stream_run_log",
]
