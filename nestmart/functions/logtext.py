"""The crawler's run-log line format: ``[dd-MM-yyyy HH:mm:ss: LEVEL] message``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record line: day-first timestamp, upper-case level, then the message after "] ".
LOG_RECORD_PATTERN = r"^\[(\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}): ([A-Z]+)\] (.*)$"
LOG_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"


def format_log_line(ts: Column, level: Column | str, message: Column) -> Column:
    """Render one record; the time is shown in the session zone, truncated to seconds."""
    lvl = F.lit(level) if isinstance(level, str) else level
    return F.format_string("[%s: %s] %s", F.date_format(ts, LOG_TIME_FORMAT), lvl, message)


def record_time(text: Column) -> Column:
    """Parse the day-first timestamp of a record; NULL for an impossible date."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))
