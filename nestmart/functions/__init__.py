"""Column expressions: URL ids, lenient JSON parsing, log lines and CSV fields."""

from nestmart.functions.urls import last_numeric_id, resource_of, strip_query, is_listing_url
from nestmart.functions.jsontext import parse_lenient, is_json_object
from nestmart.functions.logtext import format_log_line, LOG_RECORD_PATTERN
from nestmart.functions.csvtext import csv_field, csv_line

__all__ = [
    "last_numeric_id",
    "resource_of",
    "strip_query",
    "is_listing_url",
    "parse_lenient",
    "is_json_object",
    "format_log_line",
    "LOG_RECORD_PATTERN",
    "csv_field",
    "csv_line",
]
