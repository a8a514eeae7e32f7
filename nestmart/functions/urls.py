"""Ids and resource names cut out of REST URLs, as JVM-side column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Version prefix of the catalogue's REST paths; the resource is the segment after it.
API_PREFIX = "/api/v2/"

# The last path segment when it is all digits; a trailing slash and a query are optional.
_LAST_NUMERIC = r"/([0-9]+)/*(?:[?#].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_numeric_id(url: Column | str) -> Column:
    """Id of a resource URL: its last path segment as a bigint, NULL when it is not numeric."""
    digits = F.regexp_extract(_col(url), _LAST_NUMERIC, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def resource_of(url: Column | str, api_prefix: str = API_PREFIX) -> Column:
    """First path segment after the API prefix, e.g. ``creature`` or ``move``; NULL if absent."""
    name = F.regexp_extract(_col(url), re.escape(api_prefix) + r"([^/?#]+)", 1)
    return F.when(name != "", name)


def is_listing_url(url: Column | str, api_prefix: str = API_PREFIX) -> Column:
    """True when the resource segment is the last non-empty one, optionally before a query."""
    pattern = re.escape(api_prefix) + r"[^/?#]+/*(?:[?#].*)?$"
    return _col(url).rlike(pattern)


def strip_query(url: Column | str) -> Column:
    """The URL without its query string or fragment."""
    return F.regexp_replace(_col(url), r"[?#].*$", "")
