"""Latest version per key, and upserts built on it.

``max_by`` is an ordinary aggregate, so Spark combines it map-side before the shuffle: a key
that holds a third of all rows still sends one partial result per input partition, not its
rows.  Repeated copies of a row do not change the maximum, which makes the upsert idempotent
and independent of the order in which batches arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (later columns break ties)."""
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, "_latest.*")


def upsert_latest(current: DataFrame, incoming: DataFrame, key: str | Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Replace documents by key where ``incoming`` is newer; keys absent from it are kept."""
    return latest_by_key(current.unionByName(incoming), key, order)
