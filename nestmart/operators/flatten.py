"""Lateral flattening of nested collections.

All flattening is inner: a parent whose collection is empty or NULL yields no row.  Each
is a narrow ``Generate`` in the plan, so it runs inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_object(df: DataFrame, map_col: str, key_name: str = "key", value_name: str = "value",
                   keep: Sequence[str] = ()) -> DataFrame:
    """One ``(key, value)`` row per member of a map column."""
    return df.select(*keep, F.explode(map_col).alias(key_name, value_name))


def flatten_array(df: DataFrame, array_col: str, alias: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of an array column, carrying the ``keep`` columns."""
    return df.select(*keep, F.explode(array_col).alias(alias))


def flatten_path(df: DataFrame, keep: Sequence[str], levels: Sequence[tuple[str, str]]) -> DataFrame:
    """Flatten nested arrays level by level.

    ``levels`` is a list of ``(array expression, alias)``; each expression may refer to the
    alias of the level above, e.g. ``[("history", "h"), ("h.category_ids", "c")]``.  The
    ``keep`` columns and every level's alias are carried down.
    """
    out = df
    carried = list(keep)
    for expr, alias in levels:
        out = out.select(*carried, F.explode(F.expr(expr)).alias(alias))
        carried.append(alias)
    return out
