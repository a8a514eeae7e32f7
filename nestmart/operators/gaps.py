"""Gaps to neighbouring counts in a ranking, without a window over all ranked rows.

A ranking over ``N`` groups only has as many distinct counts as there are values; ``P``
pairs spread over groups give at most about ``sqrt(2P)`` of them.  The only global window
runs over that table of distinct counts, which is joined back to the groups (small enough
for adaptive execution to broadcast it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _neighbours(groups: DataFrame, count_col: str) -> DataFrame:
    values = groups.select(F.col(count_col).alias("_v")).distinct()
    w = Window.orderBy("_v")
    return values.select(
        "_v",
        F.lead("_v").over(w).alias("_higher"),
        F.lag("_v").over(w).alias("_lower"),
    )


def distinct_value_gaps(groups: DataFrame, count_col: str) -> DataFrame:
    """Add ``next_diff`` (next higher distinct count minus this) and ``prev_diff`` (this
    minus next lower distinct count); NULL at the two ends, equal for tied groups."""
    nb = _neighbours(groups, count_col)
    joined = groups.join(nb, groups[count_col] == nb["_v"], "left")
    return joined.select(
        *[groups[c] for c in groups.columns],
        (F.col("_higher") - F.col(count_col)).alias("next_diff"),
        (F.col(count_col) - F.col("_lower")).alias("prev_diff"),
    )


def adjacent_row_gaps(groups: DataFrame, count_col: str, tie_order: Sequence[Column]) -> DataFrame:
    """Gaps to the adjacent rows of a ranking by ``count_col`` descending, then ``tie_order``.

    ``next_diff`` is the previous row's count minus this one (NULL on the first row) and
    ``prev_diff`` this count minus the next row's (NULL on the last).  Inside a run of tied
    counts both are 0, except that the first row of the run carries the gap up and the last
    row the gap down.  The first and last row of each run are found by a grouped min/max
    over a sort key, so no window spans the groups.
    """
    sort_key = F.struct(*tie_order)
    keyed = groups.withColumn("_sort", sort_key)
    runs = keyed.groupBy(F.col(count_col).alias("_v")).agg(
        F.min("_sort").alias("_first"), F.max("_sort").alias("_last")
    )
    nb = _neighbours(groups, count_col)
    runs = runs.join(nb, "_v")
    joined = keyed.join(runs, keyed[count_col] == runs["_v"], "left")
    is_first = F.col("_sort") == F.col("_first")
    is_last = F.col("_sort") == F.col("_last")
    next_diff = F.when(is_first, F.col("_higher") - F.col(count_col)).otherwise(F.lit(0))
    prev_diff = F.when(is_last, F.col(count_col) - F.col("_lower")).otherwise(F.lit(0))
    return joined.select(
        *[keyed[c] for c in groups.columns],
        next_diff.cast("bigint").alias("next_diff"),
        prev_diff.cast("bigint").alias("prev_diff"),
    )
