"""Approximate distinct counts that are exact for small groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: Sequence[str], value: str, rsd: float = 0.01,
                              exact_below: int | None = None) -> DataFrame:
    """``estimate`` of distinct non-null ``value`` per group, by HyperLogLog++.

    With ``exact_below`` set, groups whose sketch estimate is under ``4 * exact_below`` are
    counted exactly instead: at a relative error of ``rsd`` a group of true size
    ``exact_below`` or more is estimated below four times that only with negligible
    probability, and groups that small are cheap to count exactly.  The exact pass reads
    only the small groups' rows, de-duplicated map-side.
    """
    g = list(group)
    sketch = df.groupBy(*g).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))
    if exact_below is None:
        return sketch
    small = sketch.filter(F.col("estimate") < 4 * exact_below).select(*g)
    pairs = df.join(small, g, "left_semi").select(*g, value).filter(F.col(value).isNotNull()).distinct()
    exact = pairs.groupBy(*g).agg(F.count(F.lit(1)).cast("double").alias("_exact"))
    out = sketch.join(exact, g, "left")
    return out.select(*g, F.coalesce(F.col("_exact"), F.col("estimate")).alias("estimate"))
