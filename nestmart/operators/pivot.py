"""Cross-tabulation whose columns come from a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_by_dimension(df: DataFrame, row: str, col_key: str, count_col: str, dim: DataFrame,
                       dim_key: str, dim_name: str, counted: bool = False) -> DataFrame:
    """Count ``count_col`` per ``row`` and per dimension member, one column per member.

    The members are read from ``dim`` in key order, so a member with no rows still gets a
    column (of zeros); a member without a key gets none.  Columns are named by the member's
    name, or by name and key where several members share a name.  The member list reaches
    the driver: it is as long as the result is wide.  With ``counted``, ``count_col`` holds
    counts already, and they are added up.
    """
    members = dim.filter(F.col(dim_key).isNotNull()).groupBy(dim_key).agg(F.min(dim_name).alias("_name")).orderBy(dim_key).collect()
    keys = [m[dim_key] for m in members]
    names = [str(m["_name"]) for m in members]
    names = [n if names.count(n) == 1 else f"{n} ({k})" for n, k in zip(names, keys, strict=True)]
    wide = df.groupBy(row).pivot(col_key, keys).agg((F.sum if counted else F.count)(count_col))
    return wide.select(
        F.col(row),
        *[F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("bigint").alias(n) for k, n in zip(keys, names, strict=True)],
    )
