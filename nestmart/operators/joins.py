"""Join shapes of the star schema.

No join here is hinted.  Adaptive execution measures each side at run time and turns a
sort-merge join into a broadcast hash join only when the measured side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that the shuffle join stays.
That is the size check a manual ``broadcast()`` would need, made on real sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def outer_join_all(spine: DataFrame, key: str, relations: Sequence[DataFrame]) -> DataFrame:
    """Pad-and-multiply join: every spine row meets every row of each relation with the same
    key, or one NULL row when the relation has none for it.

    Each relation is left-joined on ``spine.key``; the output keeps the spine's key, never a
    coalesced one.  All joins share the key, so after the first shuffle the spine stays
    hash-partitioned on it and later joins add no exchange on the spine side.
    """
    out = spine
    for rel in relations:
        rel_key = f"_k_{key}"
        renamed = rel.withColumnRenamed(key, rel_key)
        out = out.join(renamed, out[key] == renamed[rel_key], "left").drop(rel_key)
    return out


def join_keep_unused(pairs: DataFrame, dim: DataFrame, pair_key: str, dim_key: str) -> DataFrame:
    """Full join of pairs to a dimension: unused members and unmatched pairs both stay."""
    return pairs.join(dim, pairs[pair_key] == dim[dim_key], "full")


def lookup(df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join for display columns; ``dim`` must hold at most one row per key."""
    return df.join(dim.select(key, *columns), key, "left")
