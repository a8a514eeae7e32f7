"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmart.llm.storage import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours, and then its smaller ones, to the least of all."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    upward = (
        both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "least").distinct()
    )
    lowest = upward.groupBy("node").agg(F.min("least").alias("lowest"))
    return (
        upward.join(lowest, "node")
        .select(F.explode(F.array("node", "least")).alias("high"), F.col("lowest").alias("low"))
        .where("high > low")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the least of its component.

    ``links`` has two columns of node ids.  Each step replaces links by links to smaller
    nodes without changing what is connected, until every component is a star around its
    least node; that takes about the logarithm of the longest path.  A node that very many
    others link to is only ever aggregated or joined, never gathered.
    """
    first, second = links.columns
    current = stored(
        links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .where("high > low")
        .distinct()
    )
    size = F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    before = current.select(*size).first()
    while True:
        current = stored(_towards_least(current))
        now = current.select(*size).first()
        if now == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
