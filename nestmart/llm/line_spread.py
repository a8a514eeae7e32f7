"""Removal of lines that spread over many sites.

Each line hash gets a HyperLogLog sketch of the sites it was seen on; sketches merge as the
aggregation proceeds, so a line that is everywhere costs no more than a rare one.  Lines
whose estimate lies near the threshold are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmart.llm.lines import drop_lines, line_table
from nestmart.llm.storage import stored

#: A line on at least so many sites is boilerplate.
MIN_SITES = 10
#: 2**12 registers: a standard error of about 1.6 %.
SKETCH_BITS = 12
#: Estimates within this part of the threshold are checked; over six standard errors.
NEAR = 0.1


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, sites, holder) of the lines on at least ``min_sites`` sites.

    ``lines`` is a line table.  ``sites`` is exact near the threshold and an estimate beyond;
    ``holder`` is the smallest id of a document with the line.
    """
    estimated = stored(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("place", F.lit(SKETCH_BITS))).alias("sites"),
            F.min("id").alias("holder"),
        )
        .where(F.col("sites") >= (1 - NEAR) * min_sites - 1)
    )
    near = estimated.where(F.col("sites") <= (1 + NEAR) * min_sites + 1)
    exact = (
        lines.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.count_distinct("place").alias("exact"))
    )
    return (
        estimated.join(exact, "line", "left")
        .withColumn("sites", F.coalesce("exact", "sites"))
        .where(F.col("sites") >= min_sites)
        .drop("exact")
    )


def remove_spread_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """The documents without the lines that at least ``min_sites`` sites have in common.

    Lines are compared in lower case with single spaces.  The document with the smallest id
    keeps its copy of each line, so no content is lost.  A document of which no word is left
    goes; all others keep all their columns.

    Null, empty and blank texts have no lines and stay.  Documents without a site are one
    site.  Rows that repeat an id and text are treated alike.  A document without an id never
    holds a line for others unless no holder has one.
    """
    lines = line_table(documents, id_column, text_column, site_column)
    spread = spread_lines(lines, min_sites)
    doomed = lines.join(spread, "line").where(~F.col("id").eqNullSafe(F.col("holder")))
    return drop_lines(documents, doomed, id_column, text_column)
