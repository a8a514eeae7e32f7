"""Order-dependent operators that stay distributed.

* :func:`previous_within` is ``lag`` per key that survives a key holding a third of all
  rows: the window runs per ``(key, bucket)`` and only the per-bucket last values are
  windowed per key.
* :func:`previous_row` is the same without a bucket of the caller's: rows are dealt into ranges
  of equal size, which hand their last row on to the next one.
* :func:`last_marked` carries the last non-NULL marker forward per key, the same way.
* :func:`number_rows` numbers rows in a global order without pulling them into one task.
* :func:`walk_chains` follows ``next`` links forwards, twice as far in each round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_within(df: DataFrame, key: str, order: Sequence[str], value: str,
                    bucket: Column, out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the row before this one among the rows of the same key.

    ``bucket`` must be monotone in ``order`` (e.g. the hour of a timestamp that leads the
    order).  Rows are windowed per ``(key, bucket)``; the first row of a bucket takes the
    last value of the key's nearest earlier bucket, found by a window over one row per
    ``(key, bucket)``.  A hot key is thereby spread over its buckets.
    """
    ordered = df.withColumn("_bucket", bucket)
    order_struct = F.struct(*order)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    with_lag = ordered.withColumn("_lag", F.lag(value).over(w)).withColumn(
        "_pos", F.row_number().over(w)
    )
    tails = ordered.groupBy(key, "_bucket").agg(F.max_by(F.col(value), order_struct).alias("_tail"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    tails = tails.select(key, "_bucket", F.lag("_tail").over(wb).alias("_before"))
    joined = with_lag.join(tails, [key, "_bucket"], "left")
    previous = F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_lag"))
    return joined.withColumn(out, previous).drop("_bucket", "_lag", "_pos", "_before")


def previous_row(df: DataFrame, key: str, order: Sequence[str], value: str, out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the row before this one among the rows of the same key.

    The rows are split into ranges of ``(key, order)`` whose bounds come from a sample, so
    however many rows a key has and whatever values they are ordered by, no task gets more
    than about its share.  The ranges are checkpointed: their bounds must not move once rows
    were compared.
    """
    dealt = df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    return previous_within(dealt, key, order, value, F.col("_range"), out).drop("_range")


def last_marked(df: DataFrame, key: str, order: Sequence[str], marker: Column, bucket: Column,
                out: str = "marked") -> DataFrame:
    """Add ``out``: ``marker`` of the nearest row at or before this one (in ``order``) among
    the rows of the same key where ``marker`` is not NULL.

    ``bucket`` must be monotone in ``order``.  Inside each ``(key, bucket)`` a window carries
    the marker forward; rows before the bucket's first marker take the last marker of the
    key's earlier buckets, found by a window over one row per ``(key, bucket)``.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_marker", marker)
    w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = b.withColumn("_in", F.last("_marker", ignorenulls=True).over(w))
    # One row per (key, bucket), with the bucket's last marker or NULL when it has none.
    tails = b.groupBy(key, "_bucket").agg(
        F.max_by("_marker", F.when(F.col("_marker").isNotNull(), F.struct(*order))).alias("_tail")
    )
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = tails.select(key, "_bucket", F.last("_tail", ignorenulls=True).over(wb).alias("_before"))
    joined = inside.join(before, [key, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce("_in", "_before")).drop("_bucket", "_marker", "_in", "_before")


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_no") -> DataFrame:
    """Add 1-based row numbers in ``order``; the result is range-partitioned in that order.

    The sorted rows are checkpointed to the shared checkpoint folder, the row count of each
    partition is collected (one number per partition) and each partition's offset is added
    to the position inside it.  Partitions stay in order, so ``coalesce(1)`` of the result
    streams the rows in order.
    """
    spark = df.sparkSession
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    stored = sorted_df.checkpoint(eager=True)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    joined = stored.join(F.broadcast(offset_df), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return joined.withColumn(out, F.col("_offset") + local + 1).drop("_pid", "_mid", "_offset")


def walk_chains(pages: DataFrame, group: Sequence[str], node: str, nxt: str, is_start: Column) -> DataFrame:
    """Locate each node on the chain that reaches it from a start node.

    ``pages`` holds one row per ``(group, node)`` with its ``nxt`` link.  A chain begins at
    each row where ``is_start`` holds and follows ``nxt`` to the node of that name in the
    same group until the link is NULL or names no node or a start.  Returns ``group``,
    ``node``, ``chain_start`` and ``position`` (1-based); both NULL when no start reaches the
    node.  Where chains meet, the start with the fewest steps counts, then the least one.

    Every node has one link, so links can be doubled: a round extends all chains by as many
    steps as they have and then joins the links with themselves.  A chain of length ``L``
    takes about ``log2 L`` rounds; the walk ends when a round reaches no new node, which
    also ends cycles.  Rounds are checkpointed so plans stay short.
    """
    g = list(group)
    base = pages.select(*g, F.col(node).alias("_node"), F.col(nxt).alias("_next"), is_start.alias("_start"))
    enterable = base.filter(~F.col("_start")).select(*g, F.col("_node").alias("_next"))
    links = base.join(enterable, [*g, "_next"]).select(*g, "_node", F.col("_next").alias("_to")).checkpoint(eager=True)
    reached = base.filter("_start").select(
        *g, "_node", F.struct(F.lit(1).alias("position"), F.col("_node").alias("start")).alias("_at")
    ).checkpoint(eager=True)
    steps, known, before = 1, reached.count(), -1
    while known != before:
        further = reached.join(links, [*g, "_node"]).select(
            *g,
            F.col("_to").alias("_node"),
            F.struct((F.col("_at.position") + steps).alias("position"), F.col("_at.start").alias("start")).alias("_at"),
        )
        reached = reached.unionByName(further).groupBy(*g, "_node").agg(F.min("_at").alias("_at")).checkpoint(eager=True)
        onward = links.select(*g, F.col("_node").alias("_to"), F.col("_to").alias("_end"))
        links = links.join(onward, [*g, "_to"]).select(*g, "_node", F.col("_end").alias("_to")).checkpoint(eager=True)
        steps, known, before = 2 * steps, reached.count(), known
    return base.join(reached, [*g, "_node"], "left").select(
        *g,
        F.col("_node").alias(node),
        F.col("_at.start").alias("chain_start"),
        F.col("_at.position").cast("int").alias("position"),
    )
