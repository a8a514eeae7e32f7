"""Near-duplicate documents by min-max hashing.

A document is its set of distinct word shingles.  Under each permutation of the hash values
both the least and the greatest value are kept: either is shared by two documents with a
probability equal to the Jaccard similarity of their sets, so half the permutations give a
signature of the same length.  Bands of signature values name buckets; documents that share
a bucket are candidates, and a link is made only after the full sets were compared.

Within a large bucket not all pairs are compared.  Each round compares its members with a
few of them, the pivots, and merges what is linked; buckets whose members all ended up in
one component are done.  The others go on with more pivots until every pair that could still
join two components was compared, so no component is lost to skew.  Pairs that cannot be
similar, because too many shingles of one occur in no other candidate, are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmart.llm.components import connected_components
from nestmart.llm.storage import stored
from nestmart.llm.text import BETWEEN_SPACES, Words, lower_ascii, mix, shingles, text_slices

#: Two documents with similarity 0.8 miss all 32 bands of 6 values once in 17,000 times; with
#: 0.85, once in four million times.
BANDS = 32
BAND_VALUES = 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Buckets of so many members are compared whole.
FEW = 8
#: How many times more pivots each round takes than the one before.
PIVOT_GROWTH = 512

_FACTORS = (mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1001, 1001 + PERMUTATIONS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after another, and their bounds."""
    words = Words(lower_ascii(data), offsets, BETWEEN_SPACES)
    runs, begins = shingles(words.hashes(), words.first, size)
    sets = [np.unique(runs[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return (np.concatenate(sets) if sets else runs), bounds


def _band_keys(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of band keys for each non-empty set that starts at begins."""
    small = values.astype(np.uint32)
    signature = np.empty((2 * PERMUTATIONS, len(begins)), dtype=np.uint64)
    for k in range(PERMUTATIONS):
        permuted = small * _FACTORS[k] + _SHIFTS[k]
        signature[2 * k] = np.minimum.reduceat(permuted, begins)
        signature[2 * k + 1] = np.maximum.reduceat(permuted, begins)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(begins), axis=1)
    for value in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[value::BAND_VALUES])
    return keys.T


def _sketch(id_column: str, text_column: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text_column):
                values, bounds = _shingle_sets(data, offsets, size)
                counts = np.diff(bounds)
                filled = np.flatnonzero(counts)
                first, second = np.zeros((2, len(counts)), dtype=np.uint64)
                keys = np.zeros(0, dtype=np.uint64)
                if len(filled):
                    begins = bounds[filled]
                    first[filled] = np.add.reduceat(values, begins)
                    second[filled] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), begins)
                    keys = _band_keys(values, begins).reshape(-1)
                places = np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(id_column),
                        pa.array(counts),
                        pa.array(first.view(np.int64)),
                        pa.array(second.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(places), pa.array(keys.view(np.int64))),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _full_sets(id_column: str, text_column: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text_column):
                values, bounds = _shingle_sets(data, offsets, size)
                sets = pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(id_column), sets], names=["id", "shingles"])

    return run


def _similar(threshold_percent: int):
    """Keeps the pairs whose sets share at least the given part of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_low"), batch.column("set_high"), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([one, two]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= threshold_percent * (len(both) - shared))
            yield batch.select(["low", "high"]).filter(pa.array(linked, pa.bool_()))

    return run


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (shingle, id) per shingle of each set."""
    for batch in batches:
        for k in range(batch.num_rows):
            values = np.frombuffer(batch.column("shingles")[k].as_buffer(), dtype=np.int64)
            ids = batch.column("id").take(pa.array(np.full(len(values), k)))
            yield pa.RecordBatch.from_arrays([pa.array(values), ids], names=["shingle", "id"])


def _lone_shingles(documents: DataFrame, full_sets: DataFrame) -> DataFrame:
    """(id, lone): how many shingles of each document no other of the documents has."""
    kind = full_sets.schema["id"].dataType.simpleString()
    each = full_sets.join(documents, "id", "left_semi").mapInArrow(_each_shingle, f"shingle bigint, id {kind}")
    alone = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("id")).where("holders = 1")
    lone = alone.groupBy("id").agg(F.count(F.lit(1)).alias("lone"))
    return documents.join(lone, "id", "left").select("id", F.coalesce("lone", F.lit(0).cast("long")).alias("lone"))


def _open_buckets(members: DataFrame, forest: DataFrame, compared: int) -> DataFrame:
    """The members of buckets of more than ``compared`` that lie in more than one component."""
    placed = members.join(forest.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    still_open = (
        placed.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.min("component").alias("least"),
            F.max("component").alias("most"),
            F.max_by("id", F.struct(-F.col("lone"), F.hash("id"))).alias("centre"),
        )
        .where((F.col("least") < F.col("most")) & (F.col("size") > compared))
        .select("bucket", "size", "centre")
    )
    placed = placed.join(still_open, "bucket")
    together = placed.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    return stored(placed.join(together, "id"))


def _pivot_pairs(placed: DataFrame, is_pivot: Column, threshold_percent: int) -> DataFrame:
    """Each member of a bucket with each pivot of it that may be similar and isn't linked yet.

    What two sets share is at most what the lone shingles of either leave, if those of both
    were counted; ``lone`` is null where they weren't.  Two documents meet only in the first
    bucket that they have in common, and two pivots only once.
    """
    placed = placed.withColumn("is_pivot", is_pivot)
    pivots = placed.where("is_pivot").select(
        "bucket",
        F.col("id").alias("pivot"),
        F.col("component").alias("pivot_component"),
        F.col("n_shingles").alias("pivot_shingles"),
        F.col("lone").alias("pivot_lone"),
        F.col("buckets").alias("pivot_buckets"),
    )
    counted = F.col("lone").isNotNull() & F.col("pivot_lone").isNotNull()
    lone, pivot_lone = (F.when(counted, F.col(name)).otherwise(0) for name in ("lone", "pivot_lone"))
    most = F.least(F.col("n_shingles") - lone, F.col("pivot_shingles") - pivot_lone)
    union = F.col("n_shingles") + F.col("pivot_shingles") - most
    return (
        placed.join(pivots, "bucket")
        .where((F.col("component") != F.col("pivot_component")) & (100 * most >= threshold_percent * union))
        .where(~F.col("is_pivot") | (F.col("id") < F.col("pivot")))
        .where(F.array_min(F.array_intersect("buckets", "pivot_buckets")) == F.col("bucket"))
        .select(F.least("id", "pivot").alias("low"), F.greatest("id", "pivot").alias("high"))
        .distinct()
    )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold_percent: int = 80,
    shingle_words: int = 5,
) -> DataFrame:
    """The near-duplicate group of every document: (id, n_shingles, component_id, kept).

    Words are what spaces, tabs and line breaks separate, with A-Z in lower case; a text of
    fewer than ``shingle_words`` words is one shingle.  Two documents are linked if their
    shingle sets share ``threshold_percent`` of their union; a component is everything that
    links connect, named by its smallest id.  ``kept`` marks the one document of each
    component that bears this id.

    Null and empty texts are linked with nothing and kept.  Rows that repeat an id are one
    document.  A row without an id gets the component of an equal text, or null, and is kept.
    Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(
            _sketch("id", "text", shingle_words),
            f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>",
        )
    )
    same_set = ["set_a", "set_b", "n_shingles"]
    sets = sketches.where("n_shingles > 0 and id is not null").groupBy(same_set).agg(
        F.min("id").alias("first_id"), F.first("bands").alias("bands")
    )
    banded = sets.select(F.explode("bands").alias("bucket"), F.col("first_id").alias("id"), "n_shingles")
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("pivot")).where("members > 1")
    members = stored(banded.join(shared, "bucket"))
    candidates = members.select("id").distinct()
    full_sets = stored(
        texts.join(candidates, "id", "left_semi").mapInArrow(
            _full_sets("id", "text", shingle_words), f"id {kind}, shingles binary"
        )
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        with_low = pairs.join(full_sets.select(F.col("id").alias("low"), F.col("shingles").alias("set_low")), "low")
        with_both = with_low.join(
            full_sets.select(F.col("id").alias("high"), F.col("shingles").alias("set_high")), "high"
        )
        return with_both.select("low", "high", "set_low", "set_high").mapInArrow(
            _similar(threshold_percent), f"low {kind}, high {kind}"
        )

    # First every document meets the least id that it shares most buckets with.
    nearest = (
        members.where("id != pivot")
        .groupBy("id", "pivot")
        .count()
        .groupBy("id")
        .agg(F.max_by("pivot", F.struct("count", F.hash("pivot"))).alias("pivot"))
    )
    first_pairs = stored(nearest.select(F.least("id", "pivot").alias("low"), F.greatest("id", "pivot").alias("high")).distinct())
    forest = connected_components(confirmed(first_pairs))
    members = members.select("bucket", "id", "n_shingles").withColumn("lone", F.lit(0).cast("long"))
    placed = _open_buckets(members, forest, 0)
    # Edits of a much copied text leave shingles that no other copy has.
    lone = _lone_shingles(placed.where(F.col("size") > FEW).select("id").distinct(), full_sets)
    members = stored(placed.select("bucket", "id", "n_shingles").join(lone, "id", "left"))
    placed = _open_buckets(members, forest, 0)
    is_pivot, compared = (F.col("size") <= FEW) | (F.col("id") == F.col("centre")), FEW
    compared_pairs = first_pairs
    while not placed.isEmpty():
        pairs = stored(_pivot_pairs(placed, is_pivot, threshold_percent).join(compared_pairs, ["low", "high"], "left_anti"))
        compared_pairs = compared_pairs.unionByName(pairs)
        found = confirmed(pairs)
        forest = connected_components(forest.toDF("low", "high").unionByName(found))
        placed = _open_buckets(members, forest, compared)
        compared *= PIVOT_GROWTH
        # A bucket of so many members, or fewer, has all of them as pivots.
        is_pivot = F.pmod(F.xxhash64("id", "bucket", F.lit(compared)), F.col("size")) < compared
    groups = sets.select(*same_set, F.col("first_id").alias("node")).join(forest, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", F.when(F.col("n_shingles") == 0, F.col("id")))
    return sketches.drop("bands").join(groups, same_set, "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
