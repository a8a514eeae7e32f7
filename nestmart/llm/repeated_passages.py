"""Removal of passages that occur more than once, byte for byte.

A byte goes if any string of ``length`` bytes around it starts at another place too.  That
is what neighbours in a suffix array show: equal suffixes, as far as ``length`` bytes, stand
next to each other.  Sorting every suffix of a corpus would move hundreds of times its size,
so only suffixes near the edges of repeats are sorted:

1. Starts of strings are taken in cells, laid from anchors that depend on the content alone,
   so that equal strings lie at the same place of equal cells.  All strings of a cell share
   its core.  A core that occurs once rules the whole cell out; a cell that occurs again with
   everything around it is repeated throughout.  What is left is cut into smaller cells.
2. The suffixes that start in the last cells are range-partitioned by their leading bytes,
   with splitters that Spark samples, and sorted.  Each is compared with its neighbours, and
   the first and last of a partition with those of the partitions beside it.

The texts are stored once in buckets of their ids, so no pass moves them again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmart.llm.storage import stored
from nestmart.llm.text import mix, prefix_hashes, span_hashes, text_slices
from nestmart.workspace import Workspace

#: Sizes of the cells of starts; the core of a string has length - size + 1 bytes or more.
CELLS = (256, 16)
_GRAM = 16
_SLICE = 1 << 20
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_SUFFIX = "lead bigint, rest bigint"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _anchor_cells(prefix: np.ndarray, begin: int, end: int, length: int, size: int) -> np.ndarray:
    """First starts of the cells of one text that lies from begin to end.

    The anchor of a string is the place with the least hash among its first ``size``.
    """
    starts = np.arange(begin, end - length + size)
    grams = span_hashes(prefix, starts, starts + _GRAM)
    places = np.arange(len(grams), dtype=np.uint64)
    bits = np.uint64(max(int(len(grams)).bit_length(), 1))
    least = _sliding_least((grams >> bits << bits) | places, size)
    return np.unique(least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64) - size + 1


def _cells(length: int, size: int, parent: int | None):
    """The cells of each text with the hashes of their cores and of all their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", _SLICE):
                prefix = prefix_hashes(_BYTES[data])
                document, cells, core_starts = [], [], []
                for k in range(rows.num_rows):
                    begin, end = int(offsets[k]), int(offsets[k + 1])
                    if end - begin < length:
                        continue
                    if parent is None:
                        first = _anchor_cells(prefix, begin, end, length, size)
                    else:
                        inside = rows.column("cells")[k].values.to_numpy()
                        first = np.unique((inside[:, None] + np.arange(0, parent, size)).reshape(-1))
                    first = first[(first + size > 0) & (first <= end - begin - length)]
                    document.append(np.full(len(first), k))
                    cells.append(first)
                    core_starts.append(first + begin)
                if not document:
                    continue
                document, cells, at = map(np.concatenate, (document, cells, core_starts))
                ends = (offsets[1:] - offsets[:-1])[document]
                whole = (cells >= 0) & (cells + size - 1 + length <= ends)
                block = np.zeros(len(cells), dtype=np.uint64)
                block[whole] = span_hashes(prefix, at[whole], at[whole] + size - 1 + length)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id").take(pa.array(document)),
                        pa.array(cells),
                        pa.array(np.minimum(cells + size - 1, ends - length)),
                        pa.array(span_hashes(prefix, at + size - 1, at + length).view(np.int64)),
                        pa.array(block.view(np.int64), mask=~whole),
                    ],
                    names=["id", "first", "last", "core", "block"],
                )

    return run


def _suffixes(length: int, size: int):
    """The leading bytes of every string that starts in a cell, and a hash of all its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", _SLICE):
                prefix = prefix_hashes(_BYTES[data])
                for k in range(rows.num_rows):
                    end = int(offsets[k + 1] - offsets[k])
                    inside = rows.column("cells")[k].values.to_numpy()
                    first = np.unique((inside[:, None] + np.arange(size)).reshape(-1))
                    first = first[(first >= 0) & (first <= end - length)]
                    at = first + offsets[k]
                    lead = np.zeros(len(at), dtype=np.int64)
                    for step in range(7):
                        lead = (lead << 8) | data[at + step]
                    ids = rows.column("id").take(pa.array(np.full(len(at), k)))
                    rest = span_hashes(prefix, at, at + length).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lead), pa.array(rest), ids, pa.array(first)], names=["lead", "rest", "id", "first"]
                    )

    return run


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks sorted suffixes that equal the one before or after; ``edge`` where one is missing.

    The last row of a batch waits for the next batch.
    """
    part, held = TaskContext.get().partitionId(), None

    def judged(rows: pa.RecordBatch, opens: bool, closes: bool) -> pa.RecordBatch:
        lead, rest = (rows.column(c).to_numpy() for c in ("lead", "rest"))
        same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
        equal = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        edge = np.zeros(len(lead), dtype=np.int32)
        edge[0] += opens
        edge[-1] += 2 * closes
        rows = rows.append_column("equal", pa.array(equal)).append_column("edge", pa.array(edge))
        return rows.append_column("part", pa.array(np.full(len(lead), part, dtype=np.int32)))

    opened = False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if rows.num_rows > 2:
            # The last two rows come again with the next batch, the first of them only to be compared with.
            out = judged(rows, not opened, False)
            skip = int(opened)
            yield out.slice(skip, rows.num_rows - 1 - skip)
            held, opened = rows.slice(rows.num_rows - 2), True
        else:
            held = rows
    if held is not None:
        yield judged(held, not opened, True).slice(int(opened))


def _repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """(id, first) of the suffixes that another one equals."""
    kind = suffixes.schema["id"].dataType.simpleString()
    order = ["lead", "rest", "id", "first"]
    compared = stored(
        suffixes.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare_neighbours, f"{_SUFFIX}, id {kind}, first bigint, equal boolean, edge int, part int")
    )
    # Two rows for each partition at most: those that have a neighbour in another one.
    edges = compared.where("edge > 0").select("part", "edge", "lead", "rest", "id", "first").orderBy("part", "edge").collect()
    across = set()
    for one, two in zip(edges[:-1], edges[1:], strict=True):
        if one.part != two.part and (one.lead, one.rest) == (two.lead, two.rest):
            across |= {(one.id, one.first), (two.id, two.first)}
    repeated = compared.where("equal").select("id", "first")
    if not across:
        return repeated
    return repeated.unionByName(suffixes.sparkSession.createDataFrame(sorted(across), repeated.schema))


def _cut(length: int):
    """What is left of each text without the given ranges of starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, figures = [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                content = text.as_py().encode() if text.is_valid else b""
                change = np.zeros(len(content) + 1, dtype=np.int64)
                if ranges.is_valid:
                    first, last = (ranges.values.field(c).to_numpy() for c in ("first", "last"))
                    np.add.at(change, np.clip(first, 0, len(content)), 1)
                    np.add.at(change, np.clip(last + length, 0, len(content)), -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))
                left = np.frombuffer(content, dtype=np.uint8)[~gone].tobytes()
                kept.append(left)
                figures.append((len(content), len(content) - len(left), spans, hashlib.sha256(left).hexdigest()))
            n_bytes, removed, spans, digests = zip(*figures, strict=True) if figures else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(n_bytes, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(kept, pa.binary()),
                ],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400
) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every document.

    Every byte inside a string of ``length`` bytes that also starts elsewhere, in the same or
    another document, is removed; all strings are judged on the texts as they came.
    ``kept`` has the remaining UTF-8 bytes, which may begin or end within a character,
    ``n_spans`` counts the runs removed.  ``length`` must be over 300.

    A null text is empty.  Ids must name one text each: rows that repeat an id and text are
    one document and returned once.  A row without an id is compared with nothing.  Other columns are ignored.
    """
    spark = documents.sparkSession
    table = f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartition(buckets, "id")
        .dropDuplicates(["id", "text"])
        .write.bucketBy(buckets, "id")
        .option("path", Workspace.of(spark).fresh("llm"))
        .saveAsTable(table)
    )
    texts = spark.table(table)
    # The name served to write buckets; the rows stay where they are.
    spark.sql(f"DROP TABLE {table}")
    kind = texts.schema["id"].dataType.simpleString()
    found, open_cells, parent = [], texts.where("id is not null"), None
    for size in CELLS:
        cells = stored(
            open_cells.mapInArrow(
                _cells(length, size, parent), f"id {kind}, first bigint, last bigint, core bigint, block bigint"
            )
        )
        cores = cells.groupBy("core").agg(F.count(F.lit(1)).alias("core_cells")).where("core_cells > 1")
        shared = stored(cells.join(cores, "core"))
        blocks = (
            shared.where("block is not null")
            .groupBy("block")
            .agg(F.count(F.lit(1)).alias("block_cells"), F.min(F.struct("id", "first")).alias("example"))
            .where("block_cells > 1")
        )
        judged = stored(shared.join(blocks, "block", "left"))
        found.append(judged.where("block_cells is not null").select("id", F.greatest("first", F.lit(0)).alias("first"), "last"))
        # Of repeated cells one example goes on, for strings elsewhere that share a part of it.
        example = (F.col("example") == F.struct("id", "first")) & (F.col("core_cells") > F.col("block_cells"))
        left = judged.where(F.col("block_cells").isNull() | example).groupBy("id").agg(F.collect_set("first").alias("cells"))
        open_cells, parent = texts.join(left, "id"), size
    repeated = _repeated_suffixes(open_cells.mapInArrow(_suffixes(length, CELLS[-1]), f"{_SUFFIX}, id {kind}, first bigint"))
    found.append(repeated.select("id", "first", F.col("first").alias("last")))
    ranges = found[0]
    for more in found[1:]:
        ranges = ranges.unionByName(more)
    ranges = ranges.groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    return (
        texts.join(ranges, "id", "left")
        .mapInArrow(
            _cut(length), f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
        )
        .withColumnRenamed("id", id_column)
    )
