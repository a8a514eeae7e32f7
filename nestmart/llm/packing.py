"""Packing documents into training sequences by minimum bin slack.

Each sequence takes the longest piece left and then the combination of other pieces that
fills the rest best, found by a subset-sum over the lengths that are left.  Pieces of one
length are interchangeable, so the plan is made on the number of pieces of each length, a
table no longer than a sequence, and a combination is repeated for as long as the pieces
last.  The pieces then find their places in the plan by their number among those of their
length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestmart.llm.storage import stored
from nestmart.llm.text import text_slices
from nestmart.llm.tokens import encoder


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill the capacity as far as any combination can.

    ``counts`` has the pieces left by length.  Bit s of ``sums`` tells whether some
    combination adds up to s; the steps that reached it are undone from the best sum.
    """
    sums, within = 1, (1 << (capacity + 1)) - 1
    steps = []
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], capacity // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= (sums << (length * copies)) & within
            left -= copies
            copies *= 2
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """The packing as (number of sequences, pieces of each length in one of them)."""
    left = {length: n for length, n in counts.items() if n}
    plan = []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = best_fill({k: n for k, n in left.items() if n and k <= capacity - longest}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        plan.append((repeats, chosen))
    return plan


class _Places:
    """The plan as arrays: where the k-th piece of a length lies."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        rows, used, first = [], {}, 0
        for repeats, chosen in plan:
            offset = 0
            for length, n in sorted(chosen.items(), reverse=True):
                start = used.get(length, 0)
                rows.append((length, start, first, n, offset))
                used[length] = start + n * repeats
                offset += n * length
            first += repeats
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self.lengths, self.starts, self.sequences, self.copies, self.offsets = table.T.copy()

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and its offset there."""
        wide = np.int64(1 << 48)
        row = np.searchsorted(self.lengths * wide + self.starts, lengths * wide + numbers, side="right") - 1
        nth = numbers - self.starts[row]
        return self.sequences[row] + nth // self.copies[row], self.offsets[row] + nth % self.copies[row] * lengths


def _cut(tokenizer, capacity: int, end_id: int):
    """The pieces of every document, numbered within the task among those of their length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                ids, bounds = encode(data, offsets, end_id)
                pieces = -(-np.diff(bounds) // capacity)
                document = np.repeat(np.arange(rows.num_rows), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = piece * capacity
                lengths = np.minimum(np.diff(bounds)[document] - starts, capacity)
                at = bounds[document] + starts
                content = ids.astype("<u4", copy=False)
                crcs = [zlib.crc32(content[a:b]) for a, b in zip(at.tolist(), (at + lengths).tolist(), strict=True)]
                order = np.argsort(lengths, kind="stable")
                ranked = lengths[order]
                nth = np.empty_like(lengths)
                nth[order] = np.arange(len(ranked)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(lengths, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id").take(pa.array(document)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array(crcs, pa.int64()),
                        pa.array(np.full(len(piece), part, dtype=np.int32)),
                        pa.array(nth),
                    ],
                    names=["id", "piece", "start", "length", "ids_crc32", "part", "nth"],
                )

    return run


def _place(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequences, offsets = shared.value.find(lengths, numbers)
            columns = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequences), pa.array(offsets)],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Where the ids of every document go: one row per piece.

    ``tokenizer`` is the content of a tokenizer's JSON file.  A document's ids are those of
    its text and ``end_id``.  Only documents longer than a sequence are cut, into pieces of
    full length and a rest.  A row has the document's id, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids_crc32`` (of the piece's ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset``; the pieces of a sequence
    follow each other without gaps from 0.

    A null or empty text is a document of ``end_id`` alone.  Every row is a document, also if
    it repeats an id or has none.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    definition = spark.sparkContext.broadcast(tokenizer)
    described = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = stored(
        texts.mapInArrow(_cut(definition, sequence_tokens, end_id), f"{described}, part int, nth bigint")
    )
    by_part = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces")))
    counts = {r.length: r.pieces for r in by_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = spark.sparkContext.broadcast(_Places(plan_sequences(counts, sequence_tokens)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("nth") + F.col("before"))
    return numbered.mapInArrow(
        _place(places), f"{described}, sequence_id bigint, offset bigint"
    ).withColumnRenamed("id", id_column)
