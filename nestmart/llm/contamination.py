"""Benchmark passages in training documents.

Every item of a benchmark is cut into windows of consecutive words.  The hashes of the
windows are broadcast, each task slides the same windows over the words of its documents,
and a hash that hits counts only if the words themselves agree.  Hit words can be cut out,
or documents with too many of them dropped.

A benchmark larger than ``BLOCK_BYTES`` is broadcast in blocks, one pass over the documents
for each, so what an executor holds doesn't grow with the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmart.llm.columns import unused_names
from nestmart.llm.text import LETTERS_AND_DIGITS, Words, lower_ascii, prefix_hashes, span_hashes, text_slices

BLOCK_BYTES = 4 << 20
#: The same words as ``LETTERS_AND_DIGITS`` finds, in one text.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_FILTER_BITS = 20


@dataclass
class _Windows:
    """All windows of one length: hashes in order, where their words are and whose they are."""

    length: int
    hashes: np.ndarray
    places: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    maybe: np.ndarray


@dataclass
class _Block:
    names: list[str | None]
    words: np.ndarray
    windows: list[_Windows]


def _block_of(items: list[tuple[str | None, str | None]], window: int) -> _Block:
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.string())], names=["text"])
    words, firsts = [np.zeros(0, np.uint64)], []
    total = 0
    for _, data, offsets in text_slices(batch, "text"):
        found = Words(lower_ascii(data), offsets, LETTERS_AND_DIGITS)
        words.append(found.hashes())
        firsts.append(found.first[:-1] + total)
        total += len(words[-1])
    flat = np.concatenate(words)
    first = np.concatenate([*firsts, [total]]).astype(np.int64)
    lengths = np.minimum(np.diff(first), window)
    prefix = prefix_hashes(flat)
    out = []
    for length in np.unique(lengths[lengths > 0]):
        of = np.flatnonzero(lengths == length)
        runs = first[of + 1] - first[of] - length + 1
        item = np.repeat(of, runs)
        place = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs) + first[item]
        hashes = span_hashes(prefix, place, place + length)
        order = np.lexsort((item, hashes))
        hashes, item, place = hashes[order], item[order], place[order]
        fresh = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        bounds = np.concatenate([np.flatnonzero(fresh), [len(hashes)]])
        out.append(_Windows(int(length), hashes[fresh], place[fresh], bounds, item, maybe))
    return _Block([name for name, _ in items], flat, out)


def _hits(block: _Block, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words some window covers, and the items found in each text."""
    hashes = words.hashes()
    prefix = prefix_hashes(hashes)
    text_end = np.repeat(words.first[1:], words.counts)
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    items: dict[int, set[str]] = {}
    for w in block.windows:
        starts = np.flatnonzero(text_end >= np.arange(len(hashes)) + w.length)
        found = span_hashes(prefix, starts, starts + w.length)
        likely = w.maybe[found >> np.uint64(64 - _FILTER_BITS)]
        starts, found = starts[likely], found[likely]
        entry = np.minimum(np.searchsorted(w.hashes, found), len(w.hashes) - 1)
        agree = w.hashes[entry] == found
        for step in range(w.length):
            agree &= block.words[w.places[entry] + step] == hashes[starts + step]
        starts, entry = starts[agree], entry[agree]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + w.length, -1)
        texts = np.searchsorted(words.first, starts, side="right") - 1
        for text, e in np.unique(np.stack([texts, entry], axis=1), axis=0) if len(texts) else ():
            names = (block.names[i] for i in w.items[w.item_bounds[e] : w.item_bounds[e + 1]])
            items.setdefault(int(text), set()).update(n for n in names if n is not None)
    return np.cumsum(change[:-1]) > 0, items


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words = Words(lower_ascii(data), offsets, LETTERS_AND_DIGITS)
                covered, items = _hits(shared.value, words)
                at = np.flatnonzero(covered)
                bounds = np.searchsorted(at, words.first)
                position = at - np.repeat(words.first[:-1], np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        rows.column("text_key"),
                        pa.array(words.counts.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(position.astype(np.int32))),
                        pa.array([sorted(items.get(i, ())) for i in range(rows.num_rows)], pa.list_(pa.string())),
                    ],
                    names=["id", "text_key", "n_words", "hit_words", "items"],
                )

    return run


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """What each document shares with the benchmark: (id, text_key, n_words, hit_words, items).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    Rows that repeat an id and text are one document and give one row.  ``hit_words`` has the positions, from 0, of all words inside an occurrence of a window;
    an item of fewer than ``window`` words is one window.  ``items`` has the ids of the items
    found, as strings in order.  ``text_key`` is a hash of the text.

    Null and empty texts have no words and items without words match nothing.  An item
    without an id still marks words but isn't listed; items that repeat an id are listed
    once.  An empty benchmark hits nothing.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).cast("string").alias("text")
    )
    kind = texts.schema["id"].dataType.simpleString()
    listed = benchmark.select(F.col(item_column).cast("string").alias("name"), F.col(item_text_column).alias("words"))
    size = listed.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    parts = []
    for number in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("name", "words"), F.lit(blocks)) == number).collect()
        shared = spark.sparkContext.broadcast(_block_of([tuple(r) for r in rows], window))
        parts.append(
            texts.mapInArrow(
                _scan(shared), f"id {kind}, text_key bigint, n_words bigint, hit_words array<int>, items array<string>"
            )
        )
    if blocks == 1:
        return parts[0].dropDuplicates(["id", "text_key"])
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    def union(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    return together.groupBy("id", "text_key").agg(F.max("n_words").alias("n_words"), union("hit_words"), union("items"))


def is_contaminated(hit_words: Column, n_words: Column, percent: int = 5) -> Column:
    """Whether any word is hit and the hit words are at least the given part of all."""
    return (hit_words > 0) & (100 * hit_words >= percent * n_words)


def without_words(text: str | None, hit_words: list[int] | None) -> str | None:
    """The text without the words at the given positions and what stands between them."""
    if not text or not hit_words:
        return text
    spans = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for k, word in enumerate(hit_words):
        if k == 0 or hit_words[k - 1] != word - 1:
            kept.append(text[at : spans[word][0]])
        at = spans[word][1]
    return "".join([*kept, text[at:]])


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 5,
    spans: bool = False,
    **options,
) -> DataFrame:
    """The documents without those that are contaminated, or with hit words cut from these.

    A document is contaminated if at least ``percent`` of its words are hit.  All others stay
    as they are, with all columns.  ``options`` go to ``benchmark_hits``.
    """
    hits = benchmark_hits(documents, benchmark, id_column, text_column, **options)
    name, key, words = unused_names(documents, "id", "key", "hits")
    found = hits.where(is_contaminated(F.size("hit_words"), F.col("n_words"), percent)).select(
        F.col("id").alias(name), F.col("text_key").alias(key), F.col("hit_words").alias(words)
    )
    same = documents[id_column].eqNullSafe(F.col(name)) & (F.xxhash64(documents[text_column]) == F.col(key))
    if not spans:
        return documents.join(found, same, "left_anti")
    cut = F.udf(without_words, "string", useArrow=True)
    found = found.dropDuplicates([name, key])
    return documents.join(found, same, "left").withColumn(
        text_column, F.when(F.col(words).isNull(), F.col(text_column)).otherwise(cut(F.col(text_column), F.col(words)))
    ).drop(name, key, words)
