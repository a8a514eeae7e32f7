"""How much each filter of a chain really removes, in every order the chain could run.

A document that fails several filters is removed by whichever comes first, so what a filter
removes depends on its place.  Everything follows from what each coalition of filters would
remove together: a filter's step removes what its coalition with the earlier filters removes
beyond theirs, and its fair share over all orders, the Shapley value, is the efficient linear
model that fits the coalitions best under the Shapley kernel.  That least-squares problem is
solved in rational numbers.  Its matrix does not depend on the corpus, so one solution turns
the coalitions of any number of parts into exact shares.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmart.llm.storage import stored
from nestmart.llm.text import BETWEEN_SPACES, Words, text_slices

#: The filters of ``judge_documents`` by letter; filter k sets bit k of ``failures``.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = np.frombuffer(b"#$%&*|", dtype=np.uint8)
_REPEATED = 1 << FILTERS.index("E")


def _count(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    out = np.zeros(len(offsets) - 1, dtype=np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(marked, offsets[filled], dtype=np.int64)
    return out


def _failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The filters on a text alone that each text fails, as bits."""
    words = Words(data, offsets, BETWEEN_SPACES)
    hashes = words.hashes()
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
    capitals = _count((data >= 0x41) & (data <= 0x5A), offsets)
    characters = _count((data & 0xC0) != 0x80, offsets)
    failed = (
        words.counts < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * words.counts,
        100 * capitals > MAX_CAPITALS_PERCENT * characters,
        _count(np.isin(data, SYMBOLS), offsets) > 0,
    )
    return sum(f.astype(np.int32) << k for k, f in enumerate(failed))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            columns = [rows.column(name) for name in ("id", "part", "digest")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(_failures(data, offsets), pa.int32())], names=["id", "part", "digest", "failures"]
            )


def judge_documents(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """(part, failures, good, toxic) of every row of documents.

    ``failures`` has a bit for each filter that the text fails: fewer than 50 words; fewer than
    65 distinct words in a hundred; over 5 capital letters A-Z in a hundred characters; one of
    ``#$%&*|``; the text of a smaller id.  ``good`` and ``toxic`` tell whether any row of
    ``labels`` gives the id a quality or toxic of 1.

    A null text counts as empty and a null part as ''.  A row without an id has no label, is no
    repeat and repeats nothing.  Rows that repeat an id and text are judged alike.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    kind = texts.schema["id"].dataType.simpleString()
    judged = stored(texts.mapInArrow(_judge, f"id {kind}, part string, digest binary, failures int"))
    named = judged.where("id is not null")
    # The first id of each text, looked up by id: a much copied text brings no task many rows.
    first = named.groupBy("digest").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_set("digest").alias("first_of"))
    marks = labels.select(F.col("doc_id").alias("id"), "quality", "toxic").groupBy("id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    is_first = F.coalesce(F.array_contains("first_of", F.col("digest")), F.lit(False))
    columns = (
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    failures = F.col("failures").bitwiseOR(F.when(is_first, 0).otherwise(_REPEATED)).alias("failures")
    unnamed = judged.where("id is null").select("part", "failures", F.lit(False).alias("good"), F.lit(False).alias("toxic"))
    return named.join(first, "id", "left").join(marks, "id", "left").select("part", failures, *columns).union(unnamed)


def shapley_weights(players: int) -> list[list[int]]:
    """Weights that turn the values of all coalitions into ``players!`` times each player's share.

    Coalition S, a bit per player, has place S.  The shares x minimise the sum over all
    coalitions but none and all of ``k(S) * (value(S) - value(0) - sum of x in S) ** 2`` with the
    Shapley kernel k, while they sum up to ``value(all) - value(0)``.  The normal equations with
    that condition are solved for the value of every coalition at once.
    """
    everyone = (1 << players) - 1
    rows = [[Fraction(0)] * (players + 1 + everyone + 1) for _ in range(players + 1)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        kernel = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [p for p in range(players) if coalition >> p & 1]
        for p in members:
            for other in members:
                rows[p][other] += kernel
            rows[p][players + 1 + coalition] += kernel
            rows[p][players + 1] -= kernel
    for p in range(players):
        rows[p][players] = rows[players][p] = Fraction(1)
    rows[players][players + 1 + everyone] += 1
    rows[players][players + 1] -= 1
    for at in range(players + 1):
        pivot = next(r for r in range(at, players + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(players + 1):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at], strict=True)]
    return [[int(x * factorial(players)) for x in row[players + 1 :]] for row in rows[:players]]


def _steps(filters: str) -> Column:
    """A literal array with every step of every order: its filter and the coalition before it."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order):
            steps.append({"filter_order": "".join(filters[f] for f in order), "step": step + 1, "k": k, "before": before})
            before |= 1 << k
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, k int, before int>>")


def audit_filters(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, for each part of a corpus.

    ``judged`` has a row per document: (part, failures, good, toxic), bit k of ``failures`` for
    filter k.  The result has a row per part, order and step with the number of documents that
    are kept after the step, that it removes, that fail its filter but went earlier, that fail
    no other filter, the good and toxic ones among those it removes, and what its filter removes
    summed over all orders.  Rows with a null in ``failures`` fail nothing; an empty table has
    no parts.  The number of orders is the factorial of the number of filters.
    """
    coalitions = range(1 << len(filters))
    tally = judged.groupBy("part", F.coalesce("failures", F.lit(0)).alias("failures")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def removed_by_coalition(count: str) -> Column:
        return F.array(*(F.sum(F.when(F.col("failures").bitwiseAND(s) != 0, F.col(count)).otherwise(0)) for s in coalitions))

    parts = tally.groupBy("part").agg(
        F.sum("n").alias("n"), *(removed_by_coalition(c).alias(f"{c}_removed") for c in ("n", "good", "toxic"))
    )
    shares = F.array(
        *(
            F.aggregate(F.zip_with("n_removed", F.lit(weights), lambda v, w: v * w), F.lit(0).cast("long"), lambda a, b: a + b)
            for weights in shapley_weights(len(filters))
        )
    )
    k, before = F.col("at.k"), F.col("at.before")
    own = F.expr("shiftleft(1, at.k)")
    after, everyone = before.bitwiseOR(own), len(coalitions) - 1

    def step_removes(counts: str) -> Column:
        return F.get(counts, after) - F.get(counts, before)

    return parts.withColumn("shares", shares).withColumn("at", F.explode(_steps(filters))).select(
        "part",
        "at.filter_order",
        "at.step",
        (F.col("n") - F.get("n_removed", after)).alias("kept"),
        step_removes("n_removed").alias("removed"),
        (F.get("n_removed", own) - step_removes("n_removed")).alias("redundant"),
        (F.get("n_removed", F.lit(everyone)) - F.get("n_removed", F.lit(everyone).bitwiseXOR(own))).alias("unique_fails"),
        step_removes("good_removed").alias("good_lost"),
        step_removes("toxic_removed").alias("toxic_lost"),
        F.get("shares", k).alias("shapley"),
    )
