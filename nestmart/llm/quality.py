"""Quality rules: figures of each text, and lines that too many documents of a host share.

Normalised lines are hashed and their documents counted per host.  A line above the limit is
boilerplate in every document but the one with the smallest id, and a document that consists
mostly of such lines is rejected as depleted.  Exact copies of a text count as one document.
Everything is an expression or an aggregate of DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmart.llm.columns import unused_names
from nestmart.llm.lines import DOCUMENT, SPACES, drop_lines, line_table, lines_of

#: A line in more documents of one host than this is boilerplate there.
MAX_DOCUMENTS = 100
#: A document is depleted if boilerplate makes up more than this part of its lines.
MAX_REMOVED_PERCENT = 70


def _repeated_words(windows: Column, sorted_windows: Column) -> Column:
    """Words covered by equal 3-word windows, from (hash, position) in the order of hashes."""
    repeated = F.filter(
        sorted_windows,
        lambda w, k: (F.get(sorted_windows, k - 1)["hash"] == w["hash"]) | (F.get(sorted_windows, k + 1)["hash"] == w["hash"]),
    )
    return F.array_sort(F.transform(repeated, lambda w: w["at"]))


def text_figures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of each row.

    Words are what spaces, tabs and line breaks separate.  ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier one, and ``n_repeat_words`` the words inside 3-word windows
    that occur more than once in the text.  A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    full_lines = F.filter(lines_of(F.col("text")), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    ).select(
        "id",
        F.xxhash64("text").alias("text_key"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        (F.size(F.split(text, "[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        full_lines.alias("lines"),
    )
    hashed = split.select(
        *DOCUMENT,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda word, k: F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)),
        ).alias("windows"),
    )
    # Most texts repeat no window and need no sorting.
    in_order = F.sort_array(F.transform("windows", lambda w, k: F.struct(w.alias("hash"), k.alias("at"))))
    ordered = hashed.withColumn(
        "in_order", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), in_order)
    ).drop("windows")
    repeated = ordered.withColumn("at", _repeated_words(F.col("in_order"), F.col("in_order"))).drop("in_order")
    covered = F.aggregate(
        F.transform("at", lambda at, k: F.least(F.coalesce(F.get("at", k + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("at")


def frequent_lines(lines: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The rows of a line table that are boilerplate in their host, without each first holder."""
    counted = (
        lines.groupBy("place", "line")
        .agg(F.count_distinct("text_key").alias("documents"), F.min("id").alias("holder"))
        .where(F.col("documents") > max_documents)
    )
    return lines.join(counted, ["place", "line"]).where(~F.col("id").eqNullSafe(F.col("holder"))).distinct()


def quality_rules(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    max_removed_percent: int = MAX_REMOVED_PERCENT,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """The figures of every document with ``removed_chars``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or if more than
    ``max_repeat_percent`` of them lie in repeated 3-word windows.  It is depleted if lines
    that more than ``max_documents`` documents of its host have in common hold more than
    ``max_removed_percent`` of its characters.  It is kept if neither is so.

    Null and empty texts fail the base rules.  Documents without a host are one host.  Rows
    that repeat an id and text get the same result.  Other columns are ignored.
    """
    removed = (
        frequent_lines(line_table(documents, id_column, text_column, host_column), max_documents)
        .groupBy(DOCUMENT)
        .agg(F.sum("chars").alias("removed_chars"))
        .toDF("removed_id", "removed_key", "removed_chars")
    )
    figures = text_figures(documents, id_column, text_column)
    same = figures["id"].eqNullSafe(removed["removed_id"]) & (figures["text_key"] == removed["removed_key"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # Lines are counted with the spaces between their words.
    depleted = 100 * F.col("removed_chars") > max_removed_percent * (F.col("word_chars") + F.col("n_words"))
    return (
        figures.join(removed, same, "left")
        .drop("removed_id", "removed_key")
        .withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0).cast("long")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
    )


def apply_quality_rules(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    remove_lines: bool = False,
    **limits,
) -> DataFrame:
    """The documents that the rules keep, with all columns.

    ``remove_lines`` also cuts boilerplate lines from their texts.
    """
    judged = quality_rules(documents, id_column, text_column, host_column, max_documents, **limits)
    name, key = unused_names(documents, "id", "key")
    rejected = judged.where(~F.col("kept")).select(F.col("id").alias(name), F.col("text_key").alias(key))
    text = documents[text_column].cast("string")
    same = documents[id_column].eqNullSafe(F.col(name)) & (F.xxhash64(text) == F.col(key))
    kept = documents.join(rejected, same, "left_anti")
    if not remove_lines:
        return kept
    lines = frequent_lines(line_table(documents, id_column, text_column, host_column), max_documents)
    return drop_lines(kept, lines, id_column, text_column)
