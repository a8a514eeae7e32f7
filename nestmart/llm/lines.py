"""Lines of documents as column expressions.

Both operators on lines name a document by its id and a hash of its text, so rows that
repeat an id with another text stay apart and rows repeated whole count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmart.llm.columns import unused_names

SPACES = r"[\x20\x09-\x0D]+"
DOCUMENT = ["id", "text_key"]


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_table(documents: DataFrame, id_column: str, text_column: str, place_column: str) -> DataFrame:
    """One row per line that has a word: (id, text_key, place, position, line, chars).

    ``line`` is a hash of the line in lower case with single spaces between its words, and
    ``place`` the host or site of the document, empty if it has none.
    """
    text = F.col(text_column).cast("string")
    lines = F.transform(
        lines_of(text),
        lambda line: F.lower(F.trim(F.regexp_replace(line, SPACES, " "))),
    )
    keys = F.transform(lines, lambda line: F.when(line != "", F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars"))))
    return (
        documents.select(
            F.col(id_column).alias("id"),
            F.xxhash64(text).alias("text_key"),
            F.coalesce(F.col(place_column).cast("string"), F.lit("")).alias("place"),
            F.posexplode(keys).alias("position", "key"),
        )
        .where("key is not null")
        .select(*DOCUMENT, "place", "position", "key.line", "key.chars")
    )


def without_lines(text: Column, positions: Column) -> Column:
    """The text without the lines at the given positions (from 0)."""
    lines = lines_of(text)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(F.transform(F.arrays_zip(kept.alias("at")), lambda k: F.get(lines, k["at"])), "\n")


def drop_lines(documents: DataFrame, doomed: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The documents with the lines of ``doomed`` (id, text_key, position) cut from their texts.

    A document that has no word left goes; one that had none before, or loses no line, stays
    as it is.  All columns are kept.
    """
    name, key, positions = unused_names(documents, "id", "text_key", "positions")
    cuts = doomed.groupBy(DOCUMENT).agg(F.collect_set("position").alias(positions)).withColumnsRenamed({"id": name, "text_key": key})
    text = documents[text_column]
    same = documents[id_column].eqNullSafe(F.col(name)) & (F.xxhash64(text.cast("string")) == F.col(key))
    cut = F.when(F.col(positions).isNull(), text).otherwise(without_lines(text, F.col(positions)))
    return (
        documents.join(cuts, same, "left")
        .withColumn(text_column, cut)
        .where(F.col(positions).isNull() | F.col(text_column).rlike(r"[^\x20\x09-\x0D]"))
        .select(*documents.columns)
    )
