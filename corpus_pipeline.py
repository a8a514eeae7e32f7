"""From raw documents to packed training sequences.

Each stage takes what the one before kept, is written as Parquet and read again.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.llm import contamination, line_spread, near_duplicates, packing, quality
from nestmart.llm.columns import unused_names
from nestmart.llm.storage import stored
from nestmart.llm.tokens import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are too short, repetitive or mostly boilerplate of their source."""
    return quality.apply_quality_rules(docs)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that many sources share; the first document keeps its copy."""
    return line_spread.remove_spread_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: five-word shingles, similarity 0.8 or more.

    A document is named by its id and text, so an id may be missing or stand for two texts.
    """
    (name,) = unused_names(docs, "name")
    named = docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    groups = near_duplicates.near_duplicates(named, name)
    copies = groups.where(~F.col("kept")).select(name).distinct()
    repeated = stored(groups.where("kept and n_shingles > 0").groupBy(name).count().where("count > 1").select(name))
    kept = named.join(copies, name, "left_anti")
    if not repeated.isEmpty():
        # Only rows that occur again are brought together.
        once = kept.join(repeated, name, "left_anti")
        kept = once.unionByName(kept.join(repeated, name, "left_semi").dropDuplicates([name]))
    return kept.select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents of which a twentieth or more is benchmark text."""
    return contamination.remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", good_documents),
    ("line_dedup", own_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
