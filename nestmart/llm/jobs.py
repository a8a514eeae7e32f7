"""The operators applied to the tables of a corpus folder.

Every job is a function ``(spark, root) -> DataFrame``; ``root`` holds ``documents``,
``pages``, ``benchmark``, ``labels``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.llm import (
    clustering,
    contamination,
    filter_audit,
    licences,
    line_spread,
    near_duplicates,
    packing,
    perspectives,
    quality,
    repeated_passages,
    token_files,
    toxicity,
    url_templates,
)
from nestmart.llm.tokens import tokenizer_file
from nestmart.workspace import Workspace

#: What is known of hosts and paths beforehand.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document under a similarity of at least 0.85 and which one is kept."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), threshold_percent=85)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text and a digest of the items found in it."""
    hits = contamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contamination.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The figures of every document and whether the quality rules keep it."""
    judged = quality.quality_rules(_table(spark, root, "documents"))
    return judged.drop("text_key").withColumnRenamed("id", "doc_id")


def documents_without_spread_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the lines that many sources share."""
    return line_spread.remove_spread_lines(_table(spark, root, "documents"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    documents = _table(spark, root, "documents")
    model = licences.fit_licence_model(licences.sample_paragraphs(documents))
    return licences.find_licences(documents, model)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, by a rule or by its template."""
    return url_templates.judge_urls(_table(spark, root, "pages"), URL_RULES)


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as each of its participants learns it."""
    return perspectives.rotate_perspectives(_table(spark, root, "conversations"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's tokens to compressed files and describes what they hold."""
    path = Workspace.of(spark).fresh("tokens")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing passages of 400 bytes that occur again leaves of every document, as text too.

    A cut may go through a character; what is left of it shows as U+FFFD in the text.
    """
    left = repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters on texts remove from each source at every step of every order."""
    return filter_audit.audit_filters(
        filter_audit.judge_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding of 64 components in one of eight clusters, after ten rounds."""
    return clustering.cluster_vectors(_table(spark, root, "embeddings"), clusters=8, rounds=10, dimensions=64, seed=3)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, by a model that never saw the labels of held-out ones."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(*toxicity.sample_labelled_texts(documents, labels.where(~held_out)))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"
    )
