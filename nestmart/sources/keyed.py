"""Landing files that hold one object each, keyed by document id.

The crawler first landed a resource as a single file: the text of a dictionary from ids to
documents, in single quotes and with ``None`` for null.  These files are read whole, one row
per file, so many small files are read side by side while one file has to fit in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.functions.jsontext import json_from_literal
from nestmart.operators.flatten import flatten_object
from nestmart.sources.tables import append_table, read_table_or_empty

# What a landed creature or generation document links to: its moves or the species debuting in it.
DOCUMENT_TYPE = "struct<name: string, moves: array<struct<id: string>>, member_species: array<struct<id: string>>>"
LENIENT = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
KEYED_SCHEMA = "resource string, file_name string, id bigint, name string, link_ids array<bigint>"


def read_keyed_files(spark: SparkSession, path: str, document_type: str) -> DataFrame:
    """``(file_path, key, document)``: one row per member of the object in each file below path.

    JSON and Python literals are accepted.  A file that holds no object, or an empty one, has
    no rows; a field that a document lacks, or that has another type, is NULL.  Columns that the
    folders name (``resource=creature/``) come along.
    """
    files = spark.read.option("wholetext", "true").text(path)
    folders = [c for c in files.columns if c != "value"]
    objects = files.select(
        *folders,
        F.col("_metadata.file_path").alias("file_path"),
        # In a generator, so that the parse is not repeated for every field that is read.
        F.explode(F.array(F.from_json(json_from_literal("value"), f"map<string, {document_type}>", LENIENT))).alias("members"),
    )
    return flatten_object(objects, "members", "key", "document", keep=[*folders, "file_path"])


def load_keyed_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Append the documents of files below ``path`` to a table that may hold some of them.

    The files lie in folders ``resource=<name>/file_name=<name>/``.  A file whose name the table
    holds for the resource is left out whole, so loading it again changes nothing.  Members whose
    key is no number are left out.  ``link_ids`` are the ids of a creature's moves or of a
    generation's species, in the order of the document.  Returns the table.
    """
    links = F.coalesce("document.moves", "document.member_species", F.array().cast("array<struct<id: string>>"))
    documents = read_keyed_files(spark, path, DOCUMENT_TYPE).select(
        F.col("resource").cast("string"),
        F.col("file_name").cast("string"),
        F.col("key").try_cast("bigint").alias("id"),
        "document.name",
        F.transform(links, lambda link: link["id"].try_cast("bigint")).alias("link_ids"),
    )
    loaded = read_table_or_empty(spark, table, KEYED_SCHEMA).select("resource", "file_name").distinct()
    append_table(documents.where("id is not null").join(loaded, ["resource", "file_name"], "left_anti"), table)
    return spark.read.parquet(table)
