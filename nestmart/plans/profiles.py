"""What the service's documents look like, field by field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.functions.jsontext import parse_variant
from nestmart.operators.variants import nested_fields
from nestmart.plans.catalogue import CREATURE_CTES_SQL, GENERATION_CTES_SQL, trim_generations, validate_creature_rows
from nestmart.plans.session import use_utc
from nestmart.sources.raw import read_raw
from nestmart.workspace import checkpoint_dir


def profile_fields(documents: DataFrame) -> DataFrame:
    """Documents, first and last fetch per ``(resource, path, type)`` of ``(resource, file_name,
    line_no, fetched_at, body)`` rows.

    Rows equal in ``(file_name, line_no)`` are one document.  Most documents have one of a few
    sets of fields, so they are counted per set before the sets are taken apart.
    """
    parsed = documents.select("resource", "file_name", "line_no", "fetched_at", parse_variant("body").alias("document"))
    fields = nested_fields(parsed, "document", ["resource", "file_name", "line_no", "fetched_at"])
    keyed = fields.withColumn("shape", F.xxhash64("resource", "fields"))
    shapes = keyed.groupBy("shape").agg(F.first("resource").alias("resource"), F.first("fields").alias("fields"))
    counts = (
        keyed.select("shape", "file_name", "line_no", "fetched_at")
        .groupBy("shape", "file_name", "line_no")
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return (
        shapes.join(counts, "shape")
        .select("resource", F.inline("fields"), "documents", "first", "last")
        .groupBy("resource", "path", "type")
        .agg(F.sum("documents").alias("documents"), F.min("first").alias("first_fetched"), F.max("last").alias("last_fetched"))
    )


def document_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the valid raw documents by type, with how many documents have it and when.

    A field that appears, vanishes or changes its type tells that the service changed its format.
    """
    use_utc(spark)
    checkpoint_dir(spark)
    columns = ["file_name", "line_no", "fetched_at", "body"]
    creatures = validate_creature_rows(read_raw(spark, root, "creature_fetches")).where("reason is null")
    generations = trim_generations(read_raw(spark, root, "generation_fetches"), keep=["body"])
    return profile_fields(
        creatures.select(F.lit("creature").alias("resource"), *columns).unionByName(
            generations.select(F.lit("generation").alias("resource"), *columns)
        )
    )


# -- Reference SQL (DuckDB over the raw tables) -------------------------------------------

DOCUMENT_FIELD_PROFILE_SQL = f"""
WITH RECURSIVE {CREATURE_CTES_SQL},
{GENERATION_CTES_SQL},
bodies AS (
    SELECT DISTINCT 'creature' AS resource, file_name, line_no, fetched_at, j FROM cf_checked WHERE reason IS NULL
    UNION ALL
    SELECT DISTINCT 'generation', file_name, line_no, fetched_at, j FROM gf_parsed
    WHERE ends_with(file_name, '.jsonl') AND status = 200 AND json_type(j) = 'OBJECT'
),
fields AS (
    SELECT resource, file_name, line_no, fetched_at, '' AS path, j AS value FROM bodies
    UNION ALL
    SELECT resource, file_name, line_no, fetched_at,
        path || CASE WHEN step.key IS NULL THEN '[]' WHEN path = '' THEN step.key ELSE '.' || step.key END, step.value
    FROM (
        SELECT *, unnest(
            CASE json_type(value)
                WHEN 'OBJECT' THEN list_transform(json_keys(value), lambda k: {{'key': k, 'value': json_extract(value, '$."' || k || '"')}})
                WHEN 'ARRAY' THEN list_transform(CAST(value AS JSON[]), lambda v: {{'key': NULL::VARCHAR, 'value': v}})
            END) AS step
        FROM fields WHERE json_type(value) IN ('OBJECT', 'ARRAY')
    )
)
SELECT resource, path,
    CASE WHEN value IS NULL THEN 'null' ELSE CASE json_type(value)
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END END AS type,
    count(DISTINCT (file_name, line_no)) AS documents, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM fields WHERE path <> ''
GROUP BY ALL
"""
