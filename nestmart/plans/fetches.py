"""Jobs over the raw fetch rows: cleaning, validation, trimming, upserts and crawl statistics.

Each public function takes ``(spark, root)``, where ``root`` holds the raw tables, and
returns a lazy DataFrame (jobs that must write do so before returning a scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.functions.jsontext import is_json_object
from nestmart.functions.urls import is_listing_url, last_numeric_id, resource_of
from nestmart.operators.sequence import previous_row
from nestmart.operators.topk import top_k
from nestmart.plans.catalogue import (
    CONTENT_COLUMNS,
    CREATURE_CTES_SQL,
    GENERATION_CTES_SQL,
    sql_id,
    sql_json,
    sql_resource,
    staged_resource,
)
from nestmart.plans.session import catalogue
from nestmart.sources.tables import read_table, read_table_or_empty, write_table
from nestmart.workspace import checkpoint_dir

_CREATURE_COLUMNS = [
    "file_name", "line_no", "entity_id", "fetched_at", "entity_name", "family_id",
    "tag_ids", "category_ids", "metrics", "history",
]


def dedupe_repeated_loads(spark: SparkSession, root: str) -> DataFrame:
    """Creature rows of complete landing files, once per (file_name, line_no), written as
    the clean landing table."""
    c = catalogue(spark, root)
    return write_table(c.deduped_creature_rows, c.workspace.table("clean_creature_fetches"))


def quarantine_bad_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Fetch rows that cannot feed the catalogue, with the first reason that applies.

    The failing rows are written with their raw body to the quarantine table; the passing
    rows are what :func:`trim_creature_documents` reads.
    """
    c = catalogue(spark, root)
    stored = write_table(c.quarantined_creatures, c.workspace.quarantine("creature_fetches"))
    return stored.select("file_name", "line_no", "url", "reason")


def trim_creature_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each valid creature response reduced to its name and the ids of its links."""
    return catalogue(spark, root).trimmed_creatures.select(*_CREATURE_COLUMNS)


def trim_generation_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each valid era response reduced to id, name and its debuting families."""
    return catalogue(spark, root).trimmed_generations.select(
        "file_name", "line_no", "era_id", "fetched_at", "era_name", "families"
    )


def current_creatures(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid document per creature, landed as JSON in a new folder and read back."""
    c = catalogue(spark, root, materialize=True)
    return c.current_creatures


def current_generations(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid document per era, landed as JSON in a new folder and read back."""
    c = catalogue(spark, root, materialize=True)
    return c.current_generations


def document_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per creature, the valid fetches whose content differs from the previous valid fetch.

    Fetches are dealt into ranges by creature and time, so one that is fetched far more often
    than the rest does not end up in one task.  Contents are compared by a 128-bit digest.
    """
    docs = catalogue(spark, root).trimmed_creatures
    content = F.unhex(F.md5(F.to_json(F.struct(*CONTENT_COLUMNS), {"ignoreNullFields": "false"}).cast("binary")))
    keyed = docs.select("entity_id", "fetched_at", "file_name", "line_no", content.alias("_content"),
                        F.size("tag_ids").alias("tag_count"))
    checkpoint_dir(spark)
    with_prev = previous_row(keyed, "entity_id", ["fetched_at", "file_name", "line_no"], "_content", out="_previous")
    change = (
        F.when(F.col("_previous").isNull(), F.lit("created"))
        .when(~F.col("_content").eqNullSafe(F.col("_previous")), F.lit("changed"))
    )
    out = with_prev.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select("entity_id", "fetched_at", "change", F.col("tag_count").cast("int"))


def _outcome() -> F.Column:
    status = F.col("status")
    return (
        F.when(status.isNull(), "no_response")
        .when(status.between(400, 499), "client_error")
        .when(status.between(500, 599), "server_error")
        .when((status == 200) & is_json_object(F.col("body")), "ok")
        .when(status == 200, "bad_body")
        .otherwise("other")
    )


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily outcome counts of creature fetches (throttling, server errors, broken bodies)."""
    rows = catalogue(spark, root).raw("creature_fetches").filter(F.col("file_name").endswith(".jsonl"))
    # Classify before de-duplicating: the shuffle then carries a label instead of a body.
    labelled = rows.select("file_name", "line_no", "url", "fetched_at", _outcome().alias("outcome"))
    once = labelled.dropDuplicates(["file_name", "line_no"])
    daily = once.groupBy(F.to_date("fetched_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("fetches"), F.countDistinct("url").alias("urls")
    )
    return daily.select("day", "outcome", "fetches", "urls")


def crawl_batch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows, repeated loads, usable rows, fetch time range and late rows."""
    rows = catalogue(spark, root).raw("creature_fetches")
    flagged = rows.select(
        "file_name",
        "line_no",
        "fetched_at",
        ((F.col("status") == 200) & is_json_object(F.col("body"))).alias("_ok"),
        F.try_to_timestamp(F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1), F.lit("yyyy-MM-dd"))
        .cast("date")
        .alias("file_date"),
    )
    flagged = flagged.withColumn("_late", F.to_date("fetched_at") < F.col("file_date"))
    # Two levels: lines first (copies are identical), then files; no distinct-aggregate expand.
    lines = flagged.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.coalesce("_ok", F.lit(False)).cast("int")).alias("_ok"),
        F.max(F.coalesce("_late", F.lit(False)).cast("int")).alias("_late"),
        F.min("fetched_at").alias("_first"),
        F.max("fetched_at").alias("_last"),
        F.first("file_date").alias("file_date"),
    )
    files = lines.groupBy("file_name").agg(
        F.first("file_date").alias("file_date"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("_ok").cast("bigint").alias("ok_lines"),
        F.min("_first").alias("first_fetched"),
        F.max("_last").alias("last_fetched"),
        F.sum("_late").cast("bigint").alias("late_lines"),
    )
    return files.select(
        "file_name", "file_date", F.col("rows").cast("bigint"), "distinct_lines", "ok_lines",
        "first_fetched", "last_fetched", "late_lines",
    )


def most_refetched_creatures(spark: SparkSession, root: str) -> DataFrame:
    """The ten creatures with the most fetch rows, to spot crawl loops and skewed keys."""
    rows = catalogue(spark, root).raw("creature_fetches").filter(F.col("file_name").endswith(".jsonl"))
    once = rows.select("file_name", "line_no", "url", "fetched_at").dropDuplicates(["file_name", "line_no"])
    per_entity = (
        once.withColumn("entity_id", last_numeric_id("url"))
        .filter(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("fetches"), F.max("fetched_at").alias("last_fetched"))
    )
    best = top_k(per_entity, [F.desc("fetches"), F.asc("entity_id")], 10)
    return best.select("position", "entity_id", "fetches", "last_fetched")


def route_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (table, resource, kind), routing each URL as landing and staging do."""
    c = catalogue(spark, root)
    urls = (
        c.raw("creature_fetches").select(F.lit("creature_fetches").alias("source"), F.col("url"))
        .unionByName(c.raw("generation_fetches").select(F.lit("generation_fetches").alias("source"), "url"))
        .unionByName(
            c.raw("listing_fetches").select(F.lit("listing_fetches").alias("source"), F.col("page_url").alias("url"))
        )
    )
    routed = urls.select(
        "source",
        resource_of("url").alias("resource"),
        F.when(is_listing_url("url"), "listing").otherwise("document").alias("kind"),
    )
    return routed.groupBy("source", "resource", "kind").agg(F.count(F.lit(1)).alias("rows"))


STAGED_SCHEMA = (
    "resource string, file_name string, line_no int, url string, fetched_at timestamp,"
    " status int, payload string, copied_at timestamp, copied_by string, dt string"
)
STAGED_COLUMNS = ["resource", "file_name", "line_no", "payload", "copied_at", "copied_by"]


def stage_files(spark: SparkSession, rows: DataFrame, staging_root: str) -> DataFrame:
    """Append landed rows to one staging table per resource, never loading a file twice.

    ``rows`` has ``file_name, line_no, url, fetched_at, status, body``.  Files that match no
    landing pattern are skipped; files whose name is already staged are left out whole;
    repeated lines are staged once.  The payload is the body unchanged; the fetch columns
    ride along so that later merges can order and validate the rows.  The table is
    partitioned by resource and landing date, so checking which files are already staged
    reads only the partitions of the dates being loaded.  Returns the rows appended.
    """
    routed = rows.select(
        staged_resource(F.col("file_name")).alias("resource"), "file_name", "line_no", "url", "fetched_at",
        "status", F.col("body").alias("payload"), F.regexp_extract("file_name", r"/dt=([^/]+)/", 1).alias("dt"),
    ).filter(F.col("resource").isNotNull())
    # At most one row per resource and landing date of this load.
    keys = routed.select("resource", "dt").distinct().collect()
    staged = read_table_or_empty(spark, staging_root, STAGED_SCHEMA, schema_on_read=True)
    loaded = staged.filter(
        F.col("resource").isin(sorted({k["resource"] for k in keys}))
        & F.col("dt").isin(sorted({k["dt"] for k in keys}))
    ).select("file_name").distinct()
    fresh = routed.join(loaded, "file_name", "left_anti").dropDuplicates(["file_name", "line_no"])
    stamped = fresh.select(
        "resource", "file_name", "line_no", "url", "fetched_at", "status", "payload",
        F.current_timestamp().alias("copied_at"), F.current_user().alias("copied_by"), "dt",
    )
    # Few files for each date: readers that follow the table pay for every file.
    stamped.hint("rebalance", "resource", "dt").write.mode("append").partitionBy("resource", "dt").parquet(staging_root)
    return stamped


def stage_documents(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed creature and era files into their staging tables by file pattern."""
    c = catalogue(spark, root)
    cols = ["file_name", "line_no", "url", "fetched_at", "status", "body"]
    rows = c.raw("creature_fetches").select(*cols).unionByName(c.raw("generation_fetches").select(*cols))
    staging_root = c.workspace.table("staging")
    stage_files(spark, rows, staging_root)
    return read_table(spark, staging_root).select(*STAGED_COLUMNS)


__all__ = [
    "dedupe_repeated_loads",
    "quarantine_bad_fetches",
    "trim_creature_documents",
    "trim_generation_documents",
    "current_creatures",
    "current_generations",
    "document_changes",
    "fetch_error_summary",
    "crawl_batch_stats",
    "most_refetched_creatures",
    "route_by_url",
    "stage_files",
    "STAGED_SCHEMA",
    "stage_documents",
]


# -- Reference SQL (DuckDB over the raw tables) -------------------------------------------

DEDUPE_REPEATED_LOADS_SQL = """
SELECT file_name, line_no, url, fetched_at, status, body
FROM creature_fetches
WHERE ends_with(file_name, '.jsonl')
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY fetched_at) = 1
"""

QUARANTINE_BAD_FETCHES_SQL = f"""
WITH {CREATURE_CTES_SQL}
SELECT DISTINCT file_name, line_no, url, reason FROM cf_checked WHERE reason IS NOT NULL
"""

TRIM_CREATURE_DOCUMENTS_SQL = f"""
WITH {CREATURE_CTES_SQL}
SELECT file_name, line_no, entity_id, fetched_at, entity_name, family_id, tag_ids, category_ids, metrics, history
FROM cf_trim
"""

CURRENT_CREATURES_SQL = f"""
WITH {CREATURE_CTES_SQL}
SELECT entity_id, fetched_at, entity_name, family_id, tag_ids, category_ids, metrics, history
FROM cf_current
"""

DOCUMENT_CHANGES_SQL = f"""
WITH {CREATURE_CTES_SQL},
ordered AS (
    SELECT entity_id, fetched_at, len(tag_ids) AS tag_count,
        {{'n': entity_name, 'f': family_id, 't': tag_ids, 'c': category_ids, 'm': metrics, 'h': history}} AS content,
        lag({{'n': entity_name, 'f': family_id, 't': tag_ids, 'c': category_ids, 'm': metrics, 'h': history}})
            OVER (PARTITION BY entity_id ORDER BY fetched_at, file_name, line_no) AS previous,
        row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at, file_name, line_no) AS n
    FROM cf_trim
)
SELECT entity_id, fetched_at, CASE WHEN n = 1 THEN 'created' ELSE 'changed' END AS change,
       CAST(tag_count AS INTEGER) AS tag_count
FROM ordered
WHERE n = 1 OR content IS DISTINCT FROM previous
"""

_OUTCOME_SQL = f"""
    CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status BETWEEN 400 AND 499 THEN 'client_error'
        WHEN status BETWEEN 500 AND 599 THEN 'server_error'
        WHEN status = 200 AND {sql_json('body')} IS NOT NULL AND json_type({sql_json('body')}) = 'OBJECT' THEN 'ok'
        WHEN status = 200 THEN 'bad_body'
        ELSE 'other'
    END"""

FETCH_ERROR_SUMMARY_SQL = f"""
WITH once AS (
    SELECT * FROM creature_fetches WHERE ends_with(file_name, '.jsonl')
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY fetched_at) = 1
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, {_OUTCOME_SQL} AS outcome,
       count(*) AS fetches, count(DISTINCT url) AS urls
FROM once GROUP BY ALL
"""

CRAWL_BATCH_STATS_SQL = f"""
WITH flagged AS (
    SELECT file_name, line_no, fetched_at,
        status = 200 AND {sql_json('body')} IS NOT NULL AND json_type({sql_json('body')}) = 'OBJECT' AS ok,
        TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS file_date
    FROM creature_fetches
)
SELECT file_name, any_value(file_date) AS file_date, count(*) AS rows,
    count(DISTINCT line_no) AS distinct_lines,
    count(DISTINCT CASE WHEN ok THEN line_no END) AS ok_lines,
    min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
    count(DISTINCT CASE WHEN CAST(timezone('UTC', fetched_at) AS DATE) < file_date THEN line_no END) AS late_lines
FROM flagged GROUP BY file_name
"""

MOST_REFETCHED_CREATURES_SQL = f"""
WITH once AS (
    SELECT * FROM creature_fetches WHERE ends_with(file_name, '.jsonl')
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY fetched_at) = 1
),
per AS (
    SELECT {sql_id('url')} AS entity_id, count(*) AS fetches, max(fetched_at) AS last_fetched
    FROM once WHERE {sql_id('url')} IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY fetches DESC, entity_id) AS INTEGER) AS position,
       entity_id, fetches, last_fetched
FROM per ORDER BY fetches DESC, entity_id LIMIT 10
"""

ROUTE_BY_URL_SQL = f"""
WITH urls AS (
    SELECT 'creature_fetches' AS source, url FROM creature_fetches
    UNION ALL SELECT 'generation_fetches', url FROM generation_fetches
    UNION ALL SELECT 'listing_fetches', page_url FROM listing_fetches
)
SELECT source, {sql_resource('url')} AS resource,
    CASE WHEN regexp_matches(url, '/api/v2/[^/?#]+/*([?#].*)?$') THEN 'listing' ELSE 'document' END AS kind,
    count(*) AS rows
FROM urls GROUP BY ALL
"""

STAGE_DOCUMENTS_SQL = """
SELECT regexp_extract(file_name, '^landing/([^/]+)/dt=[^/]+/[^/]+\\.jsonl$', 1) AS resource,
       file_name, line_no, body AS payload
FROM (
    SELECT file_name, line_no, body FROM creature_fetches
    UNION ALL SELECT file_name, line_no, body FROM generation_fetches
)
WHERE regexp_matches(file_name, '^landing/(creature|generation)/dt=[^/]+/[^/]+\\.jsonl$')
QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
"""

TRIM_GENERATION_DOCUMENTS_SQL = f"""
WITH {GENERATION_CTES_SQL}
SELECT file_name, line_no, era_id, fetched_at, era_name, families FROM gf_trim
"""

CURRENT_GENERATIONS_SQL = f"""
WITH {GENERATION_CTES_SQL}
SELECT era_id, fetched_at, era_name, families FROM gf_current
"""
