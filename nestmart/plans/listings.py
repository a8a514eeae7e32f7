"""Jobs over the listing pages: name lists, work lists, crawl chains, daily counts, log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmart.functions.logtext import format_log_line
from nestmart.functions.urls import last_numeric_id, strip_query
from nestmart.operators.latest import latest_by_key
from nestmart.operators.sequence import walk_chains
from nestmart.plans.catalogue import CREATURE_CTES_SQL, LISTING_CTES_SQL, sql_id
from nestmart.plans.session import catalogue
from nestmart.sources.tables import append_new

def listing_name_lists(spark: SparkSession, root: str) -> DataFrame:
    """The latest type and move listings as landed ``(resource, id, name)`` name lists."""
    return catalogue(spark, root, materialize=True).name_lists


def _work_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = catalogue(spark, root).listings.filter(F.col("resource").isin("creature", "generation"))
    pages = pages.select("resource", "page_url", "fetched_at", "page", F.to_date("fetched_at").alias("day"))
    creature = pages.filter(F.col("resource") == "creature")
    last_day = creature.agg(F.max("day").alias("day"))
    crawl = creature.join(last_day, "day")
    crawl_pages = latest_by_key(crawl.drop("day"), ["resource", "page_url"], ["fetched_at"])
    generation = latest_by_key(
        pages.filter(F.col("resource") == "generation").drop("day"), "resource", ["fetched_at", "page_url"]
    )
    return crawl_pages.select("resource", "page").unionByName(generation.select("resource", "page"))


def listing_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Creature and era document URLs to fetch, from the latest successful listing crawl."""
    items = _work_pages(spark, root).select("resource", F.explode("page.results").alias("item"))
    urls = items.select("resource", F.col("item.url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    return urls.select("resource", "url", last_numeric_id("url").alias("entity_id"))


def _url_path(url: str) -> F.Column:
    return F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def listing_page_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each creature listing page's place on the ``next`` chain of its day's crawl."""
    pages = catalogue(spark, root).listings.filter(_url_path("page_url") == "/api/v2/creature/")
    daily = pages.select(
        F.to_date("fetched_at").alias("crawl_day"), "page_url", "fetched_at",
        F.col("page.next").alias("next_url"), F.col("page.previous").alias("previous_url"),
        F.size(F.coalesce("page.results", F.array())).cast("int").alias("results"),
    )
    latest = latest_by_key(daily, ["crawl_day", "page_url"], ["fetched_at"])
    placed = walk_chains(latest, ["crawl_day"], "page_url", "next_url", F.col("previous_url").isNull())
    out = latest.join(placed, ["crawl_day", "page_url"], "left")
    return out.select("crawl_day", "page_url", "chain_start", "position", "next_url", "results")


def _daily_counts(spark: SparkSession, root: str) -> DataFrame:
    pages = catalogue(spark, root).listings
    checks = pages.filter(~F.col("page_url").contains("offset=")).select(
        F.to_date("fetched_at").alias("day"), "resource", "fetched_at", "page_url",
        F.col("page.count").try_cast("bigint").alias("count"),
    ).filter(F.col("count").isNotNull() & F.col("resource").isNotNull())
    return checks.groupBy("day", "resource").agg(
        F.max_by("count", F.struct("fetched_at", "page_url")).alias("count"),
        F.count(F.lit(1)).alias("checks"),
        F.max("fetched_at").alias("_ts"),
    )


def daily_resource_count(spark: SparkSession, root: str) -> DataFrame:
    """How many resources of each kind the catalogue reports, once per day.

    One record per day and resource is appended to the run log, in the crawler's wording.
    """
    daily = _daily_counts(spark, root)
    c = catalogue(spark, root)
    records = daily.select(
        F.col("_ts").alias("ts"), F.lit("INFO").alias("level"),
        F.format_string("Current number of %ss is %d", F.col("resource"), F.col("count")).alias("message"),
        F.lit("daily_resource_count").alias("source"),
    )
    append_new(records, c.workspace.table("run_log"))
    return daily.select("day", "resource", "count", "checks")


def resource_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a resource's reported count differs from its previous recorded day."""
    daily = _daily_counts(spark, root).select("day", "resource", "count")
    w = Window.partitionBy("resource").orderBy("day")
    with_prev = daily.withColumn("previous_count", F.lag("count").over(w))
    changed = with_prev.filter(F.col("previous_count").isNotNull() & (F.col("previous_count") != F.col("count")))
    return changed.select("resource", "day", "previous_count", "count")


def format_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The crawler's log line for each successful era, type or move listing fetch.

    The lines are also appended to the run log table.
    """
    c = catalogue(spark, root)
    pages = c.listings.filter(F.col("resource").isin("generation", "type", "move"))
    n = F.coalesce(F.size("page.results"), F.lit(0))
    noun = F.when(F.col("resource") == "generation", F.lit("urls")).otherwise(F.lit("names"))
    message = F.format_string("Got %d %s from %s", n, noun, strip_query("page_url"))
    lines = pages.select("fetched_at", "page_url", message.alias("message"))
    out = lines.select("fetched_at", "page_url", format_log_line(F.col("fetched_at"), "INFO", F.col("message")).alias("line"))
    records = lines.select(
        F.col("fetched_at").alias("ts"), F.lit("INFO").alias("level"), "message",
        F.lit("format_run_log").alias("source"),
    )
    append_new(records, c.workspace.table("run_log"))
    return out


def listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Creatures listed by the latest crawl but never validly fetched, and the reverse."""
    listed = listing_work_list(spark, root).filter(F.col("resource") == "creature").select(
        F.col("entity_id").alias("_listed")
    ).filter(F.col("_listed").isNotNull()).distinct()
    current = catalogue(spark, root).current_creatures.select(F.col("entity_id").alias("_current"))
    j = listed.join(current, listed["_listed"] == current["_current"], "full")
    state = F.when(F.col("_current").isNull(), "not_fetched").when(F.col("_listed").isNull(), "not_listed")
    out = j.select(F.coalesce("_listed", "_current").alias("entity_id"), state.alias("state"))
    return out.filter(F.col("state").isNotNull())


# -- Reference SQL (DuckDB over the raw tables) -------------------------------------------

LISTING_NAME_LISTS_SQL = f"""
WITH {LISTING_CTES_SQL}
SELECT resource, id, name FROM name_lists
"""

LISTING_WORK_LIST_SQL = f"""
WITH {LISTING_CTES_SQL},
creature AS (
    SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM lf_ok WHERE resource = 'creature'
),
crawl AS (
    SELECT * FROM creature WHERE day = (SELECT max(day) FROM creature)
    QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC) = 1
),
generation AS (
    SELECT * FROM lf_ok WHERE resource = 'generation'
    QUALIFY row_number() OVER (ORDER BY fetched_at DESC, page_url DESC) = 1
),
pages AS (SELECT resource, j FROM crawl UNION ALL SELECT resource, j FROM generation),
urls AS (SELECT DISTINCT resource, unnest(CAST(j->'$.results' AS JSON[]))->>'$.url' AS url FROM pages)
SELECT resource, url, {sql_id('url')} AS entity_id FROM urls WHERE url IS NOT NULL
"""

_DAILY_COUNTS_SQL = f"""
checks AS (
    SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, resource, fetched_at, page_url,
           TRY_CAST(j->>'$.count' AS BIGINT) AS count
    FROM lf_ok
    WHERE NOT contains(page_url, 'offset=') AND TRY_CAST(j->>'$.count' AS BIGINT) IS NOT NULL AND resource IS NOT NULL
),
daily AS (
    SELECT day, resource, arg_max(count, (fetched_at, page_url)) AS count, count(*) AS checks
    FROM checks GROUP BY day, resource
)"""

DAILY_RESOURCE_COUNT_SQL = f"""
WITH {LISTING_CTES_SQL}, {_DAILY_COUNTS_SQL}
SELECT day, resource, count, checks FROM daily
"""

RESOURCE_COUNT_CHANGES_SQL = f"""
WITH {LISTING_CTES_SQL}, {_DAILY_COUNTS_SQL},
prev AS (SELECT *, lag(count) OVER (PARTITION BY resource ORDER BY day) AS previous_count FROM daily)
SELECT resource, day, previous_count, count FROM prev
WHERE previous_count IS NOT NULL AND previous_count <> count
"""

FORMAT_RUN_LOG_SQL = f"""
WITH {LISTING_CTES_SQL}
SELECT fetched_at, page_url,
    '[' || strftime(timezone('UTC', fetched_at), '%d-%m-%Y %H:%M:%S') || ': INFO] Got '
        || COALESCE(json_array_length(j, '$.results'), 0)
        || CASE WHEN resource = 'generation' THEN ' urls from ' ELSE ' names from ' END
        || regexp_replace(page_url, '[?#].*$', '') AS line
FROM lf_ok WHERE resource IN ('generation', 'type', 'move')
"""

LISTING_COVERAGE_SQL = f"""
WITH {CREATURE_CTES_SQL}, work AS ({LISTING_WORK_LIST_SQL}),
listed AS (SELECT DISTINCT entity_id FROM work WHERE resource = 'creature' AND entity_id IS NOT NULL),
current_ids AS (SELECT entity_id FROM cf_current)
SELECT COALESCE(l.entity_id, c.entity_id) AS entity_id,
       CASE WHEN c.entity_id IS NULL THEN 'not_fetched' ELSE 'not_listed' END AS state
FROM listed l FULL JOIN current_ids c ON l.entity_id = c.entity_id
WHERE l.entity_id IS NULL OR c.entity_id IS NULL
"""

LISTING_PAGE_CHAIN_SQL = f"""
WITH RECURSIVE {LISTING_CTES_SQL},
pages AS (
    SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS crawl_day, page_url,
           j->>'$.next' AS next_url, j->>'$.previous' AS previous_url,
           CAST(COALESCE(json_array_length(j, '$.results'), 0) AS INTEGER) AS results
    FROM lf_ok
    WHERE regexp_extract(page_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '/api/v2/creature/'
    QUALIFY row_number() OVER (PARTITION BY CAST(timezone('UTC', fetched_at) AS DATE), page_url ORDER BY fetched_at DESC) = 1
),
walk AS (
    SELECT crawl_day, page_url, page_url AS chain_start, 1 AS position, next_url, [page_url] AS seen
    FROM pages WHERE previous_url IS NULL
    UNION ALL
    SELECT p.crawl_day, p.page_url, w.chain_start, w.position + 1, p.next_url, list_append(w.seen, p.page_url)
    FROM walk w JOIN pages p ON p.crawl_day = w.crawl_day AND p.page_url = w.next_url AND p.previous_url IS NOT NULL
    WHERE NOT list_contains(w.seen, p.page_url)
)
SELECT p.crawl_day, p.page_url, w.chain_start, CAST(w.position AS INTEGER) AS position, p.next_url, p.results
FROM pages p LEFT JOIN walk w ON w.crawl_day = p.crawl_day AND w.page_url = p.page_url
"""
