"""Jobs that compare listing crawls over time: what was listed, gained, lost, missed or is stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmart.functions.jsontext import with_parsed
from nestmart.functions.urls import last_numeric_id, resource_of
from nestmart.operators.latest import latest_by_key
from nestmart.plans.catalogue import CREATURE_CTES_SQL, LISTING_BODY, LISTING_CTES_SQL
from nestmart.plans.session import catalogue


def list_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every document URL that each day's crawl of a listing found, in the order of its pages.

    Of a page fetched several times on one day the latest success counts.
    """
    pages = catalogue(spark, root).listings.select(
        "resource", F.to_date("fetched_at").alias("crawl_day"), "page_url", "fetched_at", "body", "page"
    )
    latest = latest_by_key(pages, ["crawl_day", "page_url"], ["fetched_at", "body"])
    items = latest.select(
        "resource", "crawl_day", "page_url", F.col("page.count").try_cast("bigint").alias("count"),
        F.posexplode("page.results").alias("place", "item"),
    )
    return items.select(
        "resource", "crawl_day", "page_url", (F.col("place") + 1).alias("position"),
        F.col("item.url").alias("url"), last_numeric_id("item.url").alias("id"), "count",
    )


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ids that a resource's listing gained or lost since its crawl before.

    Each id is compared with the crawl days next to its own, so no crawl is joined with another.
    """
    listed = list_urls(spark, root).filter("id is not null").select("resource", "crawl_day", "id").distinct()
    by_day = Window.partitionBy("resource").orderBy("crawl_day")
    crawls = listed.select("resource", "crawl_day").distinct().select(
        "resource", "crawl_day", F.lag("crawl_day").over(by_day).alias("day_before"),
        F.lead("crawl_day").over(by_day).alias("day_after"),
    )
    of_id = Window.partitionBy("resource", "id").orderBy("crawl_day")
    seen = listed.join(crawls, ["resource", "crawl_day"]).select(
        "*", F.lag("crawl_day").over(of_id).alias("seen_before"), F.lead("crawl_day").over(of_id).alias("seen_after")
    )
    added = seen.filter(F.col("day_before").isNotNull() & ~F.col("day_before").eqNullSafe(F.col("seen_before"))).select(
        "resource", "crawl_day", F.col("day_before").alias("previous_day"), "id", F.lit("added").alias("change")
    )
    removed = seen.filter(F.col("day_after").isNotNull() & ~F.col("day_after").eqNullSafe(F.col("seen_after"))).select(
        "resource", F.col("day_after").alias("crawl_day"), F.col("crawl_day").alias("previous_day"), "id",
        F.lit("removed").alias("change"),
    )
    return added.unionByName(removed)


def crawl_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Days without a successful listing check, per resource, up to the last day of any resource."""
    rows = with_parsed(catalogue(spark, root).raw("listing_fetches"), "body", LISTING_BODY, "page")
    ok = F.coalesce((F.col("status") == 200) & F.col("body").isNotNull() & F.col("page").isNotNull(), F.lit(False))
    checks = rows.select(
        resource_of("page_url").alias("resource"), F.to_date("fetched_at").alias("day"), "page_url", "fetched_at", ok.alias("ok")
    )
    daily = checks.groupBy("resource", "day").agg(
        F.max("ok").alias("ok"), F.count_distinct("page_url", "fetched_at").alias("tried")
    )
    last_day = checks.agg(F.max("day")).first()[0]
    calendar = daily.groupBy("resource").agg(F.min("day").alias("first_day")).select(
        "resource", F.explode(F.sequence("first_day", F.lit(last_day).cast("date"))).alias("day")
    )
    before = Window.partitionBy("resource").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = calendar.join(daily, ["resource", "day"], "left").withColumn(
        "last_success", F.max(F.when(F.col("ok"), F.col("day"))).over(before)
    )
    return days.filter(~F.coalesce("ok", F.lit(False))).select(
        "resource", "day", F.coalesce("tried", F.lit(0)).cast("bigint").alias("failed_checks"),
        F.datediff("day", "last_success").alias("days_since_success"),
    )


def stale_creatures(spark: SparkSession, root: str) -> DataFrame:
    """Current creatures fetched before the last listing page that names them."""
    c = catalogue(spark, root)
    named = c.listings.filter("resource = 'creature'").select("fetched_at", F.explode("page.results").alias("item"))
    listed = named.groupBy(last_numeric_id("item.url").alias("entity_id")).agg(F.max("fetched_at").alias("last_listed_at"))
    held = c.trimmed_creature_copies.groupBy("entity_id").agg(F.max("fetched_at").alias("fetched_at"))
    return held.join(listed, "entity_id").filter("fetched_at < last_listed_at").select("entity_id", "fetched_at", "last_listed_at")


# -- Reference SQL (DuckDB over the raw tables) --------------------------------------------
_LISTED_SQL = f"""{LISTING_CTES_SQL},
pages AS (
    SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS crawl_day FROM lf_ok
    QUALIFY row_number() OVER (PARTITION BY CAST(timezone('UTC', fetched_at) AS DATE), page_url
                               ORDER BY fetched_at DESC, body DESC) = 1
),
items AS (
    SELECT resource, crawl_day, page_url, TRY_CAST(j->>'$.count' AS BIGINT) AS count,
        unnest(CAST(j->'$.results' AS JSON[]))->>'$.url' AS url,
        unnest(range(1, json_array_length(j->'$.results')::BIGINT + 1)) AS position
    FROM pages
),
listed AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(url, '/([0-9]+)/*$', 1), '') AS BIGINT) AS id FROM items
)"""

LIST_URLS_SQL = f"""WITH {_LISTED_SQL}
SELECT resource, crawl_day, page_url, CAST(position AS INTEGER) AS position, url, id, count FROM listed
"""

LISTING_CHANGES_SQL = f"""WITH {_LISTED_SQL},
ids AS (SELECT DISTINCT resource, crawl_day, id FROM listed WHERE id IS NOT NULL),
crawls AS (
    SELECT a.resource, a.crawl_day, max(b.crawl_day) AS previous_day
    FROM (SELECT DISTINCT resource, crawl_day FROM ids) a
    JOIN (SELECT DISTINCT resource, crawl_day FROM ids) b ON a.resource = b.resource AND b.crawl_day < a.crawl_day
    GROUP BY ALL
),
later AS (SELECT c.*, id FROM crawls c JOIN ids i ON i.resource = c.resource AND i.crawl_day = c.crawl_day),
earlier AS (SELECT c.*, id FROM crawls c JOIN ids i ON i.resource = c.resource AND i.crawl_day = c.previous_day)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' AS change FROM (FROM earlier EXCEPT FROM later)
"""

CRAWL_GAP_DAYS_SQL = f"""WITH {LISTING_CTES_SQL},
tried AS (
    SELECT DISTINCT resource, CAST(timezone('UTC', fetched_at) AS DATE) AS day, page_url, fetched_at FROM lf_parsed
),
good AS (SELECT DISTINCT resource, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM lf_ok),
calendar AS (
    SELECT resource, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM tried), INTERVAL 1 DAY)) AS DATE) AS day
    FROM tried GROUP BY resource
)
SELECT resource, day,
    (SELECT count(*) FROM tried t WHERE t.resource = c.resource AND t.day = c.day) AS failed_checks,
    CAST(day - (SELECT max(g.day) FROM good g WHERE g.resource = c.resource AND g.day < c.day) AS INTEGER) AS days_since_success
FROM calendar c WHERE NOT EXISTS (FROM good g WHERE g.resource = c.resource AND g.day = c.day)
"""

STALE_CREATURES_SQL = f"""WITH {CREATURE_CTES_SQL},{LISTING_CTES_SQL},
named AS (
    SELECT fetched_at, unnest(CAST(j->'$.results' AS JSON[]))->>'$.url' AS url FROM lf_ok WHERE resource = 'creature'
),
last_named AS (
    SELECT TRY_CAST(regexp_extract(url, '/([0-9]+)/*$', 1) AS BIGINT) AS entity_id, max(fetched_at) AS last_listed_at
    FROM named GROUP BY ALL
)
SELECT entity_id, fetched_at, last_listed_at FROM cf_current JOIN last_named USING (entity_id)
WHERE fetched_at < last_listed_at
"""
