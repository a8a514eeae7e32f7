"""How the catalogue developed from crawl to crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmart.plans.catalogue import CREATURE_CTES_SQL, DOC_ORDER
from nestmart.plans.session import catalogue
from nestmart.workspace import checkpoint_dir


def members_by_day(documents: DataFrame, members: str) -> DataFrame:
    """``(day, member, holders)``: in how many entities' latest documents each member stood by the end of a day.

    ``documents`` has ``entity_id``, ``fetched_at``, ``file_name``, ``line_no`` and an array of
    ``members``; every day with a document gets its counts.  A document is valid until the day
    of the entity's next one, so each adds one on its first day and takes it off on that of the
    next.  Only these changes are summed up per day: the work follows the number of documents,
    not that of days times entities.
    """
    own = F.array_distinct(F.filter(members, lambda m: m.isNotNull()))
    # The last document of a day is an aggregate, so an entity fetched all day sends little.
    daily = (
        documents.withColumn("_members", own)
        .groupBy("entity_id", F.to_date("fetched_at").alias("day"))
        .agg(F.max_by("_members", F.struct(*DOC_ORDER)).alias("members"))
    )
    next_day = F.lead("day").over(Window.partitionBy("entity_id").orderBy("day"))
    valid = daily.select("day", next_day.alias("until"), "members").checkpoint(eager=True)
    steps = F.array(F.struct(F.col("day"), F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))
    changes = (
        valid.select(F.explode("members").alias("member"), steps.alias("steps"))
        .select("member", F.inline("steps"))
        .where("day is not null")
        .groupBy("member", "day")
        .agg(F.sum("step").alias("step"))
    )
    # One row per day of the crawl: small, whatever the number of documents.
    days = valid.select("day").distinct().select(
        "day", F.row_number().over(Window.orderBy("day")).alias("day_no"), F.count(F.lit(1)).over(Window.partitionBy()).alias("days")
    )
    in_order = Window.partitionBy("member").orderBy("day_no")
    # A count holds until the member's next change, and after the last one to the last day.
    end = F.coalesce(F.lead("day_no").over(in_order) - 1, F.col("days"))
    counts = (
        changes.join(days, "day")
        .select("member", "day_no", F.sum("step").over(in_order).alias("holders"), end.cast("int").alias("end_no"))
        .where("holders > 0")
    )
    each_day = counts.select("member", "holders", F.explode(F.sequence("day_no", "end_no")).alias("day_no"))
    return each_day.join(days, "day_no").select("day", "member", "holders")


def category_trend(spark: SparkSession, root: str) -> DataFrame:
    """Creatures per category in the catalogue as it stood at the end of each crawl day."""
    checkpoint_dir(spark)
    c = catalogue(spark, root)
    trend = members_by_day(c.trimmed_creature_copies, "category_ids")
    return trend.select("day", F.col("member").alias("category_id"), F.col("holders").alias("creatures"))


# -- Reference SQL (DuckDB over the raw tables) -------------------------------------------

CATEGORY_TREND_SQL = f"""
WITH {CREATURE_CTES_SQL},
dated AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_on FROM cf_trim),
standing AS (
    SELECT d.day, t.entity_id, t.category_ids
    FROM (SELECT DISTINCT fetched_on AS day FROM dated) d JOIN dated t ON t.fetched_on <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, t.entity_id ORDER BY t.fetched_at DESC, t.file_name DESC, t.line_no DESC) = 1
)
SELECT day, category_id, count(DISTINCT entity_id) AS creatures
FROM (SELECT day, entity_id, unnest(category_ids) AS category_id FROM standing)
WHERE category_id IS NOT NULL
GROUP BY ALL
"""
