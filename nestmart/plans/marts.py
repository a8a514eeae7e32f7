"""Analytical marts over the star schema.

The marts are defined on distinct projections of the fan-out fact.  Each is computed from
the narrow fact of only the relations it reads (see ``Catalogue.fact``), which gives the
same distinct rows without multiplying every creature's tags by its metrics first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmart.operators.approx import approx_distinct_per_group
from nestmart.operators.gaps import adjacent_row_gaps, distinct_value_gaps
from nestmart.operators.pivot import pivot_by_dimension
from nestmart.operators.topk import top_k
from nestmart.plans.catalogue import STAR_CTES_SQL, Catalogue
from nestmart.plans.session import catalogue
from nestmart.sources.tables import publish_view


def _grouped_counts(pairs: DataFrame, pair_key: str, dim: DataFrame, dim_key: str, dim_name: str) -> DataFrame:
    """Distinct pairs counted per dimension member; pairs with a NULL or unknown key share
    one group.

    Returns ``_gid`` (the member's key, NULL for the shared group), ``_name`` and
    ``entity_count`` (pairs with a non-NULL entity).  Unused members get 0; the shared group
    exists only if such a pair does.  Pairs are counted per raw key first, so only one row
    per distinct key meets the dimension.
    """
    per_key = pairs.groupBy(F.col(pair_key).alias("_key")).agg(F.count("entity_id").alias("_n"))
    known = dim.select(F.col(dim_key).alias("_known")).distinct()
    tagged = per_key.join(known, per_key["_key"] == known["_known"], "left")
    counts = tagged.groupBy(F.col("_known").alias("_gid")).agg(F.sum("_n").alias("entity_count"))
    # An id listed under several names is one member, under the least of them.
    members = dim.groupBy(F.col(dim_key).alias("_gid")).agg(F.min(dim_name).alias("_name"))
    named = members.join(counts.filter(F.col("_gid").isNotNull()), "_gid", "left")
    named = named.select("_gid", "_name", F.coalesce("entity_count", F.lit(0)).cast("bigint").alias("entity_count"))
    shared = counts.filter(F.col("_gid").isNull()).select(
        "_gid", F.lit(None).cast("string").alias("_name"), F.col("entity_count").cast("bigint")
    )
    return named.unionByName(shared)


def category_groups(c: Catalogue) -> DataFrame:
    return _grouped_counts(c.entity_values("category_ids", "category_id"), "category_id", c.dim_category,
                           "category_id", "category_name")


def tag_groups(c: Catalogue) -> DataFrame:
    return _grouped_counts(c.entity_values("tag_ids", "tag_id"), "tag_id", c.dim_tag, "tag_id", "tag_name")


def category_rank_gaps_of(c: Catalogue) -> DataFrame:
    gaps = distinct_value_gaps(category_groups(c), "entity_count")
    return gaps.select(
        F.col("_name").alias("category_name"), "entity_count", "next_diff", "prev_diff"
    ).distinct()


def category_rank_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Creatures per category with gaps to the nearest higher and lower distinct counts.

    Published as the view ``category_rank_gaps``.
    """
    return publish_view(category_rank_gaps_of(catalogue(spark, root)), "category_rank_gaps")


def _name_then_id(name: str, key: str) -> list[Column]:
    """Sort key without NULLs: name ascending with NULL last, then id ascending with NULL last."""
    return [
        F.col(name).isNull(), F.coalesce(F.col(name), F.lit("")),
        F.col(key).isNull(), F.coalesce(F.col(key), F.lit(0)),
    ]


def tag_row_gaps_of(c: Catalogue) -> DataFrame:
    ranked = adjacent_row_gaps(tag_groups(c), "entity_count", _name_then_id("_name", "_gid"))
    kept = ranked.filter(F.col("entity_count") > 0)
    return kept.select(F.col("_name").alias("tag_name"), "entity_count", "next_diff", "prev_diff")


def tag_row_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Creatures per tag with gaps to the adjacent rows of the ranking; zero-count tags are
    ranked and then dropped.  Published as the view ``tag_row_gaps``."""
    return publish_view(tag_row_gaps_of(catalogue(spark, root)), "tag_row_gaps")


def total_scores(c: Catalogue) -> DataFrame:
    """``entity_id, entity_name, rating`` over the creatures of the fact (and its NULL one).

    A creature's distinct (metric, value) pairs in the fact are those of its own document,
    so the rating is an expression over the document's metric list: no shuffle.  A listed
    family without creatures adds the fact's NULL creature, whose rating is NULL.
    """
    own = c.current_creatures.select("entity_id", "entity_name", _rating_of(F.col("metrics")).alias("rating"))
    lone = c.lone_families.select(
        F.lit(None).cast("bigint").alias("entity_id"), F.lit(None).cast("string").alias("entity_name"),
        F.lit(None).cast("bigint").alias("rating"),
    ).distinct()
    return own.unionByName(lone)


def entity_total_score(spark: SparkSession, root: str) -> DataFrame:
    """Sum of each creature's metric values after removing repeated (metric, value) pairs.

    Published as the view ``entity_total_score``.
    """
    out = total_scores(catalogue(spark, root)).select("entity_name", "rating")
    return publish_view(out, "entity_total_score")


def effective_assignments_of(c: Catalogue) -> DataFrame:
    rows = c.fact(tags=False, metrics=False).select(
        "entity_id", "era_id", "category_id", "past_era_id", "past_category_id"
    ).distinct()
    has_past = F.col("past_category_id").isNotNull()
    current = rows.select(
        "entity_id",
        F.when(has_past, F.col("past_era_id") + 1).otherwise(F.col("era_id")).alias("era_id"),
        "category_id",
    )
    former = rows.filter(
        has_past & F.col("past_era_id").isNotNull() & F.col("era_id").isNotNull()
        & (F.col("past_era_id") != F.col("era_id"))
    ).select("entity_id", "era_id", F.col("past_category_id").alias("category_id"))
    return current.unionByName(former).distinct()


def effective_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Each creature's current and former categories placed in the eras that held them.

    A former category counts in the debut era unless its last era is the debut era; the
    current categories count in the era after each former record's era.
    """
    return effective_assignments_of(catalogue(spark, root))


def category_by_era_of(c: Catalogue) -> DataFrame:
    counts = effective_assignments_of(c).groupBy("category_id", "era_id").agg(F.count("entity_id").alias("creatures"))
    named = counts.join(c.dim_era.select("era_id"), "era_id").join(c.dim_category, "category_id")
    return pivot_by_dimension(
        named, "category_name", "era_id", "creatures", c.dim_era, "era_id", "era_name", counted=True
    )


def category_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tab of effective assignments: one row per category, one column per era."""
    return category_by_era_of(catalogue(spark, root))


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most widespread tags of the tag gap mart."""
    gaps = tag_row_gaps_of(catalogue(spark, root))
    order = [F.desc("entity_count"), F.asc_nulls_last("tag_name"), F.asc_nulls_first("next_diff")]
    return top_k(gaps, order, 10).select("position", "tag_name", "entity_count", "next_diff", "prev_diff")


def top_rated_creatures(spark: SparkSession, root: str) -> DataFrame:
    """The ten creatures with the highest total score."""
    scores = total_scores(catalogue(spark, root))
    order = [F.desc_nulls_last("rating"), F.asc_nulls_last("entity_name"), F.asc("entity_id")]
    return top_k(scores, order, 10).select("position", "entity_id", "entity_name", "rating")


def _rating_of(metrics: Column) -> Column:
    pairs = F.array_distinct(F.transform(metrics, lambda m: F.struct(m["metric_id"].alias("i"), m["value"].alias("v"))))
    values = F.filter(pairs, lambda p: p["v"].isNotNull())
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, p: acc + p["v"])
    return F.when(F.size(values) > 0, total)


def entity_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per current creature: family, debut eras, categories, tag count and score."""
    c = catalogue(spark, root)
    eras = c.bridge_era_family.filter(F.col("era_id").isNotNull()).groupBy("family_id").agg(
        F.array_sort(F.collect_set("era_id")).alias("era_ids")
    )
    docs = c.current_creatures
    j = docs.join(eras, "family_id", "left")
    return j.select(
        "entity_id",
        "entity_name",
        "family_id",
        F.coalesce("era_ids", F.array().cast("array<bigint>")).alias("era_ids"),
        F.array_sort(F.array_distinct(F.filter("category_ids", lambda x: x.isNotNull()))).alias("category_ids"),
        F.size(F.array_distinct(F.filter("tag_ids", lambda x: x.isNotNull()))).cast("bigint").alias("distinct_tags"),
        _rating_of(F.col("metrics")).alias("rating"),
    )


def tag_counts_by_debut_era(spark: SparkSession, root: str) -> DataFrame:
    """Creatures per tag and debut era of their family, with tag and era names."""
    c = catalogue(spark, root)
    triples = c.fact(categories=False, history=False, metrics=False).select(
        "entity_id", "tag_id", "era_id"
    ).filter(F.col("entity_id").isNotNull() & F.col("tag_id").isNotNull() & F.col("era_id").isNotNull()).distinct()
    counts = triples.groupBy("tag_id", "era_id").agg(F.count(F.lit(1)).alias("creatures"))
    out = counts.join(c.dim_tag.distinct(), "tag_id").join(c.dim_era, "era_id")
    return out.select("tag_id", "tag_name", "era_id", "era_name", "creatures")


def score_by_category_and_era(spark: SparkSession, root: str) -> DataFrame:
    """Mean and top total score per category and debut era, with totals.

    NULL stands for all categories or all eras.  A creature counts once in every row that it
    belongs to, so totals can be less than the sum of their parts.
    """
    everything = F.array(F.lit(None).cast("bigint"))
    rated = entity_profile(spark, root).filter("rating is not null")
    cells = rated.select(
        "rating", F.explode(F.concat("category_ids", everything)).alias("category_id"), "era_ids"
    ).select("rating", "category_id", F.explode(F.concat("era_ids", everything)).alias("era_id"))
    return cells.groupBy("category_id", "era_id").agg(
        F.count(F.lit(1)).alias("creatures"), F.avg("rating").alias("mean_rating"), F.max("rating").alias("top_rating")
    )


def category_history_by_era(spark: SparkSession, root: str) -> DataFrame:
    """How many creatures gained or lost each category from one era to the next.

    A creature's categories change only after the last era of one of its former records: to
    those of its next record or, after the newest, to the current ones.
    """
    c = catalogue(spark, root)
    past = c.bridge_entity_history.dropna().groupBy("entity_id", "past_era_id").agg(
        F.collect_set("past_category_id").alias("before")
    )
    own = Window.partitionBy("entity_id").orderBy("past_era_id")
    held = c.current_creatures.select("entity_id", F.filter("category_ids", lambda x: x.isNotNull()).alias("current"))
    steps = past.withColumn("next", F.lead("before").over(own)).join(held, "entity_id").select(
        (F.col("past_era_id") + 1).alias("era_id"), "before", F.coalesce("next", "current").alias("after")
    )
    gained = steps.select("era_id", F.explode(F.array_except("after", "before")).alias("category_id"), F.lit(1).alias("change"))
    lost = steps.select("era_id", F.explode(F.array_except("before", "after")).alias("category_id"), F.lit(-1).alias("change"))
    counts = gained.unionByName(lost).groupBy("era_id", "category_id").agg(
        F.count_if(F.col("change") > 0).alias("gained"), F.count_if(F.col("change") < 0).alias("lost")
    )
    return counts.join(c.dim_era.select("era_id"), "era_id", "left_semi")


def category_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Former categories a creature no longer holds, with the last era that held them."""
    c = catalogue(spark, root)
    past = c.bridge_entity_history.distinct()
    held = c.bridge_entity_category.select("entity_id", F.col("category_id").alias("past_category_id")).distinct()
    lost = past.join(held, ["entity_id", "past_category_id"], "left_anti")
    return lost.select("entity_id", "past_era_id", F.col("past_category_id").alias("lost_category_id"))


def approx_creatures_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct current creatures per tag; exact below 100 creatures."""
    tags = catalogue(spark, root).bridge_entity_tag
    est = approx_distinct_per_group(tags, ["tag_id"], "entity_id", rsd=0.01, exact_below=100)
    return est.select("tag_id", "estimate")


def approx_distinct_creatures_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct creatures validly fetched per day, with exact fetch rows.

    Rows are de-duplicated once; one aggregate then gives both the sketch and the count.
    """
    docs = catalogue(spark, root).trimmed_creature_copies.select(
        F.to_date("fetched_at").alias("day"), "file_name", "line_no", "entity_id"
    )
    once = docs.dropDuplicates(["file_name", "line_no"])
    return once.groupBy("day").agg(
        F.approx_count_distinct("entity_id", 0.01).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("fetches"),
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of the non-null total scores (rank error 1e-4)."""
    ratings = total_scores(catalogue(spark, root)).filter(F.col("rating").isNotNull())
    q = ratings.agg(F.percentile_approx("rating", QUANTILES, 10_000).alias("_q"))
    pairs = q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"), F.col("_q").alias("rating")))
    )
    return pairs.select(F.col("quantile").cast("double"), F.col("rating").cast("bigint"))


# -- Reference SQL (DuckDB over the raw tables) -------------------------------------------
# Stated directly on the fan-out fact, as the marts are defined, so they also check that the
# narrow facts used above give the same distinct rows.

_CATEGORY_GROUPS_SQL = """
cat_pairs AS (SELECT DISTINCT entity_id, category_id FROM wide_fact),
cat_members AS (SELECT DISTINCT category_id AS gid, category_name AS name FROM dim_category),
cat_counted AS (
    SELECT m.gid, count(p.entity_id) AS entity_count
    FROM cat_pairs p LEFT JOIN (SELECT DISTINCT gid FROM cat_members) m ON p.category_id = m.gid
    GROUP BY m.gid
),
cat_groups AS (
    SELECT m.gid, m.name, COALESCE(c.entity_count, 0) AS entity_count
    FROM cat_members m LEFT JOIN cat_counted c ON c.gid = m.gid
    UNION ALL SELECT NULL, NULL, entity_count FROM cat_counted WHERE gid IS NULL
)"""

_CATEGORY_GAPS_SQL = """
cat_values AS (SELECT DISTINCT entity_count AS v FROM cat_groups),
cat_nb AS (SELECT v, lead(v) OVER (ORDER BY v) AS higher, lag(v) OVER (ORDER BY v) AS lower FROM cat_values),
cat_gaps AS (
    SELECT DISTINCT g.name AS category_name, g.entity_count, cat_nb.higher - g.entity_count AS next_diff,
           g.entity_count - cat_nb.lower AS prev_diff
    FROM cat_groups g JOIN cat_nb ON cat_nb.v = g.entity_count
)"""

CATEGORY_RANK_GAPS_SQL = f"""WITH {STAR_CTES_SQL},{_CATEGORY_GROUPS_SQL},{_CATEGORY_GAPS_SQL}
SELECT category_name, entity_count, next_diff, prev_diff FROM cat_gaps
"""

_TAG_RANKED_SQL = """
tag_pairs AS (SELECT DISTINCT entity_id, tag_id FROM wide_fact),
tag_members AS (SELECT DISTINCT tag_id AS gid, tag_name AS name FROM dim_tag),
tag_counted AS (
    SELECT m.gid, count(p.entity_id) AS entity_count
    FROM tag_pairs p LEFT JOIN (SELECT DISTINCT gid FROM tag_members) m ON p.tag_id = m.gid
    GROUP BY m.gid
),
tag_groups AS (
    SELECT m.gid, m.name, COALESCE(c.entity_count, 0) AS entity_count
    FROM tag_members m LEFT JOIN tag_counted c ON c.gid = m.gid
    UNION ALL SELECT NULL, NULL, entity_count FROM tag_counted WHERE gid IS NULL
),
tag_ranked AS (
    SELECT name AS tag_name, entity_count,
        lag(entity_count) OVER w - entity_count AS next_diff,
        entity_count - lead(entity_count) OVER w AS prev_diff
    FROM tag_groups
    WINDOW w AS (ORDER BY entity_count DESC, name ASC NULLS LAST, gid ASC NULLS LAST)
),
tag_gaps AS (SELECT * FROM tag_ranked WHERE entity_count > 0)"""

TAG_ROW_GAPS_SQL = f"""WITH {STAR_CTES_SQL},{_TAG_RANKED_SQL}
SELECT tag_name, entity_count, next_diff, prev_diff FROM tag_gaps
"""

TOP_TAGS_SQL = f"""WITH {STAR_CTES_SQL},{_TAG_RANKED_SQL}
SELECT CAST(row_number() OVER (ORDER BY entity_count DESC, tag_name ASC NULLS LAST, next_diff ASC NULLS FIRST) AS INTEGER)
           AS position, tag_name, entity_count, next_diff, prev_diff
FROM tag_gaps ORDER BY position LIMIT 10
"""

_SCORES_SQL = """
triples AS (SELECT DISTINCT entity_id, metric_id, metric_value FROM wide_fact),
scores AS (
    SELECT t.entity_id, d.entity_name, sum(t.metric_value) AS rating
    FROM triples t LEFT JOIN dim_entity d ON d.entity_id = t.entity_id
    GROUP BY t.entity_id, d.entity_name
)"""

ENTITY_TOTAL_SCORE_SQL = f"""WITH {STAR_CTES_SQL},{_SCORES_SQL}
SELECT entity_name, CAST(rating AS BIGINT) AS rating FROM scores
"""

TOP_RATED_CREATURES_SQL = f"""WITH {STAR_CTES_SQL},{_SCORES_SQL}
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, entity_name ASC NULLS LAST, entity_id) AS INTEGER)
           AS position, entity_id, entity_name, CAST(rating AS BIGINT) AS rating
FROM scores ORDER BY position LIMIT 10
"""

_ASSIGNMENTS_SQL = """
facts AS (SELECT DISTINCT entity_id, era_id AS g, category_id AS c, past_era_id AS p, past_category_id AS q FROM wide_fact),
assigned AS (
    SELECT entity_id, CASE WHEN q IS NOT NULL THEN p + 1 ELSE g END AS era_id, c AS category_id FROM facts
    UNION
    SELECT entity_id, g, q FROM facts WHERE q IS NOT NULL AND p IS NOT NULL AND g IS NOT NULL AND p <> g
)"""

EFFECTIVE_ASSIGNMENTS_SQL = f"""WITH {STAR_CTES_SQL},{_ASSIGNMENTS_SQL}
SELECT entity_id, era_id, category_id FROM assigned
"""

TAG_COUNTS_BY_DEBUT_ERA_SQL = f"""WITH {STAR_CTES_SQL},
triples AS (
    SELECT DISTINCT entity_id, tag_id, era_id FROM wide_fact
    WHERE entity_id IS NOT NULL AND tag_id IS NOT NULL AND era_id IS NOT NULL
)
SELECT t.tag_id, d.tag_name, t.era_id, e.era_name, count(DISTINCT t.entity_id) AS creatures
FROM triples t JOIN dim_tag d ON d.tag_id = t.tag_id JOIN dim_era e ON e.era_id = t.era_id
GROUP BY ALL
"""

CATEGORY_HISTORY_CHANGES_SQL = f"""WITH {STAR_CTES_SQL}
SELECT DISTINCT h.entity_id, h.past_era_id, h.past_category_id AS lost_category_id
FROM bridge_entity_history h
WHERE NOT EXISTS (
    SELECT 1 FROM bridge_entity_category c WHERE c.entity_id = h.entity_id AND c.category_id = h.past_category_id
)
"""

ENTITY_PROFILE_SQL = f"""WITH {STAR_CTES_SQL},
fam_eras AS (
    SELECT family_id, list_sort(list(DISTINCT era_id) FILTER (WHERE era_id IS NOT NULL)) AS era_ids
    FROM bridge_era_family GROUP BY family_id
)
SELECT c.entity_id, c.entity_name, c.family_id,
    COALESCE(f.era_ids, []::BIGINT[]) AS era_ids,
    list_sort(list_distinct(list_filter(c.category_ids, lambda x: x IS NOT NULL))) AS category_ids,
    CAST(len(list_distinct(list_filter(c.tag_ids, lambda x: x IS NOT NULL))) AS BIGINT) AS distinct_tags,
    (SELECT CAST(sum(v) AS BIGINT) FROM (
        SELECT DISTINCT m.metric_id AS i, m.value AS v FROM (SELECT unnest(c.metrics) AS m))) AS rating
FROM cf_current c LEFT JOIN fam_eras f ON f.family_id = c.family_id
"""

SCORE_BY_CATEGORY_AND_ERA_SQL = f"""
WITH profile AS ({ENTITY_PROFILE_SQL}),
rated AS (SELECT * FROM profile WHERE rating IS NOT NULL),
by_category AS (SELECT entity_id, rating, era_ids, unnest(category_ids) AS category_id FROM rated),
by_era AS (SELECT entity_id, rating, unnest(era_ids) AS era_id FROM rated),
by_both AS (SELECT rating, category_id, unnest(era_ids) AS era_id FROM by_category),
cells AS (
    SELECT category_id, era_id, rating FROM by_both
    UNION ALL SELECT category_id, NULL, rating FROM by_category
    UNION ALL SELECT NULL, era_id, rating FROM by_era
    UNION ALL SELECT NULL, NULL, rating FROM rated
)
SELECT category_id, era_id, count(*) AS creatures, avg(rating) AS mean_rating, max(rating) AS top_rating
FROM cells GROUP BY category_id, era_id
"""

# Every era is compared with the one before by looking up what each creature held in both.
CATEGORY_HISTORY_BY_ERA_SQL = f"""WITH {STAR_CTES_SQL},
past AS (
    SELECT DISTINCT * FROM bridge_entity_history
    WHERE entity_id IS NOT NULL AND past_era_id IS NOT NULL AND past_category_id IS NOT NULL
),
eras AS (SELECT DISTINCT era_id FROM dim_era WHERE era_id IS NOT NULL),
points AS (SELECT era_id AS point FROM eras UNION SELECT era_id - 1 FROM eras),
records AS (
    SELECT p.point, e.entity_id, min(h.past_era_id) FILTER (h.past_era_id >= p.point) AS record
    FROM points p, (SELECT DISTINCT entity_id FROM past) e JOIN past h ON h.entity_id = e.entity_id
    GROUP BY p.point, e.entity_id
),
held AS (
    SELECT r.point, r.entity_id, h.past_category_id AS category_id
    FROM records r JOIN past h ON h.entity_id = r.entity_id AND h.past_era_id = r.record
    UNION
    SELECT r.point, r.entity_id, b.category_id
    FROM records r JOIN bridge_entity_category b ON b.entity_id = r.entity_id
    WHERE r.record IS NULL AND b.category_id IS NOT NULL
),
now_held AS (SELECT point AS era_id, entity_id, category_id FROM held WHERE point IN (FROM eras)),
held_before AS (SELECT point + 1 AS era_id, entity_id, category_id FROM held WHERE point + 1 IN (FROM eras)),
changes AS (
    SELECT *, 1 AS gain FROM (FROM now_held EXCEPT FROM held_before)
    UNION ALL SELECT *, 0 FROM (FROM held_before EXCEPT FROM now_held)
)
SELECT era_id, category_id, CAST(sum(gain) AS BIGINT) AS gained, CAST(sum(1 - gain) AS BIGINT) AS lost
FROM changes GROUP BY era_id, category_id
"""
