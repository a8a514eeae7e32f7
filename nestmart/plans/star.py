"""The star schema: six dimensions, the bridges, the fan-out fact and integrity checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.operators.checks import key_violations
from nestmart.plans.catalogue import STAR_CTES_SQL, Catalogue
from nestmart.plans.session import catalogue
from nestmart.sources.tables import write_table

_DIMENSION_KEYS = {
    "dim_era": ("era", "era_id", "era_name"),
    "dim_family": ("family", "family_id", "family_name"),
    "dim_tag": ("tag", "tag_id", "tag_name"),
    "dim_category": ("category", "category_id", "category_name"),
    "dim_entity": ("entity", "entity_id", "entity_name"),
    "dim_metric": ("metric", "metric_id", "metric_name"),
}


def _write_dim(spark: SparkSession, root: str, name: str) -> DataFrame:
    c = catalogue(spark, root)
    return write_table(c.dimensions()[name], c.workspace.table(name))


def dim_era(spark: SparkSession, root: str) -> DataFrame:
    """One ``(era_id, era_name)`` per current era document, written as a typed table."""
    return _write_dim(spark, root, "dim_era")


def dim_family(spark: SparkSession, root: str) -> DataFrame:
    """Families from the current era documents' family lists; repeats are kept."""
    return _write_dim(spark, root, "dim_family")


def dim_tag(spark: SparkSession, root: str) -> DataFrame:
    """The move name list of the latest move listing."""
    return _write_dim(spark, root, "dim_tag")


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """The type name list of the latest type listing."""
    return _write_dim(spark, root, "dim_category")


def dim_entity(spark: SparkSession, root: str) -> DataFrame:
    """One ``(entity_id, entity_name)`` per current creature; the id is the URL's."""
    return _write_dim(spark, root, "dim_entity")


def dim_metric(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(metric_id, metric_name)`` that some current creature has."""
    return _write_dim(spark, root, "dim_metric")


def bridge_era_family(spark: SparkSession, root: str) -> DataFrame:
    """Debut era of each family, one row per listed family, repeats kept."""
    return catalogue(spark, root).bridge_era_family


def bridge_entity_family(spark: SparkSession, root: str) -> DataFrame:
    """The spine: each current creature with its family."""
    return catalogue(spark, root).bridge_entity_family


def bridge_entity_tag(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each current document's tag list."""
    return catalogue(spark, root).bridge_entity_tag


def bridge_entity_category(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each current document's category list."""
    return catalogue(spark, root).bridge_entity_category


def bridge_entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Former categories with the last era that held them, flattened two levels deep."""
    return catalogue(spark, root).bridge_entity_history


def bridge_entity_metric(spark: SparkSession, root: str) -> DataFrame:
    """Each current creature's measurements."""
    return catalogue(spark, root).bridge_entity_metric


def wide_fact(spark: SparkSession, root: str) -> DataFrame:
    """The six relations joined on creature id with NULL padding, written as a typed table."""
    c = catalogue(spark, root)
    return write_table(c.wide_fact, c.workspace.table("wide_fact"))


def violations_of(dims: dict[str, DataFrame]) -> DataFrame:
    parts = [
        key_violations(dims[name], key, label_name, label)
        for name, (label, key, label_name) in _DIMENSION_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dimension_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary keys in the six dimensions."""
    return violations_of(catalogue(spark, root).dimensions())


def load_catalogue(c: Catalogue) -> dict[str, DataFrame]:
    """Quarantine, land, and write the dimensions, the fact and the key report.

    Returns the written tables by name.  Every table is replaced, so running the load again
    leaves the same tables.
    """
    ws = c.workspace
    quarantine = write_table(c.quarantined_creatures, ws.quarantine("creature_fetches"))
    written = {name: write_table(df, ws.table(name)) for name, df in c.dimensions().items()}
    written["wide_fact"] = write_table(c.wide_fact, ws.table("wide_fact"))
    written["dimension_key_violations"] = write_table(
        violations_of({k: written[k] for k in _DIMENSION_KEYS}), ws.table("dimension_key_violations")
    )
    written["quarantine"] = quarantine
    return written


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Whole load from raw fetches to the typed star schema; rows written per table."""
    c = catalogue(spark, root, materialize=True)
    written = load_catalogue(c)
    names = [*_DIMENSION_KEYS, "wide_fact"]
    counts = [written[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    return reduce(DataFrame.unionByName, counts)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Bridge ids that the matching dimension does not know, with how many creatures use them."""
    c = catalogue(spark, root)
    checks = [
        ("tag", c.bridge_entity_tag, "tag_id", c.dim_tag, "tag_id"),
        ("category", c.bridge_entity_category, "category_id", c.dim_category, "category_id"),
        ("past_category", c.bridge_entity_history, "past_category_id", c.dim_category, "category_id"),
        ("past_era", c.bridge_entity_history, "past_era_id", c.dim_era, "era_id"),
        ("family", c.bridge_entity_family, "family_id", c.dim_family, "family_id"),
        ("metric", c.bridge_entity_metric, "metric_id", c.dim_metric, "metric_id"),
    ]
    parts = []
    for label, bridge, col, dim, dim_key in checks:
        refs = bridge.select("entity_id", F.col(col).alias("missing_id")).filter(F.col("missing_id").isNotNull())
        known = dim.select(F.col(dim_key).alias("missing_id")).distinct()
        missing = refs.join(known, "missing_id", "left_anti")
        parts.append(
            missing.groupBy("missing_id").agg(F.countDistinct("entity_id").alias("entities"))
            .select(F.lit(label).alias("reference"), "missing_id", "entities")
        )
    return reduce(DataFrame.unionByName, parts)


def families_without_creatures(spark: SparkSession, root: str) -> DataFrame:
    """Listed families that no current creature belongs to; each pads the fact with a row."""
    c = catalogue(spark, root)
    used = c.bridge_entity_family.select("family_id").filter(F.col("family_id").isNotNull()).distinct()
    return c.bridge_era_family.join(used, "family_id", "left_anti").select("era_id", "family_id").distinct()


def family_era_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Families placed in more than one debut era, with how many creatures they have."""
    c = catalogue(spark, root)
    eras = c.bridge_era_family.groupBy("family_id").agg(
        F.array_sort(F.collect_set("era_id")).alias("era_ids")
    ).filter(F.size("era_ids") >= 2)
    creatures = c.bridge_entity_family.groupBy("family_id").agg(F.count(F.lit(1)).alias("creatures"))
    out = eras.join(creatures, "family_id", "left")
    return out.select("family_id", "era_ids", F.coalesce("creatures", F.lit(0)).cast("bigint").alias("creatures"))


# -- Reference SQL (DuckDB over the raw tables) -------------------------------------------

def _over_star(select: str) -> str:
    return f"WITH {STAR_CTES_SQL}\n{select}"


DIM_ERA_SQL = _over_star("SELECT era_id, era_name FROM dim_era")
DIM_FAMILY_SQL = _over_star("SELECT family_id, family_name FROM dim_family")
DIM_TAG_SQL = _over_star("SELECT tag_id, tag_name FROM dim_tag")
DIM_CATEGORY_SQL = _over_star("SELECT category_id, category_name FROM dim_category")
DIM_ENTITY_SQL = _over_star("SELECT entity_id, entity_name FROM dim_entity")
DIM_METRIC_SQL = _over_star("SELECT metric_id, metric_name FROM dim_metric")
BRIDGE_ERA_FAMILY_SQL = _over_star("SELECT era_id, family_id FROM bridge_era_family")
BRIDGE_ENTITY_FAMILY_SQL = _over_star("SELECT entity_id, family_id FROM bridge_entity_family")
BRIDGE_ENTITY_TAG_SQL = _over_star("SELECT entity_id, tag_id FROM bridge_entity_tag")
BRIDGE_ENTITY_CATEGORY_SQL = _over_star("SELECT entity_id, category_id FROM bridge_entity_category")
BRIDGE_ENTITY_HISTORY_SQL = _over_star("SELECT entity_id, past_era_id, past_category_id FROM bridge_entity_history")
BRIDGE_ENTITY_METRIC_SQL = _over_star("SELECT entity_id, metric_id, value FROM bridge_entity_metric")
WIDE_FACT_SQL = _over_star(
    "SELECT entity_id, family_id, era_id, tag_id, category_id, past_category_id, past_era_id, metric_id, metric_value"
    " FROM wide_fact"
)

_KEY_REPORT_SQL = """
keyed AS (
    SELECT 'era' AS dimension, era_id AS k, era_name AS n FROM dim_era
    UNION ALL SELECT 'family', family_id, family_name FROM dim_family
    UNION ALL SELECT 'tag', tag_id, tag_name FROM dim_tag
    UNION ALL SELECT 'category', category_id, category_name FROM dim_category
    UNION ALL SELECT 'entity', entity_id, entity_name FROM dim_entity
    UNION ALL SELECT 'metric', metric_id, metric_name FROM dim_metric
)"""

DIMENSION_KEY_VIOLATIONS_SQL = f"""WITH {STAR_CTES_SQL},{_KEY_REPORT_SQL}
SELECT dimension, k AS key_value, count(*) AS occurrences, count(DISTINCT n) AS distinct_names
FROM keyed GROUP BY dimension, k
HAVING k IS NULL OR count(*) > 1
"""

LOAD_STAR_SCHEMA_SQL = f"""WITH {STAR_CTES_SQL}
SELECT 'dim_era' AS table_name, count(*) AS rows FROM dim_era
UNION ALL SELECT 'dim_family', count(*) FROM dim_family
UNION ALL SELECT 'dim_tag', count(*) FROM dim_tag
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_entity', count(*) FROM dim_entity
UNION ALL SELECT 'dim_metric', count(*) FROM dim_metric
UNION ALL SELECT 'wide_fact', count(*) FROM wide_fact
"""

ORPHAN_REFERENCES_SQL = f"""WITH {STAR_CTES_SQL},
refs AS (
    SELECT 'tag' AS reference, entity_id, tag_id AS missing_id FROM bridge_entity_tag
        WHERE tag_id NOT IN (SELECT tag_id FROM dim_tag WHERE tag_id IS NOT NULL)
    UNION ALL SELECT 'category', entity_id, category_id FROM bridge_entity_category
        WHERE category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'past_category', entity_id, past_category_id FROM bridge_entity_history
        WHERE past_category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'past_era', entity_id, past_era_id FROM bridge_entity_history
        WHERE past_era_id NOT IN (SELECT era_id FROM dim_era WHERE era_id IS NOT NULL)
    UNION ALL SELECT 'family', entity_id, family_id FROM bridge_entity_family
        WHERE family_id NOT IN (SELECT family_id FROM dim_family WHERE family_id IS NOT NULL)
    UNION ALL SELECT 'metric', entity_id, metric_id FROM bridge_entity_metric
        WHERE metric_id NOT IN (SELECT metric_id FROM dim_metric WHERE metric_id IS NOT NULL)
)
SELECT reference, missing_id, count(DISTINCT entity_id) AS entities
FROM refs WHERE missing_id IS NOT NULL GROUP BY reference, missing_id
"""

FAMILIES_WITHOUT_CREATURES_SQL = f"""WITH {STAR_CTES_SQL}
SELECT DISTINCT era_id, family_id FROM bridge_era_family
WHERE family_id IS NULL OR family_id NOT IN (SELECT family_id FROM bridge_entity_family WHERE family_id IS NOT NULL)
"""

FAMILY_ERA_CONFLICTS_SQL = f"""WITH {STAR_CTES_SQL},
eras AS (
    SELECT family_id, list_sort(list(DISTINCT era_id)) AS era_ids FROM bridge_era_family
    GROUP BY family_id HAVING count(DISTINCT era_id) >= 2
)
SELECT e.family_id, e.era_ids, (SELECT count(*) FROM bridge_entity_family b WHERE b.family_id = e.family_id) AS creatures
FROM eras e
"""
