"""CSV exports of the marts, as the catalogue publishes them.

Each export renders its lines on the executors, numbers them in the export order without a
single-task window, and writes one CSV file with a header line.  The returned DataFrame is
``(line_no, line)``, line 1 being the header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.functions.csvtext import csv_line
from nestmart.operators.sequence import number_rows
from nestmart.plans import marts
from nestmart.plans.catalogue import STAR_CTES_SQL
from nestmart.plans.session import catalogue
from nestmart.sources.csvfile import write_lines
from nestmart.workspace import checkpoint_dir


def write_csv_export(df: DataFrame, header: str, fields: Sequence[Column],
                     order: Sequence[tuple[Column, Callable[[Column], Column]]], path: str) -> DataFrame:
    """Write ``df`` as one CSV file: ``header`` then one line per row in ``order``."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    rows = df.select(csv_line(*fields).alias("line"), *[o.alias(f"_o{i}") for i, o in enumerate(_keys(order))])
    # The line itself breaks remaining ties, so equal keys can still be split across the
    # range partitions of the sort (lines with equal keys may come in any order).
    numbered = number_rows(rows, [*_sorts(order), F.col("line")])
    body = numbered.select((F.col("row_no") + 1).cast("int").alias("line_no"), "line")
    head = spark.createDataFrame([(1, header)], "line_no int, line string")
    lines = head.unionByName(body)
    write_lines(lines, path)
    return lines


def _keys(order) -> list[Column]:
    return [o[0] for o in order]


def _sorts(order) -> list[Column]:
    return [o[1](F.col(f"_o{i}")) for i, o in enumerate(order)]


def _desc(c: Column):
    return (c, lambda x: x.desc_nulls_last())


def _asc_nulls_last(c: Column):
    return (c, lambda x: x.asc_nulls_last())


def _asc_nulls_first(c: Column):
    return (c, lambda x: x.asc_nulls_first())


def category_gaps_csv(mart: DataFrame, path: str) -> DataFrame:
    """Category gap mart rows as CSV lines, most creatures first, then by name."""
    return write_csv_export(
        mart,
        "CATEGORY_NAME,ENTITY_COUNT,NEXT_DIFF,PREV_DIFF",
        [F.col("category_name"), F.col("entity_count"), F.col("next_diff"), F.col("prev_diff")],
        [_desc(F.col("entity_count")), _asc_nulls_last(F.col("category_name"))],
        path,
    )


def tag_gaps_csv(mart: DataFrame, path: str) -> DataFrame:
    """Tag gap mart rows as CSV lines; the nameless row starts with a comma."""
    return write_csv_export(
        mart,
        "TAG_NAME,ENTITY_COUNT,NEXT_DIFF,PREV_DIFF",
        [F.col("tag_name"), F.col("entity_count"), F.col("next_diff"), F.col("prev_diff")],
        [
            _desc(F.col("entity_count")), _asc_nulls_last(F.col("tag_name")),
            _asc_nulls_first(F.col("next_diff")), _asc_nulls_first(F.col("prev_diff")),
        ],
        path,
    )


def total_score_csv(mart: DataFrame, path: str) -> DataFrame:
    """Total score mart rows as CSV lines, highest score first."""
    return write_csv_export(
        mart,
        "ENTITY_NAME,RATING",
        [F.col("entity_name"), F.col("rating")],
        [_desc(F.col("rating")), _asc_nulls_last(F.col("entity_name"))],
        path,
    )


def category_by_era_csv(mart: DataFrame, path: str) -> DataFrame:
    """Cross-tab rows as CSV lines; the header names the era columns in their order."""
    eras = mart.columns[1:]
    header = ",".join(["CATEGORY_NAME", *eras])
    fields = [F.col("category_name"), *[F.col(f"`{e}`") for e in eras]]
    return write_csv_export(mart, header, fields, [_asc_nulls_last(F.col("category_name"))], path)


def export_category_gaps_csv(spark: SparkSession, root: str) -> DataFrame:
    """The category gap mart as one CSV file with a header, nulls as empty fields."""
    c = catalogue(spark, root)
    return category_gaps_csv(marts.category_rank_gaps_of(c), c.workspace.export("category_rank_gaps"))


def export_tag_gaps_csv(spark: SparkSession, root: str) -> DataFrame:
    """The tag gap mart as one CSV file with a header, nulls as empty fields."""
    c = catalogue(spark, root)
    return tag_gaps_csv(marts.tag_row_gaps_of(c), c.workspace.export("tag_row_gaps"))


def export_total_score_csv(spark: SparkSession, root: str) -> DataFrame:
    """The total score mart as one CSV file, highest score first."""
    c = catalogue(spark, root)
    return total_score_csv(marts.total_scores(c), c.workspace.export("entity_total_score"))


def export_category_by_era_csv(spark: SparkSession, root: str) -> DataFrame:
    """The category-by-era cross-tab as one CSV file whose header carries the era names."""
    c = catalogue(spark, root)
    return category_by_era_csv(marts.category_by_era_of(c), c.workspace.export("category_by_era"))


# -- Reference SQL (DuckDB over the raw tables) -------------------------------------------

def _sql_field(expr: str) -> str:
    text = f"CAST({expr} AS VARCHAR)"
    quoted = f"'\"' || replace({text}, '\"', '\"\"') || '\"'"
    return f"COALESCE(CASE WHEN regexp_matches({text}, '[,\"\\r\\n]') THEN {quoted} ELSE {text} END, '')"


def _sql_lines(ctes: str, source: str, header: str, fields: list[str], order: str) -> str:
    line = " || ',' || ".join(_sql_field(f) for f in fields)
    return f"""WITH {ctes},
body AS (SELECT {line} AS line, row_number() OVER (ORDER BY {order}) AS n FROM {source})
SELECT 1 AS line_no, '{header}' AS line
UNION ALL SELECT CAST(n + 1 AS INTEGER), line FROM body
"""


EXPORT_CATEGORY_GAPS_CSV_SQL = _sql_lines(
    f"{STAR_CTES_SQL},{marts._CATEGORY_GROUPS_SQL},{marts._CATEGORY_GAPS_SQL}",
    "cat_gaps", "CATEGORY_NAME,ENTITY_COUNT,NEXT_DIFF,PREV_DIFF",
    ["category_name", "entity_count", "next_diff", "prev_diff"],
    "entity_count DESC, category_name ASC NULLS LAST",
)

EXPORT_TAG_GAPS_CSV_SQL = _sql_lines(
    f"{STAR_CTES_SQL},{marts._TAG_RANKED_SQL}", "tag_gaps", "TAG_NAME,ENTITY_COUNT,NEXT_DIFF,PREV_DIFF",
    ["tag_name", "entity_count", "next_diff", "prev_diff"],
    "entity_count DESC, tag_name ASC NULLS LAST, next_diff ASC NULLS FIRST, prev_diff ASC NULLS FIRST",
)

EXPORT_TOTAL_SCORE_CSV_SQL = _sql_lines(
    f"{STAR_CTES_SQL},{marts._SCORES_SQL}", "scores", "ENTITY_NAME,RATING", ["entity_name", "rating"],
    "rating DESC NULLS LAST, entity_name ASC NULLS LAST",
)

EXPORT_CATEGORY_BY_ERA_CSV_SQL = f"""WITH {STAR_CTES_SQL},{marts._ASSIGNMENTS_SQL},
eras AS (SELECT DISTINCT era_id, era_name FROM dim_era),
named AS (
    SELECT a.entity_id, a.era_id, d.category_name
    FROM assigned a JOIN dim_era e ON e.era_id = a.era_id JOIN dim_category d ON d.category_id = a.category_id
),
cats AS (SELECT DISTINCT category_name FROM named),
cells AS (
    SELECT c.category_name, e.era_id,
        (SELECT count(n.entity_id) FROM named n WHERE n.category_name IS NOT DISTINCT FROM c.category_name
            AND n.era_id = e.era_id) AS cnt
    FROM cats c, eras e
),
body AS (
    SELECT category_name, {_sql_field('category_name')} || ',' || string_agg(CAST(cnt AS VARCHAR), ',' ORDER BY era_id) AS line
    FROM cells GROUP BY category_name
)
SELECT 1 AS line_no, 'CATEGORY_NAME,' || (SELECT string_agg(era_name, ',' ORDER BY era_id) FROM eras) AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY category_name ASC NULLS LAST) + 1 AS INTEGER), line FROM body
"""
