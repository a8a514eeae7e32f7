"""Plan checks: no cartesian products or nested-loop joins, no Python in the data path,
and loading twice leaves the same tables as loading once."""

from __future__ import annotations

import os

import pytest

import oracle
from nestmart.plans import exports, fetches, marts, refresh, star
from nestmart.workspace import Workspace
from test_reference_sql import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_has_no_forbidden_nodes(spark, small, name):
    job, _ = CASES[name]
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, found


def test_loading_twice_equals_loading_once(spark, small):
    first = {r.table_name: r.rows for r in star.load_star_schema(spark, small).collect()}
    fact_once = oracle.rows_of_df(spark.read.parquet(_workspace_table(spark, "wide_fact")))
    second = {r.table_name: r.rows for r in star.load_star_schema(spark, small).collect()}
    assert first == second
    assert oracle.rows_of_df(spark.read.parquet(_workspace_table(spark, "wide_fact"))) == fact_once


def test_staging_twice_loads_nothing_new(spark, small):
    once = fetches.stage_documents(spark, small).count()
    twice = fetches.stage_documents(spark, small).count()
    assert once == twice


def _workspace_table(spark, name):
    return Workspace.of(spark).table(name)


def test_stage_documents_matches_sql_apart_from_load_stamps(spark, small):
    staged = fetches.stage_documents(spark, small)
    cols = ["resource", "file_name", "line_no", "payload"]
    extra, missing = oracle.diff(staged.select(*cols), oracle.connect(small), fetches.STAGE_DOCUMENTS_SQL)
    assert not extra and not missing
    assert staged.select("copied_at", "copied_by").distinct().count() >= 1


def test_catalog_refresh_counts_match_the_single_jobs(spark, small):
    got = {r.artifact: r.rows for r in refresh.catalog_refresh(spark, small).collect()}
    con = oracle.connect(small)
    for name, sql in [("dim_tag", star.DIM_TAG_SQL), ("wide_fact", star.WIDE_FACT_SQL),
                      ("category_rank_gaps", marts.CATEGORY_RANK_GAPS_SQL), ("tag_row_gaps", marts.TAG_ROW_GAPS_SQL),
                      ("export_total_score_csv", exports.EXPORT_TOTAL_SCORE_CSV_SQL)]:
        assert got[name] == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0], name
    assert got["category_by_era"] == marts.category_by_era(spark, small).count()
