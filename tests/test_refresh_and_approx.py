"""Incremental bridge refresh equals a full build; approximate queries stay within bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from nestmart.plans import marts
from nestmart.plans.catalogue import Catalogue, trim_creatures, validate_creature_rows
from nestmart.plans.state import BRIDGES, DOCS, CurrentState, refresh_bridges
from nestmart.sources.raw import read_raw


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_refresh_in_batches_equals_full_build(spark, sf001, tmp_path):
    trimmed = trim_creatures(validate_creature_rows(read_raw(spark, sf001, "creature_fetches")))
    t = F.unix_micros("fetched_at")
    cut1, cut2 = trimmed.agg(F.percentile_approx(t, [0.4, 0.8], 1000)).first()[0]
    batches = [trimmed.filter(t <= cut1), trimmed.filter((t > cut1) & (t <= cut2)), trimmed.filter(t > cut2)]
    state = refresh_bridges(spark, str(tmp_path / "state"), batches)
    full = Catalogue(spark, sf001)
    smaller = state.compacted(str(tmp_path / "compacted"))
    for name in BRIDGES:
        expected = oracle.rows_of_df(getattr(full, name))
        assert oracle.rows_of_df(state.bridge(name)) == expected, name
        assert oracle.rows_of_df(smaller.bridge(name)) == expected, name

    # A rerun of the last batch adds nothing.
    before = _sizes(state)
    assert state.refresh(batches[-1]).count() == 0
    assert _sizes(state) == before


def _sizes(state):
    return {name: state.rows(name).count() for name in [*BRIDGES, DOCS]}


def test_a_changed_creature_adds_only_its_own_rows(spark, tmp_path):
    # Made-up documents: three creatures, of which one changes twice.
    ids = "array<bigint>"
    docs = spark.range(1, 4).select(
        F.col("id").alias("entity_id"), F.timestamp_seconds("id").alias("fetched_at"), F.lit("a").alias("entity_name"),
        F.lit(7).cast("bigint").alias("family_id"), F.array(F.lit(1), F.lit(1), F.lit(2)).cast(ids).alias("tag_ids"),
        F.array(F.lit(5)).cast(ids).alias("category_ids"),
        F.array().cast("array<struct<metric_id:bigint,metric_name:string,value:bigint>>").alias("metrics"),
        F.array().cast("array<struct<era_id:bigint,category_ids:array<bigint>>>").alias("history"),
        F.lit("f").alias("file_name"), F.lit(1).alias("line_no"),
    )
    state = refresh_bridges(spark, str(tmp_path / "state"), [docs])
    before = _sizes(state)
    later = docs.filter("entity_id = 2").withColumn("fetched_at", F.timestamp_seconds(F.lit(100)))
    state.refresh(later)  # fetched anew, same content
    assert _sizes(state) == {**before, DOCS: 4}
    state.refresh(later.withColumn("line_no", F.lit(2)).withColumn("tag_ids", F.array(F.lit(9)).cast(ids)))
    assert _sizes(state) == {**before, DOCS: 5, "bridge_entity_tag": 10, "bridge_entity_category": 4}
    state.refresh(later.withColumn("line_no", F.lit(3)).withColumn("tag_ids", F.array().cast(ids)))
    assert _sizes(state)["bridge_entity_tag"] == 10
    tags = sorted(tuple(r) for r in state.bridge("bridge_entity_tag").collect())
    assert tags == [(1, 1), (1, 1), (1, 2), (3, 1), (3, 1), (3, 2)]
    state.refresh(docs)  # older fetches
    assert state.docs().filter("entity_id = 2").first().line_no == 3


def test_a_refresh_opens_only_the_parts_of_its_creatures(spark, sf001, tmp_path):
    trimmed = trim_creatures(validate_creature_rows(read_raw(spark, sf001, "creature_fetches")))
    state = refresh_bridges(spark, str(tmp_path / "state"), [trimmed])
    one = trimmed.select("entity_id").where("entity_id = 133").distinct()
    assert oracle.rows_of_df(state.rows_of(one)) == oracle.rows_of_df(state.rows(DOCS).where("entity_id = 133"))
    plan = state.rows_of(one)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "GreaterThanOrEqual(entity_id,133)" in plan
    assert state.rows_of(one.limit(0)).count() == 0


def test_approx_creatures_per_tag_within_bounds(spark, sf001):
    est = {r.tag_id: r.estimate for r in marts.approx_creatures_per_tag(spark, sf001).collect()}
    tags = Catalogue(spark, sf001).bridge_entity_tag
    exact = {r.tag_id: r.n for r in tags.groupBy("tag_id").agg(F.countDistinct("entity_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n
        if n < 100:
            assert est[k] == n


def test_approx_distinct_creatures_per_day_within_bounds(spark, sf001):
    got = {r.day: (r.estimate, r.fetches) for r in marts.approx_distinct_creatures_per_day(spark, sf001).collect()}
    docs = Catalogue(spark, sf001).trimmed_creatures.withColumn("day", F.to_date("fetched_at"))
    exact = docs.groupBy("day").agg(F.countDistinct("entity_id").alias("n"), F.count(F.lit(1)).alias("f")).collect()
    assert set(got) == {r.day for r in exact}
    for r in exact:
        est, fetches = got[r.day]
        assert abs(est - r.n) <= 0.05 * r.n and fetches == r.f


def test_approx_rating_quantiles_rank_error(spark, sf001):
    ratings = [r.rating for r in marts.total_scores(Catalogue(spark, sf001)).collect() if r.rating is not None]
    n = len(ratings)
    got = {r.quantile: r.rating for r in marts.approx_rating_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        assert v in ratings
        below = sum(1 for x in ratings if x < v)
        at_or_below = sum(1 for x in ratings if x <= v)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
