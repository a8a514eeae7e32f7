"""Every query with reference SQL returns exactly the SQL's rows on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

import oracle
from nestmart.plans import crawls, exports, fetches, listings, marts, profiles, runlog, star, trends

CASES = {
    "category_trend": (trends.category_trend, trends.CATEGORY_TREND_SQL),
    "document_field_profile": (profiles.document_field_profile, profiles.DOCUMENT_FIELD_PROFILE_SQL),
    "list_urls": (crawls.list_urls, crawls.LIST_URLS_SQL),
    "listing_changes": (crawls.listing_changes, crawls.LISTING_CHANGES_SQL),
    "crawl_gap_days": (crawls.crawl_gap_days, crawls.CRAWL_GAP_DAYS_SQL),
    "stale_creatures": (crawls.stale_creatures, crawls.STALE_CREATURES_SQL),
    "score_by_category_and_era": (marts.score_by_category_and_era, marts.SCORE_BY_CATEGORY_AND_ERA_SQL),
    "category_history_by_era": (marts.category_history_by_era, marts.CATEGORY_HISTORY_BY_ERA_SQL),
    "listing_page_chain": (listings.listing_page_chain, listings.LISTING_PAGE_CHAIN_SQL),
    "category_history_changes": (marts.category_history_changes, marts.CATEGORY_HISTORY_CHANGES_SQL),
    "dedupe_repeated_loads": (fetches.dedupe_repeated_loads, fetches.DEDUPE_REPEATED_LOADS_SQL),
    "most_refetched_creatures": (fetches.most_refetched_creatures, fetches.MOST_REFETCHED_CREATURES_SQL),
    "tag_counts_by_debut_era": (marts.tag_counts_by_debut_era, marts.TAG_COUNTS_BY_DEBUT_ERA_SQL),
    "export_tag_gaps_csv": (exports.export_tag_gaps_csv, exports.EXPORT_TAG_GAPS_CSV_SQL),
    "export_total_score_csv": (exports.export_total_score_csv, exports.EXPORT_TOTAL_SCORE_CSV_SQL),
    "export_category_by_era_csv": (exports.export_category_by_era_csv, exports.EXPORT_CATEGORY_BY_ERA_CSV_SQL),
    "export_category_gaps_csv": (exports.export_category_gaps_csv, exports.EXPORT_CATEGORY_GAPS_CSV_SQL),
    "bridge_entity_category": (star.bridge_entity_category, star.BRIDGE_ENTITY_CATEGORY_SQL),
    "bridge_entity_history": (star.bridge_entity_history, star.BRIDGE_ENTITY_HISTORY_SQL),
    "bridge_entity_metric": (star.bridge_entity_metric, star.BRIDGE_ENTITY_METRIC_SQL),
    "bridge_era_family": (star.bridge_era_family, star.BRIDGE_ERA_FAMILY_SQL),
    "bridge_entity_family": (star.bridge_entity_family, star.BRIDGE_ENTITY_FAMILY_SQL),
    "bridge_entity_tag": (star.bridge_entity_tag, star.BRIDGE_ENTITY_TAG_SQL),
    "wide_fact": (star.wide_fact, star.WIDE_FACT_SQL),
    "load_star_schema": (star.load_star_schema, star.LOAD_STAR_SCHEMA_SQL),
    "orphan_references": (star.orphan_references, star.ORPHAN_REFERENCES_SQL),
    "family_era_conflicts": (star.family_era_conflicts, star.FAMILY_ERA_CONFLICTS_SQL),
    "families_without_creatures": (star.families_without_creatures, star.FAMILIES_WITHOUT_CREATURES_SQL),
    "listing_coverage": (listings.listing_coverage, listings.LISTING_COVERAGE_SQL),
    "document_changes": (fetches.document_changes, fetches.DOCUMENT_CHANGES_SQL),
    "listing_work_list": (listings.listing_work_list, listings.LISTING_WORK_LIST_SQL),
    "listing_name_lists": (listings.listing_name_lists, listings.LISTING_NAME_LISTS_SQL),
    "route_by_url": (fetches.route_by_url, fetches.ROUTE_BY_URL_SQL),
    "quarantine_bad_fetches": (fetches.quarantine_bad_fetches, fetches.QUARANTINE_BAD_FETCHES_SQL),
    "trim_creature_documents": (fetches.trim_creature_documents, fetches.TRIM_CREATURE_DOCUMENTS_SQL),
    "trim_generation_documents": (fetches.trim_generation_documents, fetches.TRIM_GENERATION_DOCUMENTS_SQL),
    "current_creatures": (fetches.current_creatures, fetches.CURRENT_CREATURES_SQL),
    "current_generations": (fetches.current_generations, fetches.CURRENT_GENERATIONS_SQL),
    "category_rank_gaps": (marts.category_rank_gaps, marts.CATEGORY_RANK_GAPS_SQL),
    "tag_row_gaps": (marts.tag_row_gaps, marts.TAG_ROW_GAPS_SQL),
    "entity_total_score": (marts.entity_total_score, marts.ENTITY_TOTAL_SCORE_SQL),
    "effective_assignments": (marts.effective_assignments, marts.EFFECTIVE_ASSIGNMENTS_SQL),
    "top_tags": (marts.top_tags, marts.TOP_TAGS_SQL),
    "top_rated_creatures": (marts.top_rated_creatures, marts.TOP_RATED_CREATURES_SQL),
    "entity_profile": (marts.entity_profile, marts.ENTITY_PROFILE_SQL),
    "daily_resource_count": (listings.daily_resource_count, listings.DAILY_RESOURCE_COUNT_SQL),
    "resource_count_changes": (listings.resource_count_changes, listings.RESOURCE_COUNT_CHANGES_SQL),
    "parse_run_log": (runlog.parse_run_log, runlog.PARSE_RUN_LOG_SQL),
    "format_run_log": (listings.format_run_log, listings.FORMAT_RUN_LOG_SQL),
    "fetch_error_summary": (fetches.fetch_error_summary, fetches.FETCH_ERROR_SUMMARY_SQL),
    "crawl_batch_stats": (fetches.crawl_batch_stats, fetches.CRAWL_BATCH_STATS_SQL),
    "crawl_run_durations": (runlog.crawl_run_durations, runlog.CRAWL_RUN_DURATIONS_SQL),
    "dim_era": (star.dim_era, star.DIM_ERA_SQL),
    "dim_family": (star.dim_family, star.DIM_FAMILY_SQL),
    "dim_tag": (star.dim_tag, star.DIM_TAG_SQL),
    "dim_category": (star.dim_category, star.DIM_CATEGORY_SQL),
    "dim_entity": (star.dim_entity, star.DIM_ENTITY_SQL),
    "dim_metric": (star.dim_metric, star.DIM_METRIC_SQL),
    "dimension_key_violations": (star.dimension_key_violations, star.DIMENSION_KEY_VIOLATIONS_SQL),
}


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf001):
    return oracle.connect(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    columns = [d[0] for d in duck.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == columns
    extra, missing = oracle.diff(df, duck, sql)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
