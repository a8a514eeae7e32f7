"""The catalogue-wide refresh: every load, mart and export in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.plans import exports, fetches, listings, marts, runlog, star
from nestmart.plans.session import catalogue
from nestmart.sources.tables import publish_view, write_table

def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    """From raw fetches to every mart and export in one run.

    Steps: quarantine failing fetches; stage the landed files; land the upserted current
    documents and the name lists; write the six dimensions, the fact and the key report;
    publish the marts as views; write the four CSV exports; parse the crawler logs and the
    listing checks into the run log.  Returns one row per written artifact with its rows.
    """
    c = catalogue(spark, root, materialize=True)
    ws = c.workspace
    artifacts: dict[str, DataFrame] = {}
    artifacts["staging"] = fetches.stage_documents(spark, root)
    artifacts.update(star.load_catalogue(c))
    views = {
        "category_rank_gaps": marts.category_rank_gaps_of(c),
        "tag_row_gaps": marts.tag_row_gaps_of(c),
        "entity_total_score": marts.total_scores(c).select("entity_name", "rating"),
        "effective_assignments": marts.effective_assignments_of(c),
        "category_by_era": marts.category_by_era_of(c),
    }
    # Each mart is stored once; its view and its export read the stored rows.
    for name, df in views.items():
        views[name] = publish_view(write_table(df, ws.table(f"mart_{name}")), name)
        artifacts[name] = views[name]
    artifacts["export_category_gaps_csv"] = exports.category_gaps_csv(
        views["category_rank_gaps"], ws.export("category_rank_gaps")
    )
    artifacts["export_tag_gaps_csv"] = exports.tag_gaps_csv(views["tag_row_gaps"], ws.export("tag_row_gaps"))
    artifacts["export_total_score_csv"] = exports.total_score_csv(
        views["entity_total_score"], ws.export("entity_total_score")
    )
    artifacts["export_category_by_era_csv"] = exports.category_by_era_csv(
        views["category_by_era"], ws.export("category_by_era")
    )
    artifacts["run_log_records"] = runlog.parse_run_log(spark, root)
    artifacts["daily_resource_count"] = listings.daily_resource_count(spark, root)
    artifacts["listing_log_lines"] = listings.format_run_log(spark, root)
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("artifact"), "rows")
        for name, df in artifacts.items()
    ]
    return reduce(DataFrame.unionByName, counts)
