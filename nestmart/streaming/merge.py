"""Merging staged fetch rows into the current documents as they stream in.

Each micro-batch is validated (failing rows go to quarantine), trimmed and upserted into the
current state of ``plans.state``: the latest fetch wins, so a late older fetch never replaces
a newer one and a replayed batch changes nothing.  The entity bridges follow, and with them
the number of current creatures per category.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nestmart.plans.catalogue import (
    CREATURE_CTES_SQL,
    CURRENT_CREATURE_COLUMNS,
    trim_creatures,
    validate_creature_rows,
)
from nestmart.plans.state import CurrentState
from nestmart.sources.tables import append_new

STAGED_CREATURE_SCHEMA = (
    "file_name string, line_no int, url string, fetched_at timestamp, status int, payload string,"
    " copied_at timestamp, copied_by string, dt string"
)


def staged_stream(spark: SparkSession, staging_root: str, resource: str = "creature",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a resource's staging table, as a stream."""
    reader = spark.readStream.schema(STAGED_CREATURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(posixpath.join(staging_root, f"resource={resource}"))


def merge_batch(batch: DataFrame, state: CurrentState, quarantine_root: str) -> None:
    """Upsert one micro-batch of staged rows into the current state."""
    validated = validate_creature_rows(batch.withColumnRenamed("payload", "body"))
    bad = validated.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "url", "reason", "status", "body"
    ).dropDuplicates(["file_name", "line_no"])
    append_new(bad, quarantine_root)
    state.refresh(trim_creatures(validated))


def merge_staged_changes(spark: SparkSession, staging_root: str, state_root: str, checkpoint: str,
                         quarantine_root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Consume newly staged creature rows and merge them; stops when caught up."""
    stream = staged_stream(spark, staging_root, "creature", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, CurrentState(batch.sparkSession, state_root), quarantine_root)

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_snapshot(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest merged current documents."""
    return CurrentState(spark, state_root).docs().select(*CURRENT_CREATURE_COLUMNS)


def category_counts_snapshot(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest number of current creatures per category."""
    held = CurrentState(spark, state_root).bridge("bridge_entity_category").filter(F.col("category_id").isNotNull())
    return held.distinct().groupBy("category_id").agg(F.count(F.lit(1)).alias("creatures"))


# Reference SQL (DuckDB over the raw tables): the counts the stream converges to.
CURRENT_CATEGORY_COUNTS_SQL = f"""
WITH {CREATURE_CTES_SQL}
SELECT category_id, count(DISTINCT entity_id) AS creatures
FROM (SELECT entity_id, unnest(category_ids) AS category_id FROM cf_current)
WHERE category_id IS NOT NULL
GROUP BY category_id
"""
