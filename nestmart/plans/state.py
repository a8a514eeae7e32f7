"""Current documents and entity bridges as tables that only grow.

A refresh compares a batch of fetches with the documents held for the same creatures and
appends what is newer.  Only a creature whose content changed gets new bridge rows, marked
with the refresh that wrote them; its document names that mark, so readers find the bridge
rows that belong to the newest document and no others.  Documents are appended last: the rows
of a refresh that broke off belong to no document, and applying a batch twice adds nothing.
``compacted`` writes the current rows alone to a new folder, for a batch job at a quiet hour.

Documents lie in parts by a hash of the creature's id, sorted by id within each.  A refresh opens
only the parts of its own creatures, and in their files only the row groups that can hold them.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.operators.latest import latest_by_key
from nestmart.plans.catalogue import (
    CONTENT_COLUMNS,
    CREATURE_DOC_SCHEMA,
    CURRENT_CREATURE_COLUMNS,
    DOC_ORDER,
    entity_categories,
    entity_history,
    entity_metrics,
    entity_tags,
)
from nestmart.sources.tables import append_table, read_table_or_empty
from nestmart.workspace import checkpoint_dir

BRIDGES = {
    "bridge_entity_tag": (entity_tags, "entity_id bigint, tag_id bigint"),
    "bridge_entity_category": (entity_categories, "entity_id bigint, category_id bigint"),
    "bridge_entity_history": (entity_history, "entity_id bigint, past_era_id bigint, past_category_id bigint"),
    "bridge_entity_metric": (entity_metrics, "entity_id bigint, metric_id bigint, value bigint"),
}
DOCS = "current_creatures"
# Parts of the documents; fixed, as it decides where a creature's documents are looked for.
PARTS = 64
DOC_COLUMNS = [*CURRENT_CREATURE_COLUMNS, "file_name", "line_no"]


def _part(entity_id: str) -> Column:
    return F.pmod(F.xxhash64(entity_id), F.lit(PARTS)).cast("int")


class CurrentState:
    """The current documents and bridges below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        checkpoint_dir(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def rows(self, table: str) -> DataFrame:
        """Every row of a table, also of replaced documents, with ``written_by``."""
        schema = f"{CREATURE_DOC_SCHEMA}, part int" if table == DOCS else BRIDGES[table][1]
        path = posixpath.join(self.root, table)
        return read_table_or_empty(self.spark, path, f"{schema}, written_by string", schema_on_read=True)

    def rows_of(self, creatures: DataFrame) -> DataFrame:
        """Every held document of the creatures in ``entity_id``, replaced ones too."""
        parts = creatures.select(_part("entity_id").alias("part")).distinct().collect()  # PARTS rows at most
        span = creatures.agg(F.min("entity_id").alias("least"), F.max("entity_id").alias("most")).first()
        near = self.rows(DOCS).where(F.col("part").isin([p.part for p in parts]) & F.col("entity_id").between(span.least, span.most))
        return near.join(creatures.select("entity_id"), "entity_id", "left_semi")

    def _append_docs(self, documents: DataFrame) -> None:
        dealt = documents.withColumn("part", _part("entity_id")).repartitionByRange("part", "entity_id")
        dealt.sortWithinPartitions("part", "entity_id").write.mode("append").partitionBy("part").parquet(
            posixpath.join(self.root, DOCS)
        )

    def _newest(self, documents: DataFrame) -> DataFrame:
        return latest_by_key(documents.select(*DOC_COLUMNS, "written_by"), "entity_id", DOC_ORDER)

    def docs(self) -> DataFrame:
        return self._newest(self.rows(DOCS)).select(*DOC_COLUMNS)

    def _bridge_rows(self, name: str) -> DataFrame:
        owners = self._newest(self.rows(DOCS)).select("entity_id", "written_by")
        return self.rows(name).join(owners, ["entity_id", "written_by"], "left_semi")

    def bridge(self, name: str) -> DataFrame:
        return self._bridge_rows(name).drop("written_by")

    def refresh(self, trimmed: DataFrame) -> DataFrame:
        """Upsert trimmed fetch rows; returns the ids of creatures whose content changed."""
        incoming = latest_by_key(trimmed.select(*DOC_COLUMNS), "entity_id", DOC_ORDER).checkpoint()
        held = self._newest(self.rows_of(incoming)).select(
            "entity_id",
            F.struct(*DOC_ORDER).alias("_held_order"),
            F.struct(*CONTENT_COLUMNS).alias("_held_content"),
            F.col("written_by").alias("_held_by"),
        )
        same = F.coalesce(F.col("_held_content") == F.struct(*CONTENT_COLUMNS), F.lit(False))
        newer = (
            incoming.join(held, "entity_id", "left")
            .filter(F.col("_held_order").isNull() | (F.struct(*DOC_ORDER) > F.col("_held_order")))
            .withColumn("_changed", ~same)
            .withColumn("written_by", F.when(same, F.col("_held_by")).otherwise(F.lit(uuid.uuid4().hex)))
            .select(*DOC_COLUMNS, "written_by", "_changed")
            .checkpoint()
        )
        changed = newer.filter("_changed")
        if not changed.isEmpty():
            marks = changed.select("entity_id", "written_by")
            for name, (flatten, _) in BRIDGES.items():
                append_table(flatten(changed).join(marks, "entity_id"), posixpath.join(self.root, name))
        if not newer.isEmpty():
            self._append_docs(newer.drop("_changed"))
        return changed.select("entity_id")

    def compacted(self, root: str) -> CurrentState:
        """The same state below another, empty folder, without replaced rows."""
        smaller = CurrentState(self.spark, root)
        for name in BRIDGES:
            append_table(self._bridge_rows(name), posixpath.join(smaller.root, name))
        smaller._append_docs(self._newest(self.rows(DOCS)))
        return smaller


def refresh_bridges(spark: SparkSession, root: str, batches: Iterable[DataFrame]) -> CurrentState:
    """Apply batches of trimmed creature documents, one after another, to the state below ``root``."""
    state = CurrentState(spark, root)
    for batch in batches:
        state.refresh(batch)
    return state
