"""The raw crawl tables, one Parquet dataset each below a root folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("creature_fetches", "generation_fetches", "listing_fetches", "crawl_log")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))
