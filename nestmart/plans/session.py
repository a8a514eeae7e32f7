"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nestmart.plans.catalogue import Catalogue


def use_utc(spark: SparkSession) -> None:
    """Days and log times are UTC; the raw timestamps are stored as UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def catalogue(spark: SparkSession, root: str, materialize: bool = False) -> Catalogue:
    use_utc(spark)
    return Catalogue(spark, root, materialize=materialize)
