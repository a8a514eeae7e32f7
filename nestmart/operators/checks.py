"""Primary-key checks for tables whose keys are declared but not enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(dim: DataFrame, key: str, name: str, label: str) -> DataFrame:
    """Keys that are NULL or occur in more than one row; all NULL keys form one row.

    Output: ``dimension``, ``key_value``, ``occurrences``, ``distinct_names``.
    """
    grouped = dim.groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct(F.col(name)).alias("distinct_names"),
    )
    bad = grouped.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    return bad.select(
        F.lit(label).alias("dimension"),
        F.col("key_value").cast("bigint").alias("key_value"),
        "occurrences",
        "distinct_names",
    )
