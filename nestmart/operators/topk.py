"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps its best ``k``),
    so only ``k`` rows per partition move; the numbering window then sees ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(position, F.row_number().over(w).cast("int"))
