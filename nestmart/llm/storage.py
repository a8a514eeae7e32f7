"""Intermediate results as tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestmart.workspace import Workspace


def stored(df: DataFrame) -> DataFrame:
    """The rows written as Parquet below the session's workspace and read again.

    Cuts the lineage: a lost executor costs its own tasks, not the work before the write.
    """
    path = Workspace.of(df.sparkSession).fresh("llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
