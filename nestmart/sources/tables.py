"""Typed Parquet tables and named views."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestmart.workspace import replace_mode


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return a scan of what was written.

    A table inside the session's workspace is replaced on rerun; a path elsewhere must not
    exist yet.  Returning the scan cuts the lineage: later steps read the stored rows instead
    of recomputing them, and a lost executor only costs the re-read of its files.
    """
    writer = df.write.mode(replace_mode(df.sparkSession, path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, creating it on first write."""
    df.write.mode("append").parquet(path)


def append_new(df: DataFrame, path: str) -> None:
    """Append the rows that the table at ``path`` doesn't hold yet, creating it on first write.

    Running a job twice thereby leaves the table as after one run.
    """
    held = read_table_or_empty(df.sparkSession, path, df.schema).select(*[F.col(c).alias(f"_{c}") for c in df.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in df.columns]
    append_table(df.join(held, same, "left_anti"), path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: str | StructType, schema_on_read: bool = False) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet.

    With ``schema_on_read`` the table is read with ``schema`` (partition columns included),
    so partition values keep the declared types.
    """
    try:
        reader = spark.read.schema(schema) if schema_on_read else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err).lower():
            raise
        return spark.createDataFrame([], schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` and return the scan of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
