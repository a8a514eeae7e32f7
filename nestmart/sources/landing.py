"""Landing documents as JSON Lines and reading them back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmart.workspace import replace_mode

# Microseconds survive the round trip only with an explicit pattern.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_documents(df: DataFrame, path: str) -> str:
    """Write one JSON object per line below ``path``.

    A path inside the session's workspace is replaced on rerun; a path elsewhere must not
    exist yet.
    """
    (
        df.write.mode(replace_mode(df.sparkSession, path))
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return path


def read_documents(spark: SparkSession, path: str, schema, whole_file: bool = False) -> DataFrame:
    """Read landed JSON with the given schema.

    ``whole_file`` reads files holding one object or one top-level array each (one row per
    array element); leave it off for JSON Lines such as the output of :func:`write_documents`.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", "true" if whole_file else "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("allowSingleQuotes", "true")
        .json(path)
    )
