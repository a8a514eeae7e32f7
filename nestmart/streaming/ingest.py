"""Continuous staging of landing files as they arrive.

The file source of Structured Streaming keeps, in its checkpoint, the list of files it has
already handed over, so a restart reads only new files.  Each micro-batch goes through the
same staging step as the batch job, which also skips any file name that is already staged:
a batch replayed after a failure, or a file landed twice under the same name, is not
loaded again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nestmart.plans.fetches import stage_files

# One landed line: the fetch record of one URL.
LANDED_LINE_SCHEMA = "line_no int, url string, fetched_at timestamp, status int, body string"
LANDED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The landing-relative name of a file: landing/<resource>/dt=<date>/<file>.
_LANDING_NAME = r"(landing/[^/]+/dt=[^/]+/[^/]+)$"


def landing_stream(spark: SparkSession, base: str, resource: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the JSON Lines files below ``<base>/landing/<resource>/``.

    Only ``*.jsonl`` files are read, so partial ``.tmp`` copies never enter.  ``file_name``
    is the path relative to ``base``.
    """
    reader = (
        spark.readStream.schema(LANDED_LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.jsonl")
        .option("timestampFormat", LANDED_TIMESTAMP_FORMAT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.json(posixpath.join(base, "landing", resource))
    file_name = F.regexp_extract(F.col("_metadata.file_path"), _LANDING_NAME, 1)
    return lines.select(
        file_name.alias("file_name"), "line_no", "url", "fetched_at", "status", "body"
    )


def auto_ingest(spark: SparkSession, base: str, resource: str, staging_root: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage every landing file of ``resource`` that has arrived, then stop.

    Runs with ``availableNow``: all files present at start are staged in one or more
    micro-batches and the query ends; the next run continues from the checkpoint.
    """
    stream = landing_stream(spark, base, resource, max_files_per_trigger)

    def stage(batch: DataFrame, batch_id: int) -> None:
        stage_files(batch.sparkSession, batch, staging_root)

    return (
        stream.writeStream.foreachBatch(stage)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
