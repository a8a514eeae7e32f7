"""Streaming the crawler's log files into the parsed run-log table.

A batch has whole files, so a traceback line is always in the same one as the record it
continues, but a large file is read by many tasks, split by split.  Lines are numbered by
counting those of the splits before.  The file source's checkpoint keeps the files already
handed over; a file name already in the record table is skipped as well, and only new lines go
to quarantine, so a replayed batch does not append twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nestmart.plans.runlog import parse_lines
from nestmart.sources.tables import append_new, read_table_or_empty
from nestmart.workspace import checkpoint_dir

RECORD_SCHEMA = "file_name string, line_no int, ts timestamp, level string, message string"

_LOG_NAME = r"(logs/[^/]+)$"


def log_file_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the log files below ``<base>/logs/``: ``file_name``, ``split_start``, ``line``.

    ``split_start`` is the byte at which the split of the file begins that holds the line.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", "*.log")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(posixpath.join(base, "logs"))
    name = F.regexp_extract(F.col("_metadata.file_path"), _LOG_NAME, 1)
    return lines.select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` from the lines of files as they were read, split by split.

    ``lines`` must come straight from a scan: a task reads a split from its first line to its
    last, so row ids count up within it.  Line numbers start at 1.
    """
    checkpoint_dir(lines.sparkSession)
    read = lines.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    # One row per split; those of a file are few, whatever its number of lines.
    splits = read.groupBy("file_name", "split_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return read.join(splits, ["file_name", "split_start"]).select("file_name", line_no.cast("int").alias("line_no"), "line")


def stream_run_log(spark: SparkSession, base: str, records_root: str, quarantine_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse every log file that has arrived into records; stops when caught up."""
    stream = log_file_stream(spark, base, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        done = read_table_or_empty(session, records_root, RECORD_SCHEMA).select("file_name").distinct()
        # Numbered before any filter, which would leave gaps.
        fresh = number_lines(batch).join(done, "file_name", "left_anti")
        records, malformed = parse_lines(fresh)
        append_new(malformed, quarantine_root)
        records.write.mode("append").parquet(records_root)

    return (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
