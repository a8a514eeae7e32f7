"""Single-file CSV exports.

The lines of an export are rendered on the executors (see ``functions.csvtext``), sorted and
numbered across the cluster, and then written into one file by one task, which sorts them by
their number: the order in which it reads partitions depends on where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmart.workspace import replace_mode


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as one text file, in the order of ``line_no``.

    A path inside the session's workspace is replaced on rerun; a path elsewhere must not
    exist yet.
    """
    out = lines.coalesce(1).sortWithinPartitions("line_no").select(F.col("line").alias("value"))
    out.write.mode(replace_mode(lines.sparkSession, path)).option("lineSep", "\n").text(path)
