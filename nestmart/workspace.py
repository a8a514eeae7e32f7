"""Where jobs write their tables, landing files and checkpoints.

Every job that writes does so below one workspace folder.  The folder lives in the shared
checkpoint directory the cluster names in ``spark.checkpoint.dir`` so that every executor
sees it and lost executors can be replaced without losing written tables.  A workspace is
made once per session: all jobs of one session share it, and a later session starts a new
one, so a job only ever replaces files that the same session wrote.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "nestmart.workspace.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a private one only for a local session."""
    found = _conf(spark, CHECKPOINT_CONF)
    if found is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor shares"
            )
        found = tempfile.mkdtemp(prefix="nestmart-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, found)
    spark.sparkContext.setCheckpointDir(found)
    return found


class Workspace:
    """Paths of one session's tables, landing areas and logs."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession) -> "Workspace":
        root = _conf(spark, WORKSPACE_CONF)
        if root is None:
            base = checkpoint_dir(spark)
            root = posixpath.join(base, f"nestmart-{uuid.uuid4().hex[:12]}")
            spark.conf.set(WORKSPACE_CONF, root)
        return cls(root)

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def table(self, name: str) -> str:
        return self.path("tables", name)

    def landing(self, name: str) -> str:
        return self.path("landing", name)

    def quarantine(self, name: str) -> str:
        return self.path("quarantine", name)

    def export(self, name: str) -> str:
        return self.path("exports", name)

    def fresh(self, *parts: str) -> str:
        """A path no earlier write of this session used."""
        return self.path(*parts, uuid.uuid4().hex[:12])


def replace_mode(spark: SparkSession, path: str) -> str:
    """Save mode for writing a table that replaces itself on rerun.

    Only paths inside this session's workspace, which this session made, may be replaced;
    any other existing path is left alone and the write fails instead.
    """
    root = _conf(spark, WORKSPACE_CONF)
    inside = root is not None and path.rstrip("/").startswith(root.rstrip("/") + "/")
    return "overwrite" if inside else "errorifexists"
