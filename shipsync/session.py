"""Where jobs keep their working state.

Checkpoints that only cut lineage go to Spark's own checkpoint folder, which is
new for every application. What a later call or application must find again (job
outputs without an explicit target, stream checkpoints, mirrors) lives under a
stable root: the setting ``spark.shipsync.workDir``, else a folder ``shipsync``
inside the shared folder named by ``spark.checkpoint.dir``. Only a local session
with neither setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORK_DIR = "spark.shipsync.workDir"


def _setting(spark: SparkSession, key: str) -> str | None:
    return spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Spark's checkpoint folder. It is set at most once a session, since Spark makes a new subfolder each time."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = _setting(spark, "spark.checkpoint.dir")
        if not shared:
            if not (context.master or "").startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            shared = tempfile.mkdtemp(prefix="shipsync-")
        context.setCheckpointDir(shared)
    return context.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The folder that keeps state between calls; the same for every application with the same settings."""
    root = _setting(spark, WORK_DIR)
    if root:
        return root.rstrip("/")
    shared = _setting(spark, "spark.checkpoint.dir") or ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return f"{shared.rstrip('/')}/shipsync"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the working root; equal parts always give the same path."""
    return "/".join([work_root(spark), *parts])
