"""Shared storage locations taken from the running Spark session.

Jobs that keep state between runs (streaming checkpoints, staged table
versions, side outputs) place it under the cluster's shared checkpoint folder,
read from ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory.
When neither is set, a local session gets a temporary folder and a cluster
session an error, since its executors can't reach the driver's folders.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session, ready for ``checkpoint()``."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and context.master.split("[")[0] == "local":
            found = tempfile.mkdtemp(prefix="scrapewatch-")
        if not found:
            raise RuntimeError("no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
        context.setCheckpointDir(found)
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/scrapewatch/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Point ``checkpoint()`` at ``fallback`` only when the session has no folder yet."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or fallback)
