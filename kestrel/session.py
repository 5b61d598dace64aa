"""Session helpers: shared folders for scratch output and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Scratch output and lineage cuts must live where every executor can read
    them, so a missing setting is an error rather than a silent local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared root for one job run."""
    return f"{shared_root(spark)}/kestrel/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by resolving the shared folder."""
    shared_root(spark)


def stable_path(spark: SparkSession, name: str) -> str:
    """A folder under ``spark.checkpoint.dir`` that keeps its name across restarts.

    Used for tables and stream checkpoints that a rerun must find again.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{base.rstrip('/')}/kestrel-state/{name}"
