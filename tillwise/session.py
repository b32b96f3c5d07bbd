"""Session-level helpers: where a job may write, and shared settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes and for lineage cuts.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or the one set on the SparkContext), so every executor can reach it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def kept(frame: DataFrame, name: str) -> DataFrame:
    """Writes a frame as Parquet in the shared work folder and reads it back, so that later
    passes neither repeat its work nor depend on the executors that did it. For large tables this takes
    far less room than a checkpoint, which stores rows uncompressed."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
