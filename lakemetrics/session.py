"""Session settings and scratch locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Settings the lake relies on: millisecond Parquet timestamps and dynamic
    partition overwrite.  Time-zone independent code is used everywhere else, so
    the session time zone is left as it is."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MILLIS")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shuffle_tasks(spark: SparkSession) -> int:
    """Number of tasks that the session sets for a shuffle, to be given to ``repartition``.

    Spark merges the partitions of other shuffles by their compressed size.  Label lists
    compress to a small part of what they take in memory, so merged partitions of samples
    would fill the memory of a task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  Only a local-mode session without
    the setting gets a fresh folder of its own, which is then recorded in the
    session so later calls agree."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="lakemetrics-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
