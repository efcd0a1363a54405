"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC wall clock, adaptive execution (runtime broadcast of
# small join sides, skew-join splitting, partition coalescing) and ANSI casts that fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key also where an aggregate after the join then needs a shuffle of its own.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Partitioned writes are REBALANCE-hinted; without a small floor, adaptive coalescing packs a
    # small batch touching many partitions into one task that writes every file serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    # Spark lists a table of many folders with a task for each, up to this many; listing a folder takes far less than a task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


# Of these, what tables of many small folders need, for sessions that were not configured.
MANY_FOLDERS = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "spark.sql.sources.parallelPartitionDiscovery.parallelism")


@contextmanager
def many_folders(spark: SparkSession) -> Iterator[None]:
    """Writes started inside spread small folders over all cores; reads list them in few tasks."""
    before = {key: spark.conf.get(key) for key in MANY_FOLDERS}
    for key in MANY_FOLDERS:
        spark.conf.set(key, RECOMMENDED_CONF[key])
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write their stage tables, sinks and stream checkpoints below it, so that they
    survive the loss of an executor. Only a ``local[...]`` session without that setting gets a
    fresh local folder; a cluster session without it fails.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A single-machine session has no cluster: its own disk is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for stage tables and checkpoints"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/tallyframe/{name}-{uuid.uuid4().hex[:12]}"
