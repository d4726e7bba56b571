"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes (broadcasting a side only when it is measured small) and
# splits skewed shuffle partitions; the session time zone keeps wall-clock
# timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpoint files of materialised intermediates are removed once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(master: str | None = None, shuffle_partitions: int | None = None):
    b = SparkSession.builder.appName("starloader")
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The context's checkpoint folder, adopting ``spark.checkpoint.dir`` if only set there."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df):
    """Compute ``df`` once into the cluster's checkpoint folder and read it from there.

    A reliable checkpoint (not a local one): it survives lost executors and
    cuts the lineage, so later reads of a shared intermediate do not recompute
    it.
    """
    if not _context_checkpoint_dir(df.sparkSession):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return df.checkpoint(eager=True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). The
    jobs never fall back to a machine-local folder: on a cluster every
    executor must see the same path.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d


def run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")
