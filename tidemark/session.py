"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on (Spark's defaults, checked rather than assumed):
# adaptive execution re-plans joins from measured sizes, coalesces small
# shuffle partitions, splits skewed join partitions (one symbol can hold a
# large share of all rows) and balances files of partitioned writes.
REQUIRED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Turn the settings above on where a session has turned them off."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, value).lower() != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables, change logs and stream checkpoints live below it so that every
    executor, and a restarted driver, sees them. It is read from the session
    and never invented: on a cluster it must be a shared file system.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if context is not None:
        if not root:
            root = context.getCheckpointDir()
        elif not context.getCheckpointDir():
            # Reliable DataFrame checkpoints go to the same shared folder.
            context.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running jobs"
        )
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None under Spark Connect."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
