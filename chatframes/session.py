"""Session settings the jobs rely on, and where durable scratch output goes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# JSON bodies may repeat an object key; the last value wins, as in most
# JSON readers, instead of the whole body failing to parse.  All times in a
# landing are UTC, so timestamps are shown and collected in UTC.
_REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job assumes and return the session."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, or else from the Spark context. Where
    neither is set, a folder in the session's warehouse is used and set, since
    the warehouse is the other place that all executors share.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Settings suggested for large clusters.  They are not applied by the jobs;
# pass them to the session builder or the cluster configuration.
RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones in joins, and switch to a broadcast join only when the measured
    # side is under the broadcast threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # History bodies are large strings; keep input splits moderate so a task
    # parses a bounded number of pages.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Enough shuffle partitions for the message-level aggregations; AQE
    # coalesces them when the data is smaller.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}
