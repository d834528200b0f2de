"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (loads, merges, streams) write to a
folder under the cluster's shared ``spark.checkpoint.dir``. The setting is read
from the session and never invented here, so on a cluster every executor sees
the same durable location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job over the star schema relies on: adaptive execution re-plans
# joins from runtime sizes, merges small shuffle partitions and splits skewed
# ones (a hot product or a block of orphan keys).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings for a large cluster reading the full fact table (tens of TB of
# Parquet). Scan tasks of 512 MB keep the task count in the low hundreds of
# thousands; the biggest shuffles (per-key pre-aggregated lines) are sized by
# ``suggested_shuffle_partitions`` and adaptive execution coalesces the small
# ones. Dimensions are broadcast only under the runtime-measured threshold,
# skewed shuffle partitions are split, and shuffle files outlive a lost
# executor through the external shuffle service and decommissioning.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.shuffle.service.enabled": "true",
    "spark.decommission.enabled": "true",
    "spark.storage.decommission.enabled": "true",
    "spark.storage.decommission.shuffleBlocks.enabled": "true",
    "spark.task.maxFailures": "8",
    "spark.stage.maxConsecutiveAttempts": "8",
}


def suggested_shuffle_partitions(input_bytes: int, target_bytes: int = 256 * 1024**2, minimum: int = 200) -> int:
    """Shuffle partitions so that a shuffle about as large as ``input_bytes`` lands near ``target_bytes`` each.

    Use the size of the largest shuffle (for the reports, the per-key
    pre-aggregated lines, roughly a third to a half of the projected fact
    columns); adaptive execution merges partitions of smaller shuffles.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "starmetrics", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises if the setting is absent: a job that keeps state must not fall back
    to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder before running this job")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/starmetrics/{purpose}-{uuid.uuid4().hex}"
