"""Session helpers: the shared storage folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs are designed for (AQE, UTC, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).
    Jobs never fall back to a machine-local temporary folder: on a cluster every
    executor must see what another one wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/carestar/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext checkpoint dir at the shared root, for ``df.checkpoint()``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def configure_for_input(
    spark: SparkSession,
    input_bytes: int,
    target_partition_bytes: int = 256 * 1024 * 1024,
    min_partitions: int = 200,
    max_partitions: int = 100_000,
) -> int:
    """Size shuffles and scan splits for an input of ``input_bytes``; returns the partitions.

    Shuffle partitions start at input / target size (bounded), and AQE coalesces them
    toward the same advisory size at run time, so partitions stay near the target
    whether a stage shrinks (aggregates) or grows (many-to-many joins).
    """
    partitions = max(min_partitions, min(max_partitions, -(-input_bytes // target_partition_bytes)))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_partition_bytes))
    return partitions
