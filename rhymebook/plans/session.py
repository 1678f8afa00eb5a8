"""Session settings the jobs are designed for.

Adaptive execution re-plans joins from measured sizes (broadcasting only a
side that turned out small, splitting skewed partitions such as the one
holding the busiest small rhyme) and coalesces small shuffle partitions.
Shuffle partitions should be sized so that one partition of the largest
shuffle fits comfortably in an executor task's memory, about 128-256 MB.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int, max_partition_bytes: str = "128m") -> dict[str, str]:
    """Settings for a cluster session; ``shuffle_partitions`` ~ largest shuffle size / 200 MB."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def configure(builder: SparkSession.Builder, shuffle_partitions: int, checkpoint_dir: str | None = None):
    """Apply :func:`recommended_conf` (and a shared checkpoint folder, if given) to a session builder."""
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
