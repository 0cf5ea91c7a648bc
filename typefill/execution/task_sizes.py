"""Partition sizing that keeps task size fixed and scales the task count with the graph.

Spark sizes tasks by compressed bytes. IRIs compress well, so 1 MB of Parquet expands to about
20 MB in a hash table or sort. With Spark's default sizes, tasks use gigabytes of memory and spill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution import filesystem

# Session config as a (key, default) pair: compressed bytes read per task.
TASK_BYTES = ("spark.typefill.taskBytes", 8 * 1024 * 1024)

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Approximate size of shuffle data relative to Parquet, since shuffles compress row by row.
_SHUFFLE_EXPANSION_FACTOR = 3
_FILES_PER_TASK = 8


def configure_task_sizes(spark: SparkSession, path: str) -> None:
    """Tune the session's partition sizes for the IRI table at `path`, unless it fits in one task.

    User-configured sizes are preserved. The initial shuffle partition count is only ever
    increased; adaptive query execution coalesces partitions that turn out small.
    """
    key, default = TASK_BYTES
    task_bytes = int(spark.conf.get(key, str(default)))
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    n_bytes = sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )
    if n_bytes <= task_bytes:
        return

    size_configs = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // _FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    for setting, size in size_configs.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, size)
    required_partitions = _SHUFFLE_EXPANSION_FACTOR * n_bytes // task_bytes
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if required_partitions > int(current_partitions):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)


def estimate_task_count(
    df: DataFrame, row_cost: Column | str, cost_per_task: int
) -> int:
    """Estimate the task count from the sum of `row_cost`, with at least one task per core."""
    total_cost = df.agg(F.sum(row_cost)).first()[0] or 0
    return max(
        total_cost // cost_per_task + 1, df.sparkSession.sparkContext.defaultParallelism
    )
