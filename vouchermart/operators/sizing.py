"""Size shuffle partitions by row count.

Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes and only coalesces
partitions. Narrow rows take about 20 times that size in a task's successive hash tables and sorts,
so a task of the advisory size needs gigabytes, and more if the session has too few partitions.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from vouchermart.session import unless_set

# Approximate maximum row count for a task that groups, joins and sorts.
ROWS_PER_TASK = 400_000

# Scans and rebalanced writes can only be sized in compressed bytes. Spark's default 128 MB Parquet
# split holds about ten million narrow rows, which a task buffers when shuffling to many partitions.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count for ``rows``. Triggers a count, so the input should be cheap to read.

    Return None if one task per core is enough, since AQE keeps that many. Otherwise return at least
    the session's shuffle partition count, so that a join with an aggregated DataFrame never
    reshuffles these rows.
    """
    required_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    partitions = get_shuffle_partitions(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        None
        if required_tasks <= min(cores, partitions)
        else max(required_tasks, partitions)
    )


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` into exactly ``num_partitions``, or let Spark choose if None."""
    return (
        rows.repartition(*keys)
        if num_partitions is None
        else rows.repartition(num_partitions, *keys)
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply ``TASK_SIZE_SETTINGS`` without overriding explicit session settings.

    Nested use is a no-op, so a single outer block covers multiple threads.
    """
    return unless_set(spark, TASK_SIZE_SETTINGS)
