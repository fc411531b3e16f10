"""Helpers for choosing partition counts and running independent Spark jobs concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_BYTES = 64 * 2**20


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-heavy stage with a small input, which AQE would over-coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def partition_count_for_size(spark: SparkSession, size: int) -> int:
    """Return the partition count for ``size`` bytes of in-memory data, regardless of its compressed size."""
    return max(default_partition_count(spark), math.ceil(size / TASK_BYTES))


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], object], limit: int = 3
) -> list:
    """Run the jobs, at most ``limit`` at a time, and return their results in submission order.

    Each job inherits the caller's job group, scheduler pool and context variables.
    """
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
