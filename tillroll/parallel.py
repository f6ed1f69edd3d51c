"""Parallelism helpers for running independent jobs concurrently and repartitioning unsplittable inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import estimate_size_bytes

MAX_CONCURRENT_JOBS = 9
LEAST_BYTES_TO_SPREAD = 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable]) -> list:
    """Run tasks in a thread pool with the caller's context and job group, and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]


def repartition_for_parsing(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a table with few files across all cores, for parsing that costs much more than the shuffle.

    Each Parquet row group is read by a single task. Tables guaranteed to have enough row groups are left unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        LEAST_BYTES_TO_SPREAD <= estimate_size_bytes(df) < cores * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores, *unique_key)
    return df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
