"""Tests for running jobs concurrently and repartitioning small files across cores."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tillroll import parallel
from tillroll.sources.scratch import stage


def test_tasks_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(2, timeout=30)

    def run_task(name: str) -> str:
        barrier.wait()
        return name

    assert parallel.run_concurrently(
        spark, [lambda: run_task("first"), lambda: run_task("second")]
    ) == ["first", "second"]


def test_task_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        parallel.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_single_file_is_repartitioned_only_above_size_threshold(spark):
    def count_partitions(row_count: int) -> int:
        single_file_df = stage(
            spark.range(0, row_count, 1, 1).withColumn("noise", F.xxhash64("id"))
        )
        return (
            parallel.repartition_for_parsing(single_file_df, "id")
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )

    assert (count_partitions(200_000), count_partitions(100)) == (
        spark.sparkContext.defaultParallelism,
        1,
    )
