"""Compute ranks and running aggregates without moving a whole table or group into a single partition.

A standard window function sorts each group in a single task. Here rows are range-partitioned instead, and
only one summary row per range and group is needed to propagate counts or totals across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage

SortOrder = Sequence[Column | str]

RANGE_COLUMN = "_range"
_POSITION_COLUMN = "_place"
# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_ROW_IDS_PER_PARTITION = 2**33


def top_n(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``rank``. Each task emits only its local top rows."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles only ``limit`` rows per task.
    """
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= limit)


def with_rank(rows: DataFrame, name: str, order: SortOrder) -> DataFrame:
    """Add a global 1-based row number. ``order`` must not produce ties."""
    position = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION
    indexed = stage(
        rows.orderBy(*order).withColumns(
            {RANGE_COLUMN: F.spark_partition_id(), _POSITION_COLUMN: position}
        )
    )
    sizes = (
        dict(indexed.groupBy(RANGE_COLUMN).count().collect())
        if len(indexed.inputFiles()) > 1
        else {}
    )
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offset = F.expr(
        f"coalesce(get(array({', '.join(map(str, offsets))}), {RANGE_COLUMN}), 0)"
    )
    return indexed.select(
        *rows.columns, (offset + F.col(_POSITION_COLUMN) + 1).alias(name)
    )


def with_rank_per_group(
    rows: DataFrame, name: str, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based row number within each of a few large groups. Null keys form their own group."""
    ranked = with_rank(rows, name, [*by, *order]).withColumn("_group", F.struct(*by))
    group_offsets = ranked.groupBy("_group").agg(F.min(name).alias("_start"))
    joined = ranked.join(broadcast_if_small(group_offsets), "_group")
    return joined.select(*rows.columns, (F.col(name) - F.col("_start") + 1).alias(name))


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_fn: Callable[[str], Column],
    column: str,
    order: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``agg_fn`` (such as ``F.sum`` or ``F.max``) of ``column`` over all preceding rows; null for the first row."""
    partitioned = assign_range_partitions(rows, order, by)
    partials = partitioned.groupBy(RANGE_COLUMN, *by).agg(agg_fn(column).alias(column))
    carry_rows = partials.withColumns(
        {
            column: agg_fn(column).over(preceding_ranges_window(by)),
            "_carried": F.lit(True),
        }
    )
    window = Window.partitionBy(RANGE_COLUMN, *by).orderBy(F.desc("_carried"), *order)
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            name, agg_fn(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .filter(F.col("_carried").isNull())
        .select(*rows.columns, name)
    )


def assign_range_partitions(
    rows: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's range partition ID. Range bounds are sampled, so the result is staged to keep the IDs stable."""
    return stage(
        rows.repartitionByRange(*by, *order).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def preceding_ranges_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding range partitions, for tables with one row per range and group."""
    return (
        Window.partitionBy(*by)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
