"""Exact descriptive statistics that scale to large datasets.

Several functions take a table of *value counts*: one row per ``measure`` and distinct ``value``, with its frequency
as ``weight``. This prevents frequent values from causing data skew. Spark's built-in exact percentile collects all
distinct values of a column in a single task. Here they stay range-partitioned, and only the partitions that contain
a requested quantile position are searched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.exact import is_finite
from tillroll.operators.ranking import (
    RANGE_COLUMN,
    preceding_ranges_window,
    assign_range_partitions,
)
from tillroll.sources.scratch import create_local_dataframe

QUARTILES = {25: "q1", 50: "median", 75: "q3"}


def value_counts(
    df: DataFrame, measures: Mapping[str, str] | Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count each distinct non-null value in one pass. ``measures`` lists columns or maps measure names to columns."""
    columns = (
        measures if isinstance(measures, Mapping) else {name: name for name in measures}
    )
    stack_args = ", ".join(
        f"{index}, double({column})" for index, column in enumerate(columns.values())
    )
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (number, value)",
            f"{weight} AS weight",
        )
        .filter("value IS NOT NULL")
        .groupBy("number", "value")
        .agg(F.sum("weight").alias("weight"))
        .select(
            F.get(F.lit(list(columns)), "number").alias("measure"), "value", "weight"
        )
    )


def quantiles(values: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute the exact ``quantile`` for each ``measure`` and ``pct`` using linear interpolation.

    The quantile lies ``hundredths`` percent of the way from ``below`` to ``above``. No value lies strictly between
    these bounds, so comparing against them instead of the quantile avoids rounding errors.
    """
    return _quantiles_from_ranges(
        assign_range_partitions(values, ["value"], ["measure"]), percents
    )


def describe(values: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles for each of ``measures``."""
    partitioned = assign_range_partitions(values, ["value"], ["measure"])
    means = partitioned.groupBy("measure").agg(
        F.expr(
            "least(greatest(sum(weight * value) / sum(weight), min(value)), max(value)) AS mean"
        )
    )
    moments = (
        partitioned.join(F.broadcast(means), "measure")
        .groupBy("measure", "mean")
        .agg(
            F.expr("sum(weight) AS value_count"),
            F.expr(
                "sqrt(try_divide(sum(weight * (value - mean) * (value - mean)), sum(weight) - 1)) AS std"
            ),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    pivot_exprs = (
        F.expr(f"max(quantile) FILTER (WHERE pct = {pct}) AS {name}")
        for pct, name in QUARTILES.items()
    )
    quartiles = (
        _quantiles_from_ranges(partitioned, list(QUARTILES))
        .groupBy("measure")
        .agg(*pivot_exprs)
    )
    stat_columns = ["mean", "std", "min_value", *QUARTILES.values(), "max_value"]
    return (
        create_local_dataframe(
            values.sparkSession, [(name,) for name in measures], "measure string"
        )
        .join(F.broadcast(moments), "measure", "left")
        .join(F.broadcast(quartiles), "measure", "left")
        .selectExpr("measure", "coalesce(value_count, 0) AS value_count", *stat_columns)
    )


def estimate_quantiles(
    df: DataFrame, measure: str, percents: Sequence[int], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the quantile of column ``measure`` for each ``pct`` in one pass, shuffling only fixed-size sketches."""
    estimates = F.percentile_approx(
        measure, [pct / 100 for pct in percents], round(1 / rank_error)
    )
    summary = df.agg(
        F.count(measure).alias("value_count"), estimates.alias("estimates")
    )
    return summary.select(
        "*", F.posexplode(F.lit(list(percents))).alias("place", "pct")
    ).select(
        F.lit(measure).alias("measure"),
        "pct",
        "value_count",
        F.expr("double(estimates[place]) AS estimate"),
    )


def histogram(values: DataFrame, bins: int, in_cents: Sequence[str] = ()) -> DataFrame:
    """Count values in ``bins`` equal-width bins from each measure's minimum to its maximum, including empty bins.

    Bins are left-inclusive, and the last bin also includes its right edge. ``in_cents`` lists the measures given in
    integer cents: they are binned exactly and their edges are reported in currency units. Duplicate values are allowed.
    """
    unit = F.when(F.col("measure").isin(*in_cents), 100).otherwise(1)
    bounds = values.groupBy("measure").agg(_bin_range("value", unit).alias("span"))
    binned = values.join(F.broadcast(bounds), "measure").withColumn(
        "bin", _bin_index("value", "span", bins)
    )
    return _count_cells(binned, ["measure", "span"], "bin", bins).select(
        "measure",
        "bin",
        (_bin_edge(F.col("bin"), "span", bins) / unit).alias("bin_start"),
        (_bin_edge(F.col("bin") + 1, "span", bins) / unit).alias("bin_end"),
        "value_count",
    )


def density_grid(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Compute a 2D histogram of two non-null columns, returning the lower edges and count of every cell."""
    bounds = df.agg(
        F.struct(_bin_range(x).alias("x"), _bin_range(y).alias("y"))
    ).scalar()
    cell = _bin_index(x, "spans.x", bins) * bins + _bin_index(y, "spans.y", bins)
    binned = df.withColumn("spans", bounds).withColumns(
        {"cell": cell, "weight": F.lit(1)}
    )
    x_bin = F.expr(f"int(cell DIV {bins})")
    y_bin = F.col("cell") % bins
    return _count_cells(binned, ["spans"], "cell", bins * bins).select(
        x_bin.alias(f"{x}_bin"),
        y_bin.alias(f"{y}_bin"),
        _bin_edge(x_bin, "spans.x", bins).alias(f"{x}_start"),
        _bin_edge(y_bin, "spans.y", bins).alias(f"{y}_start"),
        "value_count",
    )


def correlations(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` for every ordered pair of columns, using rows where both are finite.

    The correlation is null if either column is constant over those rows.
    """
    pairs = list(combinations_with_replacement(metrics, 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    finite = df.select(
        *(
            F.when(is_finite(name), F.col(name).cast("double")).alias(name)
            for name in metrics
        )
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    pair_stats = (
        finite.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr(f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS r"),
        )
    )
    pair_ids = {frozenset(pair): pair_id for pair_id, pair in enumerate(pairs)}
    grid = [(a, b, pair_ids[frozenset((a, b))]) for a, b in product(metrics, repeat=2)]
    return (
        create_local_dataframe(
            df.sparkSession, grid, "metric_a string, metric_b string, pair int"
        )
        .join(pair_stats, "pair", "left")
        .selectExpr(
            "metric_a",
            "metric_b",
            "coalesce(pair_count, 0) AS pair_count",
            "if(abs(r) > 1, sign(r), r) AS correlation",
        )
    )


def profile(df: DataFrame, weight: str = "1") -> DataFrame:
    """Return each column's ``data_type`` and ``non_null_count`` with the table's ``row_count``, in one pass.

    ``weight`` optionally names a column holding the number of source rows that each row represents.
    """
    column_stats = ", ".join(
        f"struct('{name}' AS column_name, '{dtype}' AS data_type, coalesce(sum({weight}), 0) AS row_count, "
        f"coalesce(sum({weight}) FILTER (WHERE {name} IS NOT NULL), 0) AS non_null_count)"
        for name, dtype in df.dtypes
        if name != weight
    )
    return df.agg(F.expr(f"array({column_stats}) AS filled")).select(F.inline("filled"))


def compute_reconciliation_stats(df: DataFrame) -> DataFrame:
    """Compute row, non-null and distinct counts per column, plus total characters for string columns.

    Compare these statistics between two copies of a table to check for data loss.
    """
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null_count"),
            F.count_distinct(name).alias("distinct_count"),
            F.expr(
                f"coalesce(sum(length({name})), 0)"
                if dtype == "string"
                else "bigint(NULL)"
            ).alias("total_chars"),
        )
        for name, dtype in df.dtypes
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _quantiles_from_ranges(
    partitioned: DataFrame, percents: Sequence[int]
) -> DataFrame:
    def filter_quantile_rows(df: DataFrame) -> DataFrame:
        """For each ``pct``, keep rows where ``[earlier, earlier + weight)`` covers its position's floor or ceiling."""
        exploded = df.withColumn("pct", F.explode(F.lit(list(percents))))
        return exploded.filter(
            "earlier <= (last * pct + 99) DIV 100 AND earlier + weight > last * pct DIV 100"
        )

    def sum_prior_weights(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("weight").over(window), F.lit(0))

    last_index = F.sum("weight").over(Window.partitionBy("measure")) - 1
    ranges = partitioned.groupBy("measure", RANGE_COLUMN).agg(
        F.sum("weight").alias("weight")
    )
    ranges = ranges.withColumns(
        {
            "earlier": sum_prior_weights(preceding_ranges_window(["measure"])),
            "last": last_index,
        }
    )
    # At most two ranges match per measure and percentile.
    target_ranges = (
        filter_quantile_rows(ranges)
        .select("measure", RANGE_COLUMN, "earlier", "last")
        .distinct()
    )

    prior_rows = (
        Window.partitionBy("measure", RANGE_COLUMN)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = partitioned.join(F.broadcast(target_ranges), ["measure", RANGE_COLUMN])
    return (
        filter_quantile_rows(
            values.withColumn(
                "earlier", F.col("earlier") + sum_prior_weights(prior_rows)
            )
        )
        .groupBy("measure", "pct", F.expr("last * pct % 100 AS hundredths"))
        .agg(F.min("value").alias("below"), F.max("value").alias("above"))
        .selectExpr(
            "*",
            "if(below = above, below, below + (above - below) * (hundredths / 100)) AS quantile",
        )
    )


def _bin_range(column: str, unit: Column | int = 1) -> Column:
    """Return the column's min and max as binning bounds, padded by half a unit on each side if they are equal."""
    low, high = F.min(column), F.max(column)
    padding = F.when(low == high, F.lit(0.5) * unit).otherwise(0)
    return F.struct((low - padding).alias("low"), (high + padding).alias("high"))


def _bin_index(column: str, bounds_column: str, bins: int) -> Column:
    scaled = f"try_divide({bins} * ({column} - {bounds_column}.low), {bounds_column}.high - {bounds_column}.low)"
    return F.expr(f"int(least({bins - 1}, floor({scaled})))")


def _bin_edge(index: Column, bounds_column: str, bins: int) -> Column:
    low = F.col(f"{bounds_column}.low")
    high = F.col(f"{bounds_column}.high")
    return low + (high - low) * index / bins


def _count_cells(
    binned: DataFrame, group_columns: Sequence[str], cell_column: str, num_cells: int
) -> DataFrame:
    """Sum the weights for cells 0 to ``num_cells - 1`` in each group, filling empty cells with zero."""
    return (
        binned.groupBy(*group_columns, cell_column)
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*group_columns)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct({cell_column}, weight))) AS filled"
            )
        )
        .withColumn(cell_column, F.expr(f"explode(sequence(0, {num_cells - 1}))"))
        .selectExpr(
            *group_columns,
            cell_column,
            f"coalesce(try_element_at(filled, {cell_column}), 0) AS value_count",
        )
    )
