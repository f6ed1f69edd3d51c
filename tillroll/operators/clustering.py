"""Repeatable k-means over customers with MLlib, and ways to assess the result.

The functions here work on *points*: tables with a unique ``user_id`` and the coordinates in an array ``point``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED
from tillroll.operators.sampling import sample_exactly
from tillroll.parallel import run_concurrently
from tillroll.sources.scratch import cached

Centres = Sequence[Sequence[float]]

# Outliers often trap a single start in a poor local optimum.
RESTARTS = 3
# The block solver, which MLlib would choose, fails when there are fewer different points than clusters.
_KMEANS_SETTINGS = {"solver": "row", "initSteps": 3, "maxIter": 100, "tol": 0.01}
_POINTS_PER_PARTITION = 50_000
_MAX_PARTITIONS = 20_000


@dataclass(frozen=True)
class KMeansResult:
    """The cluster centres, and the summed squared distance of all points to the nearest."""

    centres: Centres
    inertia: float


def fit_kmeans(
    points: DataFrame,
    count: int,
    cluster_counts: Sequence[int],
    seed: int = SEED,
    restarts: int = RESTARTS,
) -> list[KMeansResult]:
    """The best of ``restarts`` fits to ``count`` points, for each number of clusters. The fits run side by side.

    MLlib draws its starting centres partition by partition. Laying the points out by their ids and their number
    alone makes the fit independent of the input's order and of the cluster's size.
    """
    if count == 0:
        return [KMeansResult([], 0.0) for _ in cluster_counts]
    partitions = min(math.ceil(count / _POINTS_PER_PARTITION), _MAX_PARTITIONS)
    laid_out = (
        points.select("user_id", "point")
        .repartition(partitions, "user_id")
        .sortWithinPartitions("user_id")
    )
    with cached(laid_out) as stored:
        vectors = stored.select(array_to_vector("point").alias("features"))

        def attempt(clusters: int, restart: int) -> KMeansResult:
            model = KMeans(k=clusters, seed=seed + restart, **_KMEANS_SETTINGS).fit(
                vectors
            )
            return KMeansResult(
                [centre.tolist() for centre in model.clusterCenters()],
                model.summary.trainingCost,
            )

        attempts = (
            partial(attempt, clusters, restart)
            for clusters in cluster_counts
            for restart in range(restarts)
        )
        fits = run_concurrently(points.sparkSession, attempts)
    return [
        min(
            fits[start : start + restarts],
            key=lambda fit: (-len(fit.centres), _round_inertia(fit.inertia)),
        )
        for start in range(0, len(fits), restarts)
    ]


def nearest_centre(centres: Centres) -> Column:
    """The position in ``centres`` of the centre nearest to ``point``; the first on a tie."""
    if len(centres) < 2:
        return F.lit(0)
    options = (
        f"struct({_squared_distance_sql(centre)} AS distance, {place} AS place)"
        for place, centre in enumerate(centres)
    )
    return F.expr(f"least({', '.join(options)}).place")


def cluster_points(
    points: DataFrame, count: int, clusters: int, order_by: str, seed: int = SEED
) -> tuple[DataFrame, Centres]:
    """Fit k-means to ``count`` points. Returns them with their ``cluster``, and the centres in the same numbering.

    Clusters are numbered from 0 by falling mean of ``order_by``, ties by smallest ``user_id``, so that a number
    keeps its meaning from one fit to the next.
    """
    centres = fit_kmeans(points, count, [clusters], seed)[0].centres
    nearest = nearest_centre(centres)
    groups = points.groupBy(nearest.alias("place")).agg(
        F.avg(order_by).alias("mean"), F.min("user_id").alias("first")
    )
    order = [
        group.place
        for group in sorted(
            groups.collect(), key=lambda group: (-group.mean, group.first)
        )
    ]
    cluster = F.array_position(F.lit(order).cast("array<int>"), nearest) - 1
    return points.withColumn("cluster", cluster.cast("int")), [
        centres[place] for place in order
    ]


def count_distinct_points(points: DataFrame, up_to: int) -> int:
    """The number of different points, counted no further than ``up_to``."""
    return points.select("point").distinct().limit(up_to).count()


def with_silhouette(clustered: DataFrame, dimensions: int) -> DataFrame:
    """Add each point's ``silhouette`` under squared Euclidean distance; null if there is only one cluster.

    The mean squared distance from a point to a cluster's members is its squared distance to their mean plus their
    variance. So one summary row per cluster gives the exact value, and no two customers are ever compared.
    """
    axes = [f"point[{axis}]" for axis in range(dimensions)]
    summaries = clustered.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.expr(f"array({', '.join(f'avg({axis})' for axis in axes)}) AS mean"),
        F.expr(f"{' + '.join(f'var_pop({axis})' for axis in axes)} AS variance"),
    )
    groups = summaries.collect()
    if len(groups) < 2:
        return clustered.withColumn("silhouette", F.lit(None).cast("double"))

    reach = {
        group.cluster: f"({_squared_distance_sql(group.mean)} + {group.variance!r}D)"
        for group in groups
    }
    own = " ".join(
        f"WHEN {group.cluster} THEN try_divide({reach[group.cluster]} * {group.size}, {group.size - 1})"
        for group in groups
    )
    others = ", ".join(
        f"if(cluster = {cluster}, NULL, {distance})"
        for cluster, distance in reach.items()
    )
    return clustered.selectExpr(
        "*", f"CASE cluster {own} END AS own", f"least({others}) AS other"
    ).selectExpr(
        *clustered.columns,
        "coalesce(try_divide(other - own, greatest(own, other)), 0) AS silhouette",
    )


def compare_clusterings(
    labelled: DataFrame, first: str, second: str, by: Sequence[str] = ()
) -> DataFrame:
    """The cross table of two labelings, each cell with its ``customer_count`` and the adjusted Rand index ``ari``."""

    def total(*labels: str) -> Column:
        return F.sum("customer_count").over(Window.partitionBy(*by, *labels))

    def pairs_within(size: str) -> Column:
        return F.sum(F.expr(f"double(customer_count) * ({size} - 1) / 2")).over(
            Window.partitionBy(*by)
        )

    cells = labelled.groupBy(*by, first, second).agg(
        F.count("*").alias("customer_count")
    )
    sizes = {
        "in_both": F.col("customer_count"),
        "in_first": total(first),
        "in_second": total(second),
        "in_all": total(),
    }
    pairs = cells.withColumns(sizes).withColumns(
        {name: pairs_within(name) for name in sizes}
    )
    chance = "in_first * in_second / in_all"
    index = f"(in_both - {chance}) / ((in_first + in_second) / 2 - {chance})"
    trivial = "in_first = in_second AND in_first IN (0, in_all)"
    return pairs.selectExpr(*cells.columns, f"if({trivial}, 1D, {index}) AS ari")


def refit_on_samples(
    points: DataFrame,
    count: int,
    clusters: int,
    sample_size: int,
    draws: int,
    order_by: str,
    seed: int = SEED,
) -> DataFrame:
    """Fit to all points and to ``draws`` independent samples, side by side.

    The result has a row per ``draw`` and sampled point, with its ``cluster`` in the full fit and its ``refit`` one.
    """

    def fit_to(size: int, draw: int) -> tuple[DataFrame, Centres]:
        sample = sample_exactly(
            points.select("user_id", "point", order_by),
            "user_id",
            size,
            seed + draw,
            count,
        )
        return cluster_points(sample, size, clusters, order_by, seed)

    fits = [
        partial(fit_to, count, 0),
        *(partial(fit_to, sample_size, draw) for draw in range(1, draws + 1)),
    ]
    (_, centres), *refits = run_concurrently(points.sparkSession, fits)
    numbered = (
        sample.withColumn("draw", F.lit(draw))
        for draw, (sample, _) in enumerate(refits, start=1)
    )
    return reduce(DataFrame.union, numbered).select(
        "draw",
        "user_id",
        F.col("cluster").alias("refit"),
        nearest_centre(centres).alias("cluster"),
    )


def stability_report(refits: DataFrame, clusters: int) -> DataFrame:
    """Per ``draw``, the flattened cross table against the full fit and its ``ari``; and their mean and spread."""
    cells = f"map_from_entries(collect_list(struct(cluster * {clusters} + refit, customer_count))) AS cells"
    flattened = f"transform(sequence(0, {clusters**2 - 1}), cell -> coalesce(try_element_at(cells, cell), 0))"
    draws = (
        compare_clusterings(refits, "cluster", "refit", by=["draw"])
        .groupBy("draw", "ari")
        .agg(F.sum("customer_count").alias("sample_size"), F.expr(cells))
    )
    return draws.selectExpr(
        "draw",
        "sample_size",
        f"{flattened} AS cell_counts",
        "ari",
        "avg(ari) OVER () AS mean_ari",
        "stddev_pop(ari) OVER () AS std_ari",
    )


def _squared_distance_sql(centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centre)
    )


def _round_inertia(inertia: float) -> float:
    """Drop the digits that depend on the order of summing, so that they cannot decide between equal fits."""
    return float(f"{inertia:.9g}")
