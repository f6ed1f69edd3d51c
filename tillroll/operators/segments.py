"""Customer segmentation: clustering, segment profiles and promotion strategies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED
from tillroll.operators.clustering import Centres, cluster_points, nearest_centre
from tillroll.operators.scaling import (
    PrincipalComponents,
    ScalingStats,
    fit_components,
    fit_scaling,
)
from tillroll.sources.scratch import create_local_dataframe, stage

# Clusters are numbered in descending order of this feature's mean.
ACTIVITY_COLUMN = "total_orders"

# Persona, marketing goal and discount level of each cluster, from the most to the least active.
STRATEGIES = (
    (0, "Loyal Heavy Buyers", "bundle/premium", "low"),
    (1, "Regular Budget", "cross-sell", "medium"),
    (2, "Occasional", "activation", "high"),
    (3, "New/At-risk", "onboarding", "high"),
)


@dataclass(frozen=True)
class FeatureSpace:
    """Materialized customer features and their scaling statistics."""

    features: DataFrame
    scaling: ScalingStats

    @classmethod
    def of(cls, features: DataFrame) -> FeatureSpace:
        """Materialize ``features`` and fit scaling statistics on every column except ``user_id``."""
        staged = stage(features)
        return cls(
            staged,
            fit_scaling(staged, [name for name in staged.columns if name != "user_id"]),
        )

    @property
    def z_columns(self) -> list[str]:
        """Names of the standardized columns."""
        return [f"z_{name}" for name in self.scaling.features]

    def standardized(self) -> DataFrame:
        """Return the features with a z-score column added for each."""
        return self.features.select("*", *self.scaling.z_scores())

    def points(self) -> DataFrame:
        """Return the features with their z-scores assembled into a ``point`` array column."""
        return self.features.withColumn("point", F.array(*self.scaling.z_scores()))

    def components(self) -> PrincipalComponents:
        """Fit PCA on the standardized features."""
        return fit_components(self.standardized(), self.z_columns)


@dataclass(frozen=True)
class Segmentation:
    """A fitted clustering model and its training ``customers``, with their features, ``point`` and ``cluster``."""

    customers: DataFrame
    centres: Centres
    scaling: ScalingStats

    def assign(self, features: DataFrame) -> DataFrame:
        """Assign unseen customers to the nearest ``cluster``, using the fitted scaling."""
        points = FeatureSpace(features, self.scaling).points()
        return points.withColumn("cluster", nearest_centre(self.centres)).drop("point")

    def model(self) -> dict:
        """Return a dict of the scaling statistics and the centroids, which are in z-scores and ordered by cluster."""
        return {**asdict(self.scaling), "centres": self.centres}


def segment(space: FeatureSpace, clusters: int = 4, seed: int = SEED) -> Segmentation:
    """Cluster customers with k-means on their z-scores. Cluster 0 has the highest mean order count."""
    customers, centres = cluster_points(
        space.points(), space.scaling.row_count, clusters, ACTIVITY_COLUMN, seed
    )
    return Segmentation(customers, centres, space.scaling)


def segment_in_reduced_space(
    space: FeatureSpace,
    clusters: int = 4,
    variance_target: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers on the top ``component_count`` principal components needed to exceed ``variance_target``."""
    components = space.components()
    component_count = components.count_for(variance_target)
    points = space.standardized().withColumn(
        "point", F.array(*components.scores()[: max(component_count, 1)])
    )
    customers, _ = cluster_points(
        points, space.scaling.row_count, clusters, ACTIVITY_COLUMN, seed
    )
    return customers.select(
        "user_id", F.lit(component_count).alias("component_count"), "cluster"
    )


def build_segment_profiles(
    customers: DataFrame, features: Sequence[str], label: str = "cluster"
) -> DataFrame:
    """Compute the ``customer_count`` and the mean of each unscaled feature per segment."""
    means = (F.avg(name).alias(f"mean_{name}") for name in features)
    return customers.groupBy(label).agg(F.count("*").alias("customer_count"), *means)


def with_strategy(
    customers: DataFrame, strategies: Sequence[tuple[int, str, str, str]] = STRATEGIES
) -> DataFrame:
    """Add each cluster's persona, marketing goal, discount level and promotion waste risk rank.

    A customer's ``promo_waste_risk`` is order count times mean basket size, i.e. total products bought. Clusters are
    ranked by mean risk in descending order, and ties receive their average rank.
    """
    scored = customers.withColumn(
        "promo_waste_risk", F.col("total_products").cast("double")
    )
    risk_window = Window.orderBy(F.desc("risk"))
    mean_rank = (F.rank().over(risk_window) + F.count("*").over(risk_window)) / 2
    schema = "cluster int, segment_name string, strategy_goal string, discount string"
    cluster_strategies = (
        scored.groupBy("cluster")
        .agg(F.avg("promo_waste_risk").alias("risk"))
        .select("cluster", mean_rank.alias("promo_risk_rank"))
        .join(
            create_local_dataframe(customers.sparkSession, strategies, schema),
            "cluster",
            "left",
        )
    )
    return scored.join(F.broadcast(cluster_strategies), "cluster")


def compute_kpis(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row with customer, segment and rule counts, and three feature means rounded to two decimals."""
    kpis = customers.selectExpr(
        "count(*) AS customer_count",
        "count(DISTINCT cluster) AS segment_count",
        "bround(avg(avg_basket_size), 2) AS avg_basket_size",
        "bround(avg(total_orders), 2) AS avg_orders",
        "bround(avg(order_gap_std), 2) AS avg_order_gap_std",
    )
    count_columns = kpis.columns[:2]
    mean_columns = kpis.columns[2:]
    return kpis.select(
        *count_columns,
        rules.agg(F.count("*")).scalar().alias("rule_count"),
        *mean_columns,
    )
