"""Customer segmentation, with diagnostics for model selection and cluster validation."""

from __future__ import annotations

import json
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.exact import as_fraction
from tillroll.operators import clustering, segments
from tillroll.operators.segments import FeatureSpace, Segmentation
from tillroll.parallel import run_concurrently
from tillroll.plans.customers import customer_features
from tillroll.sources.artifacts import CUSTOMER_SEGMENTS
from tillroll.sources.files import join_path, write_text
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.scratch import create_local_dataframe

SEGMENT_MODEL_FILE = "segment_model.json"
_STABILITY_COLUMNS = "round_no int, sample_size bigint, cell_counts array<bigint>, ari double, mean_ari double, std_ari double"


def build_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    use_prices: bool = True,
) -> Segmentation:
    """Segment the customers, write the segment table and the model, and return both.

    Fails if ``data_dir`` contains neither the stored priced order lines nor the source tables.
    """
    segmentation = segments.segment(
        _build_feature_space(spark, data_dir, use_prices), clusters
    )
    folder = OutputWriter(spark, output_dir).folder
    CUSTOMER_SEGMENTS.write(segmentation.customers, folder)
    write_text(
        spark,
        join_path(folder, SEGMENT_MODEL_FILE),
        json.dumps(segmentation.model(), indent=2),
    )
    return segmentation


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    use_prices: bool = True,
) -> DataFrame:
    """Cluster customers with k-means on their standardized features.

    Results are deterministic, and cluster 0 has the highest order frequency. Writes the assignments to
    ``customer_segments.csv`` and the centroids and scaling parameters to ``segment_model.json``. Use
    :func:`build_segments` to also return the model.
    """
    return build_segments(
        spark, data_dir, output_dir, clusters, use_prices
    ).customers.drop("point")


def elbow_curve(
    spark: SparkSession,
    data_dir: str,
    max_clusters: int = 10,
    restarts: int = clustering.RESTARTS,
) -> DataFrame:
    """Compute the k-means elbow curve for choosing the number of clusters.

    Returns one row per ``k``, starting at 2, with the ``inertia`` (within-cluster sum of squares) of its best fit.
    The curve ends early if there are fewer distinct feature vectors than ``max_clusters``.
    """
    feature_space = _build_feature_space(spark, data_dir)
    points = feature_space.points()
    customer_count = feature_space.scaling.row_count
    k_values = range(
        2, clustering.count_distinct_points(points, up_to=max_clusters) + 1
    )
    fits = clustering.fit_kmeans(points, customer_count, k_values, restarts=restarts)
    curve = [(k, customer_count, fit.inertia) for k, fit in zip(k_values, fits)]
    return create_local_dataframe(
        spark, curve, "k int, customer_count bigint, inertia double"
    )


def cluster_silhouette(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Compute each customer's silhouette coefficient, from -1 to 1.

    Values near 0 indicate customers on a cluster boundary. The score is exact and uses squared Euclidean distance.
    """
    segmentation = segments.segment(_build_feature_space(spark, data_dir), clusters)
    scored = clustering.with_silhouette(
        segmentation.customers, len(segmentation.scaling.features)
    )
    return scored.select("user_id", "cluster", "silhouette")


def cluster_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Summarize the customer features of each segment.

    Returns one row per cluster with its size and the mean of each feature, in the original units.
    """
    segmentation = segments.segment(_build_feature_space(spark, data_dir), clusters)
    return segments.build_segment_profiles(
        segmentation.customers, segmentation.scaling.features
    )


def segment_strategy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tell marketing how to treat each customer, and write ``segment_strategy.csv``.

    The segment sets a persona, a goal and a discount level. ``promo_risk_rank`` is 1 in the segment where a
    promotion is most likely wasted.
    """
    strategies = segments.with_strategy(
        segments.segment(
            _build_feature_space(spark, data_dir), len(segments.STRATEGIES)
        ).customers
    )
    strategies = strategies.select(
        "user_id",
        "cluster",
        "segment_name",
        "strategy_goal",
        "discount",
        "promo_waste_risk",
        "promo_risk_rank",
    )
    OutputWriter(spark, output_dir).csv("segment_strategy", strategies)
    return strategies


def principal_component_variance(
    spark: SparkSession, data_dir: str, variance_target: float = 0.95
) -> DataFrame:
    """Compute the PCA explained variance ratios of the customer features.

    Returns one row per principal component. ``selected`` flags the smallest set of leading components whose
    cumulative ratio exceeds ``variance_target``.
    """
    components = _build_feature_space(spark, data_dir).components()
    num_selected = components.count_for(variance_target)
    variance_ratios = enumerate(zip(*components.explained()), start=1)
    rows = [
        (component, ratio, cumulative, component <= num_selected)
        for component, (ratio, cumulative) in variance_ratios
    ]
    return create_local_dataframe(
        spark,
        rows,
        "component int, explained_ratio double, cumulative_ratio double, selected boolean",
    )


def principal_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto the principal components for plotting.

    Component signs are deterministic, so plot axes do not flip between runs.
    """
    feature_space = _build_feature_space(spark, data_dir)
    return feature_space.standardized().select(
        "user_id", *feature_space.components().scores()
    )


def segment_on_components(
    spark: SparkSession, data_dir: str, clusters: int = 4, variance_target: float = 0.95
) -> DataFrame:
    """Cluster customers on the leading principal components, dropping the low-variance ones.

    Keeps the fewest components needed to exceed ``variance_target``. Cluster 0 has the highest order frequency.
    """
    return segments.segment_in_reduced_space(
        _build_feature_space(spark, data_dir), clusters, variance_target
    )


def cluster_agreement(
    spark: SparkSession, data_dir: str, clusters: int = 4, variance_target: float = 0.95
) -> DataFrame:
    """Compare cluster assignments with and without PCA dimensionality reduction.

    Returns the contingency table of :func:`segment_customers` and :func:`segment_on_components`. The adjusted Rand
    index ``ari`` is 1 for identical clusterings and about 0 for independent ones.
    """
    feature_space = _build_feature_space(spark, data_dir)
    full_segmentation, pca_assignments = run_concurrently(
        spark,
        [
            partial(segments.segment, feature_space, clusters),
            partial(
                segments.segment_in_reduced_space,
                feature_space,
                clusters,
                variance_target,
            ),
        ],
    )
    joined = full_segmentation.customers.join(
        pca_assignments.withColumnRenamed("cluster", "other_cluster"), "user_id"
    )
    return clustering.compare_clusterings(joined, "cluster", "other_cluster")


def cluster_stability(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    draws: int = 8,
    sample_share: float = 0.8,
) -> DataFrame:
    """Measure cluster stability by refitting k-means on subsamples of the customers.

    Returns one row per sample, with its flattened contingency table against the full fit and its adjusted Rand index.
    The result is empty if a sample would have fewer customers than clusters.
    """
    feature_space = _build_feature_space(spark, data_dir)
    customer_count = feature_space.scaling.row_count
    sample_size = math.floor(as_fraction(sample_share) * customer_count)
    if sample_size < clusters:
        return create_local_dataframe(spark, [], _STABILITY_COLUMNS)
    refits = clustering.refit_on_samples(
        feature_space.points(),
        customer_count,
        clusters,
        sample_size,
        draws,
        segments.ACTIVITY_COLUMN,
    )
    return clustering.stability_report(refits, clusters).withColumnRenamed(
        "draw", "round_no"
    )


def _build_feature_space(
    spark: SparkSession, data_dir: str, use_prices: bool = True
) -> FeatureSpace:
    return FeatureSpace.of(customer_features(spark, data_dir, use_prices))
