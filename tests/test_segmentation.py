"""Tests for segmentation, PCA and their diagnostics against NumPy reference implementations."""

import json
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_export,
    collect_rows,
    run_sql,
    write_source_tables,
)
from tillroll.operators import clustering, segments
from tillroll.operators.customers import FEATURES
from tillroll.plans import customers, customers_sql, mining, mining_sql, segmentation
from tillroll.sources.artifacts import CUSTOMER_SEGMENTS
from tillroll.sources.files import MissingInputError
from tillroll.sources.scratch import create_local_dataframe


class SegmentationData:
    """DuckDB reference features and the library's segment assignments for one dataset, sorted by user ID."""

    def __init__(self, spark, data_dir: str):
        self.shop = data_dir
        feature_rows = np.array(
            sorted(run_sql(customers_sql.CUSTOMER_FEATURES, data_dir)[1])
        )
        self.ids = feature_rows[:, 0].astype(int).tolist()
        self.features = feature_rows[:, 1:]
        self.points = (self.features - self.features.mean(axis=0)) / self.features.std(
            axis=0
        )
        self.segments = collect_sorted_by_user(
            segmentation.segment_customers(spark, data_dir)
        )
        self.labels = self.segments[:, -1].astype(int)


@pytest.fixture(scope="module", params=["medium_shop", "awkward_shop"])
def known(request, spark) -> SegmentationData:
    return SegmentationData(spark, request.getfixturevalue(request.param))


def collect_sorted_by_user(df) -> np.ndarray:
    return np.array(sorted(collect_rows(df)))[:, 1:]


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def best_inertia(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest inertia across ten k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < num_clusters:
            sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(60):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def assert_good_clusters(
    points: np.ndarray, labels: np.ndarray, order_counts: np.ndarray
) -> None:
    assert set(labels) == {0, 1, 2, 3}
    sq_distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(4)])
    )
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.98
    assert sq_distances[np.arange(len(points)), labels].sum() <= 1.2 * best_inertia(
        points, 4
    )
    mean_order_counts = [order_counts[labels == label].mean() for label in range(4)]
    assert mean_order_counts == sorted(mean_order_counts, reverse=True)


def rand_index(table: np.ndarray) -> float:
    cell_pairs, row_pairs, col_pairs = (
        sum(comb(n, 2) for n in sizes)
        for sizes in (table.flat, table.sum(1), table.sum(0))
    )
    expected_pairs = row_pairs * col_pairs / comb(table.sum(), 2)
    return (cell_pairs - expected_pairs) / (
        (row_pairs + col_pairs) / 2 - expected_pairs
    )


def test_cluster_quality_holds_with_multiple_partitions(spark, known, monkeypatch):
    monkeypatch.setattr(clustering, "_POINTS_PER_PARTITION", len(known.ids) // 5)
    labels = collect_sorted_by_user(segmentation.segment_customers(spark, known.shop))[
        :, -1
    ].astype(int)
    assert_good_clusters(known.points, labels, known.features[:, 0])


def test_segmentation_preserves_features_and_produces_good_clusters(known):
    assert known.segments[:, :-1] == pytest.approx(known.features)
    assert_good_clusters(known.points, known.labels, known.features[:, 0])


def test_segments_are_independent_of_row_order_and_partitioning(
    spark, known, configure
):
    configure({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    shuffled_df = customers.customer_features(spark, known.shop).orderBy(
        F.xxhash64("user_id")
    )
    result = segments.segment(segments.FeatureSpace.of(shuffled_df))
    assert_same_rows(
        result.customers.select("user_id", "cluster"),
        zip(known.ids, known.labels.tolist()),
    )


def test_cluster_profiles_match_feature_means(spark, known):
    features_by_cluster = [known.features[known.labels == label] for label in range(4)]
    expected = [
        (label, len(rows), *rows.mean(axis=0).tolist())
        for label, rows in enumerate(features_by_cluster)
    ]
    assert_same_rows(segmentation.cluster_profiles(spark, known.shop), expected)


def test_silhouette_scores_match_pairwise_computation(spark, known):
    sq_distances = squared_distances(known.points, known.points)
    expected = []
    for user_id, label, row in zip(known.ids, known.labels.tolist(), sq_distances):
        intra_distances = row[known.labels == label]
        nearest_mean = min(
            row[known.labels == other_label].mean()
            for other_label in range(4)
            if other_label != label
        )
        intra_mean = (
            intra_distances.sum() / (len(intra_distances) - 1)
            if len(intra_distances) > 1
            else nearest_mean
        )
        expected.append(
            (
                user_id,
                label,
                float((nearest_mean - intra_mean) / max(intra_mean, nearest_mean)),
            )
        )
    assert_same_rows(segmentation.cluster_silhouette(spark, known.shop), expected)


def test_assigns_segment_strategy_to_each_customer(spark, known, tmp_path):
    risks = known.features[:, 0] * known.features[:, 2]
    mean_risks = [risks[known.labels == label].mean() for label in range(4)]
    expected = [
        (
            user_id,
            *segments.STRATEGIES[label],
            risk,
            1.0 + sorted(mean_risks, reverse=True).index(mean_risks[label]),
        )
        for user_id, label, risk in zip(known.ids, known.labels, risks.tolist())
    ]
    assert_same_rows(
        segmentation.segment_strategy(spark, known.shop, str(tmp_path / "new")),
        expected,
    )
    assert len(read_export(tmp_path / "new" / "segment_strategy.csv")) == len(expected)


def test_segments_with_tied_risk_get_average_rank(spark):
    df = create_local_dataframe(
        spark,
        [(0, 9), (1, 4), (1, 6), (2, 5), (3, 1)],
        "cluster int, total_products bigint",
    )
    ranks_df = (
        segments.with_strategy(df).select("cluster", "promo_risk_rank").distinct()
    )
    assert_same_rows(ranks_df, enumerate([1.0, 2.5, 2.5, 4.0]))


def test_elbow_curve_approximates_reference_inertia(spark, known):
    curve = collect_rows(segmentation.elbow_curve(spark, known.shop))
    assert [(k, count) for k, count, _ in curve] == [
        (k, len(known.ids)) for k in range(2, 11)
    ]
    for k, _, inertia in curve:
        assert 0.8 < inertia / best_inertia(known.points, k) < 1.5


def test_principal_components_match_numpy_svd(spark, known):
    _, singular_values, components = np.linalg.svd(known.points, full_matrices=False)
    components *= np.sign(components[np.arange(6), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    scores = collect_sorted_by_user(
        segmentation.principal_component_scores(spark, known.shop)
    )
    assert scores == pytest.approx(known.points @ components.T, abs=1e-7)

    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    variance_rows = enumerate(
        zip(variance_ratios.tolist(), np.cumsum(variance_ratios).tolist()), start=1
    )
    expected = [
        (i, ratio, cumulative, cumulative - ratio <= 0.95)
        for i, (ratio, cumulative) in variance_rows
    ]
    assert_same_rows(
        segmentation.principal_component_variance(spark, known.shop), expected
    )

    num_selected = sum(selected for *_, selected in expected)
    component_counts, labels = collect_sorted_by_user(
        segmentation.segment_on_components(spark, known.shop)
    ).T
    assert set(component_counts) == {num_selected}
    assert_good_clusters(scores[:, :num_selected], labels, known.features[:, 0])

    cell_counts = Counter(zip(known.labels.tolist(), labels.tolist()))
    ari = rand_index(
        np.array(
            [[cell_counts[row, column] for column in range(4)] for row in range(4)]
        )
    )
    contingency_rows = [(*cell, count, ari) for cell, count in cell_counts.items()]
    assert_same_rows(
        segmentation.cluster_agreement(spark, known.shop), contingency_rows
    )


@pytest.mark.parametrize(
    "labels, index",
    [
        ([(0, 5), (0, 5), (1, 2)], 1),
        ([(0, 0), (0, 1), (1, 0), (1, 1)], -0.5),
        ([(0, 0)] * 3, 1),
        ([(0, 1)], 1),
    ],
)
def test_adjusted_rand_index_edge_cases(spark, labels, index):
    agreement_df = clustering.compare_clusterings(
        create_local_dataframe(spark, labels, "a int, b int"), "a", "b"
    )
    assert agreement_df.first().ari == pytest.approx(index)


def test_stability_compares_independent_refits_with_original_segments(spark, known):
    report = sorted(segmentation.cluster_stability(spark, known.shop).collect())
    contingency_tables = [np.reshape(row.cell_counts, (4, 4)) for row in report]
    ari_scores = list(map(rand_index, contingency_tables))
    assert [row.round_no for row in report] == list(range(1, 9))
    assert len({table.tobytes() for table in contingency_tables}) == 8
    for row, table, ari in zip(report, contingency_tables, ari_scores):
        assert row.sample_size == table.sum() == len(known.ids) * 4 // 5
        assert all(table.sum(axis=1) <= np.bincount(known.labels))
        assert (row.ari, row.mean_ari, row.std_ari) == pytest.approx(
            (ari, np.mean(ari_scores), np.std(ari_scores))
        )


def test_refits_recover_synthetic_clusters_in_every_sample(spark):
    rng = np.random.default_rng(4)
    rows = [
        (user, 100 - 30 * (user % 4) + rng.normal(), 50 * (user % 2) + rng.normal())
        for user in range(200)
    ]
    feature_space = segments.FeatureSpace.of(
        create_local_dataframe(
            spark, rows, "user_id bigint, total_orders double, spend double"
        )
    )
    refits = clustering.refit_on_samples(
        feature_space.points(), 200, 4, 150, 2, "total_orders"
    ).collect()
    assert len(refits) == 300 and all(
        row.cluster == row.refit == row.user_id % 4 for row in refits
    )


def test_rules_are_mined_within_each_segment(spark, known, tmp_path):
    stale_partition = tmp_path / "rules_by_cluster.csv" / "cluster=9"
    stale_partition.mkdir(parents=True)
    values_sql = ", ".join(map(str, zip(known.ids, known.labels.tolist())))
    query = mining_sql.rules_by_label_sql(
        "cluster", f"SELECT * FROM (VALUES {values_sql}) labels(user_id, cluster)"
    )
    rows = assert_matches_sql(
        mining.rules_by_cluster(spark, known.shop, str(tmp_path)), query, known.shop
    )
    exported_counts = {
        path.name: len(read_export(path))
        for path in stale_partition.parent.glob("cluster=*")
    }
    assert exported_counts == Counter(f"cluster={cluster}" for cluster, *_ in rows)

    lifts = {
        cluster: [row[-1] for row in rows if row[0] == cluster]
        for cluster in {row[0] for row in rows}
    }
    ranked_clusters = enumerate(
        sorted(lifts, key=lambda cluster: -np.mean(lifts[cluster])), start=1
    )
    report_df = mining.cluster_rule_report(spark, known.shop).select(
        "rank", "cluster", "num_rules"
    )
    assert_same_rows(
        report_df,
        [(rank, cluster, len(lifts[cluster])) for rank, cluster in ranked_clusters],
    )


def test_model_is_saved_and_reproduces_cluster_assignments(spark, small_shop, tmp_path):
    segmentation.segment_customers(spark, small_shop, str(tmp_path))
    result = segmentation.build_segments(
        spark, small_shop, str(tmp_path), clusters=3, use_prices=False
    )
    stored_df = CUSTOMER_SEGMENTS.read(spark, str(tmp_path))
    assert_same_rows(result.assign(stored_df.drop("cluster")), collect_rows(stored_df))
    model = json.loads((tmp_path / segmentation.SEGMENT_MODEL_FILE).read_text())
    assert model["features"] == list(FEATURES[:5]) and np.shape(model["centres"]) == (
        3,
        5,
    )
    assert model["means"][0] == pytest.approx(
        stored_df.agg(F.avg("total_orders")).first()[0]
    )


def test_segmentation_raises_on_missing_order_lines(spark, tmp_path):
    with pytest.raises(MissingInputError, match="priced_lines"):
        segmentation.segment_customers(spark, str(tmp_path))


def write_shop_with_basket_sizes(data_dir, sizes: list[int]) -> str:
    lines = [
        (user, product) for user, size in enumerate(sizes) for product in range(size)
    ]
    return write_source_tables(
        data_dir,
        order_products=lines,
        grocery_orders=[(user, user) for user in range(len(sizes))],
    )


@pytest.mark.parametrize(
    "sizes, labels",
    [
        ([3], [0]),
        ([2] * 6, [0] * 6),
        ([1, 5, 1], [0, 1, 0]),
        ([1] * 300 + [2, 3, 900], [0] * 300 + [1, 2, 3]),
    ],
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, sizes, labels
):
    data_dir = write_shop_with_basket_sizes(tmp_path, sizes)
    cluster_sizes = Counter(labels)
    scores = [
        None if len(cluster_sizes) == 1 else float(cluster_sizes[label] > 1)
        for label in labels
    ]
    assert_same_rows(
        segmentation.cluster_silhouette(spark, data_dir),
        zip(range(len(sizes)), labels, scores),
    )
    exact_fit_df = segmentation.elbow_curve(spark, data_dir).selectExpr(
        "k", "inertia < 1e-12"
    )
    assert_same_rows(
        exact_fit_df,
        [(k, k == len(cluster_sizes)) for k in range(2, len(cluster_sizes) + 1)],
    )


def test_zero_variance_features_have_no_principal_components(spark, tmp_path):
    data_dir = write_shop_with_basket_sizes(tmp_path, [2] * 4)
    assert segmentation.principal_component_variance(spark, data_dir).isEmpty()
    assert segmentation.cluster_stability(spark, data_dir).isEmpty()
    assert not collect_sorted_by_user(
        segmentation.principal_component_scores(spark, data_dir)
    ).any()
    assert not collect_sorted_by_user(
        segmentation.segment_on_components(spark, data_dir)
    ).any()


@pytest.mark.parametrize(
    "job",
    [
        segmentation.segment_customers,
        segmentation.elbow_curve,
        segmentation.cluster_silhouette,
        segmentation.cluster_profiles,
        segmentation.segment_strategy,
        segmentation.principal_component_scores,
        segmentation.cluster_agreement,
        mining.rules_by_cluster,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []
