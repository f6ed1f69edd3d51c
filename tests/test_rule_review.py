"""Tests for rule review edge cases that the generated datasets do not cover."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, write_source_tables
from tillroll.operators import consensus, joins, rule_review, scenarios
from tillroll.plans import rule_review as review_jobs
from tillroll.sources import scratch
from tillroll.sources.schemas import SOURCE_TABLES, to_ddl
from tillroll.sources.scratch import create_local_dataframe


def create_rule_metrics_df(spark, metrics: list[tuple]):
    rows = [(rule_id, *row, 2) for rule_id, row in enumerate(metrics)]
    return create_local_dataframe(
        spark,
        rows,
        "rule_id bigint, support double, confidence double, lift double, rule_length int",
    )


@pytest.mark.parametrize(
    "prefer, beats", [("specific", set.__gt__), ("general", set.__lt__)]
)
def test_redundancy_flags_match_pairwise_comparison(spark, spread_out, prefer, beats):
    rng = random.Random(5)
    rules = [
        (
            sorted(rng.sample("abcdef", rng.randint(1, 5))),
            [rng.choice("xxy")],
            rng.randint(1, 6) / 10,
        )
        for _ in range(120)
    ]
    rules_df = create_local_dataframe(
        spark,
        rules,
        "antecedents array<string>, consequents array<string>, confidence double",
    )

    def is_redundant(lhs: list, rhs: list, confidence: float) -> bool:
        return any(
            beats(set(other[0]), set(lhs))
            and other[1] == rhs
            and other[2] >= confidence
            for other in rules
        )

    assert_same_rows(
        rule_review.flag_redundant(rules_df, prefer),
        [(*rule, is_redundant(*rule)) for rule in rules],
    )


def test_pareto_front_matches_pairwise_comparison(spark, spread_out):
    rng = random.Random(6)
    metrics = [
        (0.1, step / 40, float(45 - step - rng.randint(0, 4)))
        for step in rng.choices(range(40), k=300)
    ]
    expected = [
        row
        for row in metrics
        if not any(o[1] >= row[1] and o[2] >= row[2] and o != row for o in metrics)
    ]
    assert len(expected) > len(set(expected)) > 10
    assert_same_rows(
        rule_review.compute_pareto_front(create_rule_metrics_df(spark, metrics)).drop(
            "rule_id", "rule_length"
        ),
        expected,
    )


@pytest.mark.parametrize("bucket_width", [0.002, 0.5, 1000])
def test_consensus_matches_full_ranking_for_any_bucket_width(
    spark, spread_out, monkeypatch, bucket_width
):
    monkeypatch.setattr(consensus, "BUCKET_WIDTH", bucket_width)
    rng = random.Random(8)
    edge_values = [
        None,
        0.0,
        -0.0,
        0.5,
        0.5,
        1e-9,
        1e308,
        -1e308,
        float("inf"),
        float("-inf"),
    ]
    metrics = [
        [rng.choice([rng.choice(edge_values), rng.gauss(1, 2)]) for _ in "abc"]
        for _ in range(300)
    ]

    def compute_mean_rank(value: float, column: tuple) -> float:
        return (
            sum(other is not None and other > value for other in column)
            + (column.count(value) + 1) / 2
        )

    columns = list(zip(*metrics))
    ranks_by_rule = [
        [compute_mean_rank(*pair) for pair in zip(row, columns) if pair[0] is not None]
        for row in metrics
    ]
    top_rules = sorted(
        (sum(ranks) / len(ranks), rule_id)
        for rule_id, ranks in enumerate(ranks_by_rule)
        if ranks
    )[:12]
    rows = [(rule_id, *row) for rule_id, row in enumerate([*metrics, [None] * 3])]
    rules_df = create_local_dataframe(
        spark, rows, "rule_id int, a double, b double, c double"
    )
    actual_df = consensus.top_rules_by_consensus(rules_df, 12, ["a", "b", "c"])
    assert_same_rows(
        actual_df,
        [
            (rule_id, score, rank)
            for rank, (score, rule_id) in enumerate(top_rules, start=1)
        ],
    )


def test_sweet_spot_includes_rules_at_mean_confidence(spark):
    assert (
        rule_review.select_sweet_spot_rules(
            create_rule_metrics_df(spark, [(0.1, 0.1, 2.0)] * 3)
        ).count()
        == 3
    )


def test_quantile_threshold_is_inclusive(spark):
    rules_df = create_rule_metrics_df(
        spark, [(0.1, step / 100, step / 100) for step in range(21)]
    )
    high_impact_df = rule_review.select_high_impact_rules(rules_df).select(
        "rule_id", "passes_q90", "passes_q85"
    )
    assert_same_rows(
        high_impact_df,
        [(17, False, True), (18, True, True), (19, True, True), (20, True, True)],
    )


@pytest.mark.parametrize(
    "supports, bins",
    [
        ([0.3] * 4, [(1, 0.3, 0.3, 4)]),
        ([0.1] * 5 + [0.6], [(1, 0.1, 0.6, 6)]),
        ([0.0, 1.0], [(1, 0.0, 0.2, 1), (5, 0.8, 1.0, 1)]),
    ],
)
def test_support_binning_merges_duplicate_edges_and_skips_empty_bins_without_renumbering(
    spark, supports, bins
):
    rules_df = create_rule_metrics_df(
        spark, [(support, 0.5, 2.0) for support in supports]
    )
    assert_same_rows(
        rule_review.summarize_quality_by_support(rules_df),
        [(*row, 0.5, 2.0) for row in bins],
    )


def test_rules_cross_join_scenarios_with_defaults_for_missing_values(spark, spread_out):
    rule_rows = [("a", 4.0, 0.5), ("b", 0.0, 0.0)]
    rules_df = create_local_dataframe(
        spark, rule_rows, "rule string, rule_utility double, expected_revenue double"
    )
    scenario_rows = [(0, 2**31 - 1, 200, -50, 1, 0), *zip(range(1, 40))]
    scenarios_df = create_local_dataframe(
        spark, scenario_rows, to_ddl(SOURCE_TABLES["promo_scenarios"])
    )
    zero_rows = [("b", scenario_id, 0.0) for scenario_id in range(40)]
    assert_same_rows(
        scenarios.project_revenue(rules_df, scenarios_df).select(
            "rule", "scenario_id", "monthly_gain"
        ),
        [
            ("a", 0, 2.0**31 - 1),
            *(("a", scenario_id, 2500.0) for scenario_id in range(1, 40)),
            *zero_rows,
        ],
    )
    assert_same_rows(
        scenarios.estimate_promotion_impact(rules_df, scenarios_df).select(
            "rule", "scenario_id", "targeted_roi"
        ),
        [
            ("a", 0, 2.0),
            *(("a", scenario_id, -800.0) for scenario_id in range(1, 40)),
            *zero_rows,
        ],
    )


@pytest.fixture
def repetitive_rules(tmp_path, configure, monkeypatch):
    """Write 820 rules (40 redundant) that are far smaller on disk than in memory, and fail on oversized broadcasts."""
    max_broadcast_bytes = 2**17
    names = [f"{i:02} {'tea ' * 100}" for i in range(40)]
    configure({joins.BROADCAST_LIMIT_SETTING: max_broadcast_bytes})

    def broadcast_with_size_check(df, original_broadcast=F.broadcast):
        assert df.toArrow().nbytes <= max_broadcast_bytes
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_with_size_check)
    antecedents = [*combinations(names, 1), *combinations(names, 2)]
    rules = [
        (rule_id, str(list(items)), "['milk']", 0.1, 0.5, 2.0)
        for rule_id, items in enumerate(antecedents)
    ]
    return write_source_tables(tmp_path / "shop", saved_rules=rules)


def test_pruning_highly_compressed_rules_avoids_oversized_broadcast(
    spark, repetitive_rules
):
    assert_same_rows(
        review_jobs.pruned_rules(spark, repetitive_rules).select("rule_id"),
        zip(range(40, 820)),
    )


def test_redundancy_counts_skip_subset_join_for_short_rules(
    spark, repetitive_rules, monkeypatch
):
    monkeypatch.delattr(rule_review, "join_subsets")
    assert_same_rows(
        review_jobs.redundancy_counts(spark, repetitive_rules),
        [(True, 40), (False, 780)],
    )


def test_flagging_highly_compressed_rules_avoids_oversized_broadcast(
    spark, repetitive_rules
):
    flagged_df = review_jobs.redundant_rules(spark, repetitive_rules).select(
        "rule_id", "is_redundant"
    )
    assert_same_rows(flagged_df, [(rule_id, rule_id < 40) for rule_id in range(820)])


@pytest.mark.parametrize(
    "prefer, redundant", [("specific", {0, 1, 2}), ("general", {1, 2, 3})]
)
def test_flagging_mixed_length_rules_never_broadcasts(
    spark, tmp_path, monkeypatch, prefer, redundant
):
    staged_dfs, original_store = [], scratch._store

    def record_and_store(df, *args):
        staged_dfs.append(df)
        return original_store(df, *args)

    monkeypatch.setattr(scratch, "_store", record_and_store)
    antecedents = ["a", "ab", "abcde", "abcdef", "z"]
    rules = [
        (rule_id, str(list(items)), "['milk']", 0.1, 0.5, 2.0)
        for rule_id, items in enumerate(antecedents)
    ]
    flagged_df = review_jobs.redundant_rules(
        spark, write_source_tables(tmp_path / "shop", saved_rules=rules), prefer
    )
    assert_same_rows(
        flagged_df.select("rule_id", "is_redundant"),
        [(i, i in redundant) for i in range(5)],
    )
    for df in [*staged_dfs, flagged_df]:
        # Execute first: joins that AQE converts to broadcast joins only appear in the final plan.
        df.collect()
        assert "BroadcastExchange" not in get_physical_plan(df)
