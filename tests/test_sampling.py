"""Tests that samples are exact in size, deterministic and uniform, and give results consistent with the full data."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, read_export, collect_rows
from tillroll.functions.draws import uniform
from tillroll.operators import sampling
from tillroll.operators.rules import METRIC_COLUMNS, SIDE_COLUMNS
from tillroll.plans import baskets, mining


def is_within_sampling_error(
    sample_rate: float, true_rate: float, sample_size: int
) -> bool:
    return abs(sample_rate - true_rate) <= 5 * math.sqrt(
        true_rate * (1 - true_rate) / sample_size
    )


def compute_support(all_baskets: list[set], itemset: list[str]) -> float:
    return sum(basket.issuperset(itemset) for basket in all_baskets) / len(all_baskets)


def collect_baskets(spark, data_dir: str, top_names: int) -> list[set]:
    return [
        set(items)
        for _, items in collect_rows(baskets.build_baskets(spark, data_dir, top_names))
    ]


@pytest.mark.parametrize("size", [0, 1, 700, 4999, 5000, 9000])
def test_sample_selects_rows_with_smallest_random_values(spark, size):
    df = spark.range(5000)
    expected = collect_rows(df.orderBy(uniform("id")).limit(size))
    assert_same_rows(
        sampling.sample_exactly(df.orderBy(F.desc("id")).repartition(3), "id", size),
        expected,
    )


def test_sample_is_exact_with_insufficient_headroom(spark, monkeypatch):
    monkeypatch.setattr(sampling, "HEADROOM", 0.02)
    df = spark.range(5000)
    assert_same_rows(
        sampling.sample_exactly(df, "id", 2000),
        collect_rows(df.orderBy(uniform("id")).limit(2000)),
    )


@pytest.mark.parametrize("estimate", [1, 5000, 10**9])
@pytest.mark.parametrize("size", [700, 9000])
def test_sample_is_independent_of_row_count_estimate(spark, size, estimate):
    df = spark.range(5000)
    expected = collect_rows(df.orderBy(uniform("id")).limit(size))
    assert_same_rows(
        sampling.sample_exactly(df, "id", size, estimate=estimate), expected
    )


def test_total_above_actual_row_count_raises(spark):
    with pytest.raises(ValueError, match="fewer rows"):
        sampling.sample_exactly(spark.range(3), "id", 5, total=10)


def test_different_seeds_produce_independent_samples(spark):
    first, second = (
        set(collect_rows(sampling.sample_exactly(spark.range(8000), "id", 2000, seed)))
        for seed in (1, 2)
    )
    assert is_within_sampling_error(len(first & second) / 2000, 0.25, 2000)


def test_sampled_baskets_are_complete_and_representative(spark, medium_shop):
    all_baskets = dict(collect_rows(baskets.build_baskets(spark, medium_shop)))
    sample = collect_rows(baskets.sample_baskets(spark, medium_shop))
    assert len(sample) == len(dict(sample)) == 5000
    assert all(all_baskets[order_id] == items for order_id, items in sample)

    median_order_id = sorted(all_baskets)[len(all_baskets) // 2]
    assert is_within_sampling_error(
        sum(order_id < median_order_id for order_id, _ in sample) / 5000, 0.5, 5000
    )
    sample_counts = Counter(item for _, items in sample for item in items)
    for item, count in Counter(
        item for items in all_baskets.values() for item in items
    ).most_common(50):
        assert is_within_sampling_error(
            sample_counts[item] / 5000, count / len(all_baskets), 5000
        )


def test_sampled_itemsets_approximate_true_support(spark, medium_shop, tmp_path):
    sampled_itemsets = mining.sampled_itemsets(
        spark, medium_shop, str(tmp_path)
    ).collect()
    all_baskets = collect_baskets(spark, medium_shop, 100)
    for row in sampled_itemsets:
        assert (row.sample_size, row.support) == (
            10_000,
            row.support_count / 10_000,
        ) and row.support_count >= 100
        assert is_within_sampling_error(
            row.support, compute_support(all_baskets, row.itemset), 10_000
        )
    high_support_itemsets = mining.frequent_itemsets(
        spark, medium_shop, top_names=100, min_support=0.02
    ).collect()
    assert {tuple(row.itemset) for row in high_support_itemsets} <= {
        tuple(row.itemset) for row in sampled_itemsets
    }

    records = read_export(tmp_path / "sampled_itemsets.csv")
    exported = [(-float(record["support"]), record["itemset"]) for record in records]
    assert exported == sorted(
        (-row.support, ", ".join(row.itemset)) for row in sampled_itemsets
    )


def test_sampled_rules_include_all_strong_rules_and_report_correct_counts(
    spark, medium_shop, tmp_path, caplog
):
    def get_rule_keys(rules) -> set:
        return {(tuple(rule.antecedents), tuple(rule.consequents)) for rule in rules}

    with caplog.at_level("INFO", "tillroll"):
        sampled = mining.sampled_rules(spark, medium_shop, str(tmp_path)).collect()
    assert f"and {len(sampled)} rules" in caplog.text
    assert len(read_export(tmp_path / "sampled_rules.csv")) == len(sampled)

    all_baskets = collect_baskets(spark, medium_shop, 200)
    for rule in sampled:
        assert rule.support >= 0.01 and rule.confidence >= 0.2
        assert is_within_sampling_error(
            rule.support,
            compute_support(all_baskets, rule.antecedents + rule.consequents),
            5000,
        )
    full = mining.mine_priced_rules(
        spark, medium_shop, None, 200, 0.01, 0.2, min_lift=0
    ).collect()
    strong_rule_keys = get_rule_keys(
        rule for rule in full if rule.support >= 0.02 and rule.confidence >= 0.35
    )
    assert strong_rule_keys and strong_rule_keys <= get_rule_keys(sampled)

    expected = (
        len(all_baskets),
        len(full),
        5000,
        len(sampled),
        len(get_rule_keys(full) & get_rule_keys(sampled)),
    )
    assert_same_rows(mining.sample_vs_full_rules(spark, medium_shop), [expected])


def test_sampled_rules_match_full_rules_when_sample_covers_all_baskets(
    spark, awkward_shop
):
    columns = (*SIDE_COLUMNS, "support_count", *METRIC_COLUMNS)
    full_df = mining.mine_priced_rules(
        spark, awkward_shop, None, 200, 0.01, 0.2, min_lift=0
    )
    assert_same_rows(
        mining.sampled_rules(spark, awkward_shop).select(*columns),
        collect_rows(full_df.select(*columns)),
    )


def test_sampling_handles_empty_input(spark, empty_shop):
    for job in (baskets.sample_baskets, mining.sampled_itemsets, mining.sampled_rules):
        assert job(spark, empty_shop).isEmpty()
    assert_same_rows(mining.sample_vs_full_rules(spark, empty_shop), [(0, 0, 0, 0, 0)])
