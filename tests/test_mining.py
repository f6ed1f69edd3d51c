"""Check itemset and rule mining against brute-force counts, MLlib and hand-computed results."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from tests.shops import EXAMPLE_PRODUCTS
from tests.support import (
    assert_same_rows,
    read_export,
    collect_rows,
    write_source_tables,
)
from tillroll.operators import itemsets, rule_review, rules
from tillroll.operators.itemsets import MinSupport
from tillroll.plans import baskets, ingestion, merchandising, mining
from tillroll.plans.rule_review import import_saved_rules
from tillroll.sources.artifacts import ALL_RULES, BUSINESS_RULES, TOP_RULES_PER_ITEM
from tillroll.sources.files import MissingInputError
from tillroll.sources.scratch import create_local_dataframe

EXAMPLE_PRODUCT_IDS = {
    name: product_id for product_id, (name, *_) in EXAMPLE_PRODUCTS.items()
}


def generate_baskets(seed: int, count: int) -> list[list[int]]:
    """Generate random baskets, a third of which contain most of the same seven-item bundle."""
    rng = random.Random(seed)
    samples = (
        rng.sample(range(16), rng.randint(0, 4))
        + rng.sample(range(7), 6) * (n % 3 == 0)
        for n in range(count)
    )
    return [list(dict.fromkeys(basket)) for basket in samples]


def brute_force_itemset_counts(
    all_baskets: list[list], min_support: float
) -> dict[tuple, int]:
    subsets_by_size = (
        combinations(sorted(basket), size + 1)
        for basket in all_baskets
        for size in range(len(basket))
    )
    counts = Counter(itemset for subsets in subsets_by_size for itemset in subsets)
    min_count = math.ceil(Fraction(str(min_support)) * len(all_baskets))
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize(
    "short_tail, max_size",
    [(10, None), (0, None), (4, None), (10, 3), (0, 4), (10, 2), (10, 1)],
)
def test_itemsets_match_brute_force(spark, monkeypatch, short_tail, max_size):
    monkeypatch.setattr(itemsets, "SHORT_TAIL", short_tail)
    sample_baskets = generate_baskets(seed=short_tail, count=150)
    baskets_df = create_local_dataframe(
        spark, zip(sample_baskets), "items array<bigint>"
    )
    result_df = itemsets.frequent_itemsets(
        baskets_df, MinSupport(0.04), max_size=max_size
    )
    expected = brute_force_itemset_counts(sample_baskets, 0.04)
    assert max(map(len, expected)) >= 6
    assert_same_rows(
        result_df,
        [
            (150, list(s), count)
            for s, count in expected.items()
            if len(s) <= (max_size or 99)
        ],
    )


def test_itemsets_match_brute_force_above_inline_item_limit(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "LISTED_ITEMS", 3)
    sample_baskets = generate_baskets(seed=1, count=150)
    result_df = itemsets.frequent_itemsets(
        create_local_dataframe(spark, zip(sample_baskets), "items array<bigint>"),
        MinSupport(0.13),
    )
    assert_same_rows(
        result_df,
        [
            (150, list(itemset), count)
            for itemset, count in brute_force_itemset_counts(
                sample_baskets, 0.13
            ).items()
        ],
    )


def test_string_items_are_mined_per_group_without_broadcasts(spark, spread_out):
    sizes = {"large": 200, "small": 30, "lone": 1}
    groups = {
        name: [list(map(str, basket)) for basket in generate_baskets(size, size)]
        for name, size in sizes.items()
    }
    rows = [
        (name, basket)
        for name, group_baskets in groups.items()
        for basket in group_baskets
    ]
    baskets_df = create_local_dataframe(spark, rows, "shop string, items array<string>")
    expected = [
        (name, len(group_baskets), list(itemset), count)
        for name, group_baskets in groups.items()
        for itemset, count in brute_force_itemset_counts(group_baskets, 0.1).items()
    ]
    assert_same_rows(
        itemsets.frequent_itemsets(baskets_df, MinSupport(0.1), by=["shop"]), expected
    )


def test_basket_with_entire_catalog_increments_every_count(spark):
    sample_baskets = generate_baskets(seed=5, count=99)
    baskets_df = create_local_dataframe(
        spark, zip([*sample_baskets, list(range(30_000))]), "items array<bigint>"
    )
    expected = [
        (100, list(itemset), count + 1)
        for itemset, count in brute_force_itemset_counts(sample_baskets, 0.09).items()
    ]
    assert_same_rows(itemsets.frequent_itemsets(baskets_df, MinSupport(0.1)), expected)


def test_itemsets_match_mllib_fpgrowth(spark, medium_shop):
    model = FPGrowth(itemsCol="item_names", minSupport=0.002).fit(
        baskets.build_baskets(spark, medium_shop)
    )
    expected = collect_rows(model.freqItemsets.selectExpr("sort_array(items)", "freq"))
    assert_same_rows(
        mining.frequent_itemsets(spark, medium_shop).select("itemset", "support_count"),
        expected,
    )


def test_derive_rules_returns_all_splits_meeting_thresholds(spark):
    counts = brute_force_itemset_counts(generate_baskets(seed=2, count=60), 0.2)
    rows = [(60, list(itemset), count) for itemset, count in counts.items()]
    itemsets_df = create_local_dataframe(
        spark, rows, "basket_count bigint, itemset array<bigint>, support_count bigint"
    )
    expected = []
    for itemset, count in counts.items():
        for left in (
            subset
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        ):
            right = tuple(item for item in itemset if item not in left)
            confidence = Fraction(count, counts[left])
            lift = confidence * 60 / counts[right]
            if confidence >= Fraction(3, 5) and lift >= 2:
                expected.append(
                    (list(left), list(right), float(confidence), float(lift))
                )
    assert any(len(right) > 1 for _, right, *_ in expected)
    assert_same_rows(
        rules.derive_rules(itemsets_df, 0.6, 2).select(
            *rules.SIDE_COLUMNS, "confidence", "lift"
        ),
        expected,
    )


def test_rejects_out_of_range_min_support():
    with pytest.raises(ValueError, match="between 0 and 1"):
        MinSupport(2)


def test_min_count_rounds_up_or_down_depending_on_job(spark, corner_shop):
    assert mining.frequent_itemsets(spark, corner_shop, min_support=0.25).count() == 6
    assert mining.min_count_itemsets(spark, corner_shop, min_support=0.25).count() == 14


def test_baskets_exclude_orders_without_top_products(spark, corner_shop):
    assert sorted(
        row.order_id for row in baskets.build_baskets(spark, corner_shop, 3).collect()
    ) == [*range(1, 7), 9]


def test_example_rules_match_hand_computed_results(spark, corner_shop, tmp_path):
    rules_df = mining.mine_priced_rules(
        spark, corner_shop, str(tmp_path), min_support=0.2
    )
    assert Counter(len(rule.consequents) for rule in rules_df.collect()) == {
        1: 15,
        2: 3,
    }

    exported = read_export(tmp_path / "business_rules.csv")
    pairs = [
        (
            EXAMPLE_PRODUCT_IDS[rule["antecedent"]],
            EXAMPLE_PRODUCT_IDS[rule["consequent"]],
        )
        for rule in exported
    ]
    assert pairs == [
        (3, 1),
        (1, 3),
        (3, 4),
        (4, 3),
        (5, 3),
        (3, 5),
        (4, 1),
        (1, 4),
        (5, 4),
        (4, 5),
    ]
    revenues = [float(rule["expected_revenue"]) for rule in exported]
    assert revenues == pytest.approx([1.5, 1.5, 1.4, 1.4, 1.2, 1.2, 1.2, 1.2, 1.0, 1.0])

    pareto_front = rule_review.compute_pareto_front(rules_df).collect()
    assert sorted(
        [EXAMPLE_PRODUCT_IDS[name] for name in rule.antecedents]
        for rule in pareto_front
    ) == [[2], [3, 4]]
    assert rule_review.flag_redundant(rules_df).filter("is_redundant").count() == 6

    lookup_pairs = [("Banana", "Organic Whole Milk"), ("Soda", "Banana")]
    lookup_df = create_local_dataframe(
        spark, lookup_pairs, "antecedent string, consequent string"
    )
    assert_same_rows(
        rules.rules_for_pairs(BUSINESS_RULES.read(spark, tmp_path), lookup_df).select(
            "rule_rank"
        ),
        [(8,)],
    )


def test_stored_rules_round_trip_and_are_overwritten_on_rerun(
    spark, awkward_shop, tmp_path
):
    lines_dir = str(tmp_path / "lines")
    rules_dir = str(tmp_path / "rules")
    with pytest.raises(MissingInputError, match="priced_lines.*'enrich'"):
        mining.mine_priced_rules(spark, lines_dir, rules_dir)
    ingestion.enrich_order_lines(spark, awkward_shop, lines_dir)

    mining.mine_priced_rules(spark, lines_dir, rules_dir, min_confidence=0, min_lift=0)
    rules_df = mining.mine_priced_rules(spark, lines_dir, rules_dir)
    assert_same_rows(
        ALL_RULES.read(spark, rules_dir).select(*rules_df.columns),
        collect_rows(rules_df),
    )
    assert_same_rows(
        BUSINESS_RULES.read(spark, rules_dir),
        collect_rows(merchandising.business_rules(spark, awkward_shop)),
    )
    columns = (*rules.SIDE_COLUMNS, *rules.METRIC_COLUMNS)
    assert_same_rows(
        import_saved_rules(spark, rules_dir).select(*columns),
        collect_rows(rules_df.select(*columns)),
    )
    top_rules_df = merchandising.top_rules_per_item(
        spark, awkward_shop, rules_dir=rules_dir
    )
    assert_same_rows(
        TOP_RULES_PER_ITEM.read(spark, rules_dir), collect_rows(top_rules_df)
    )


def test_explicit_priced_lines_path_overrides_source_tables(
    spark, corner_shop, tmp_path
):
    ingestion.enrich_order_lines(spark, corner_shop, write_source_tables(tmp_path))
    assert baskets.build_baskets(spark, str(tmp_path)).isEmpty()
    assert (
        baskets.build_baskets(spark, str(tmp_path / "priced_lines.parquet")).count()
        == 10
    )


def test_published_itemsets_are_reused_without_recomputation(
    spark, awkward_shop, empty_shop, tmp_path
):
    with pytest.raises(MissingInputError, match="frequent_itemsets"):
        mining.support_by_itemset_size(spark, awkward_shop, itemsets_dir=str(tmp_path))
    stats_by_size = {
        row[0]: row
        for row in collect_rows(mining.support_by_itemset_size(spark, awkward_shop))
    }
    itemset_rows = collect_rows(mining.frequent_itemsets(spark, awkward_shop))
    expected = [
        (itemset, len(itemset), *metrics, *stats_by_size[len(itemset)][1:])
        for itemset, *metrics in itemset_rows
    ]
    assert_same_rows(
        mining.publish_itemsets(spark, awkward_shop, str(tmp_path)), expected
    )
    assert_same_rows(
        mining.support_by_itemset_size(spark, "unused", itemsets_dir=str(tmp_path)),
        stats_by_size.values(),
    )
    assert mining.publish_itemsets(spark, empty_shop, str(tmp_path)).isEmpty()
