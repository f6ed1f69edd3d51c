"""Check jobs against hand-computed values and plain Python reference implementations, without SQL."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    collect_rows,
    write_source_tables,
    write_table,
)
from tillroll.plans import (
    customers,
    ingestion,
    merchandising,
    mining,
    rule_review,
    validation,
)
from tillroll.streaming import jobs


@pytest.fixture(scope="module")
def shop(awkward_shop):
    return by_hand.ShopData(awkward_shop)


def validated_rules(train: list[set]) -> list[by_hand.Rule]:
    supports = by_hand.compute_supports(train, "0.003")
    rules = by_hand.generate_rules(train, "0.003", "0.2", "1.2")
    return [
        rule
        for rule in rules
        if sum(supports[name,] for name in rule.right) / len(rule.right)
        < Fraction(1, 10)
    ]


@pytest.mark.parametrize("folder", ["awkward_shop", "medium_shop"])
def test_hit_rates_match_leave_one_out_evaluation(spark, request, folder):
    folder = request.getfixturevalue(folder)
    train, holdout = by_hand.ShopData(folder).split()
    ranked = sorted(
        validated_rules(train),
        key=lambda rule: (-rule.confidence, -rule.lift, rule.right),
    )
    pairs = [rule.names for rule in ranked if len(rule.names) == 2]
    trials = []
    for basket in holdout:
        for target in basket if len(basket) > 1 else ():
            cart = basket - {target}
            trials.append(
                (
                    target,
                    list(
                        dict.fromkeys(
                            rhs for lhs, rhs in pairs if lhs in cart and rhs not in cart
                        )
                    ),
                )
            )
    covered = sum(bool(suggestions) for _, suggestions in trials)
    hits = {
        k: sum(target in suggestions[:k] for target, suggestions in trials)
        for k in range(1, 6)
    }
    assert 0 < hits[1] < hits[5] < covered < len(trials)
    expected = [
        (k, len(trials), covered, count, count / len(trials))
        for k, count in hits.items()
    ]
    assert_same_rows(validation.next_item_hit_rate(spark, folder), expected)


def test_validated_rules_report_holdout_support(spark, awkward_shop, shop):
    (train, holdout), expected = shop.split(), []
    for rule in validated_rules(train):
        holdout_support = sum(
            basket.issuperset(rule.names) for basket in holdout
        ) / len(holdout)
        expected.append(
            (
                list(rule.left),
                list(rule.right),
                holdout_support,
                abs(rule.support - holdout_support),
            )
        )
    result_df = validation.holdout_validated_rules(spark, awkward_shop)
    assert_same_rows(
        result_df.select("antecedents", "consequents", "val_support", "support_gap"),
        expected,
    )


def test_explain_rules_formats_rules_as_sentences(spark, awkward_shop, shop):
    def format_metric(value: Fraction) -> str:
        return "{}.{:02d}".format(
            *divmod(math.floor(value * 100 + Fraction(1, 2)), 100)
        )

    expected = []
    for rule in validated_rules(shop.split()[0]):
        left = ", ".join(rule.left)
        right = ", ".join(rule.right)
        confidence = format_metric(rule.confidence)
        lift = format_metric(rule.lift)
        sentence = f"If a customer buys [{left}], they are likely to buy [{right}] (confidence={confidence}, lift={lift})"
        lift_sentence = f"When customers buy {left}, they are {lift}× more likely to buy {right} (confidence={confidence})."
        expected.append((list(rule.left), list(rule.right), sentence, lift_sentence))
    assert expected
    assert_same_rows(validation.explain_rules(spark, awkward_shop), expected)


def test_interest_metrics_match_formulas(spark, awkward_shop, shop):
    expected = []
    for left, right, p_joint, p_left, p_right in by_hand.generate_rules(
        list(shop.baskets.values()), "0.002", "0.1", "1"
    ):
        conviction = (
            math.inf if p_joint == p_left else (1 - p_right) / (1 - p_joint / p_left)
        )
        jaccard = p_joint / (p_left + p_right - p_joint)
        kulczynski = (p_joint / p_left + p_joint / p_right) / 2
        metrics = (
            p_left,
            p_right,
            p_joint - p_left * p_right,
            conviction,
            jaccard,
            kulczynski,
        )
        expected.append(
            (
                list(left),
                list(right),
                ", ".join(left),
                ", ".join(right),
                *map(float, metrics),
            )
        )
    assert_same_rows(mining.rule_interest_metrics(spark, awkward_shop), expected)


def test_business_rules_rank_by_revenue(spark, awkward_shop, shop):
    def is_cross_sell(rule: by_hand.Rule) -> bool:
        shorter_name, longer_name = sorted(map(str.lower, rule.names[:2]), key=len)
        return len(rule.names) == 2 and shorter_name not in longer_name

    def compute_revenue(rule: by_hand.Rule) -> Fraction:
        return rule.support * sum(map(shop.name_cents, rule.names)) / 100

    rules = filter(
        is_cross_sell,
        by_hand.generate_rules(list(shop.baskets.values()), "0.002", "0.1", "1"),
    )
    ranked = sorted(
        rules,
        key=lambda rule: (
            -compute_revenue(rule),
            -rule.lift,
            -rule.confidence,
            rule.names,
        ),
    )
    result_df = merchandising.business_rules(spark, awkward_shop).drop(
        "support", "confidence", "lift", "rule_utility"
    )
    assert_same_rows(
        result_df,
        [
            (*rule.names, rank, float(compute_revenue(rule)))
            for rank, rule in enumerate(ranked, 1)
        ],
    )


def test_support_sweep_matches_mining_at_each_threshold(spark, awkward_shop, shop):
    baskets = list(shop.baskets.values())
    expected = [
        (
            float(threshold),
            len(by_hand.compute_supports(baskets, threshold)),
            len(by_hand.generate_rules(baskets, threshold, "0.2", "0")),
        )
        for threshold in ("0.001", "0.002", "0.003", "0.005")
    ]
    assert_same_rows(mining.support_sweep(spark, awkward_shop), expected)


def test_rules_are_ranked_by_each_of_five_scores(spark, tmp_path):
    rules = [
        (1, "['a']", "['b']", 0.1, 0.5, 2.0),
        (2, "frozenset({'c', 'a', 'a'})", "['b', 'd']", 0.2, 0.25, 8.0),
        (3, "['a']", "['b']", 0.1, 0.5, 2.0),
        (4, "['cut", "['b']", 0.9, 0.9, 90.0),
        (5, "['a']", "['b']", 0.9, None, 90.0),
    ]
    rankings = {
        "rule_score": [(2, 2.0), (1, 1.0), (3, 1.0)],
        "stability_score": [(1, 0.05), (2, 0.05), (3, 0.05)],
        "explainability": [(1, 0.5), (3, 0.5), (2, 0.25)],
        "novelty": [(2, 6.4), (1, 1.8), (3, 1.8)],
        "quality_index": [(2, 0.7), (1, 0.4), (3, 0.4)],
    }
    result_df = rule_review.top_scored_rules(
        spark, write_source_tables(tmp_path, saved_rules=rules)
    )
    expected = [
        (name, rank, *entry)
        for name, ranking in rankings.items()
        for rank, entry in enumerate(ranking, 1)
    ]
    assert_same_rows(
        result_df.select("score_name", "rank", "rule_id", "score"), expected
    )


def test_input_quality_report_counts_violations(spark, awkward_shop, shop):
    def get_column(table: str, name: str) -> list:
        return [row[name] for row in shop.tables[table]]

    def count_orphans(table: str, key_column: str, valid_keys) -> tuple[int, int]:
        valid_keys = set(valid_keys) - {None}
        return len(shop.tables[table]), sum(
            value not in valid_keys for value in get_column(table, key_column)
        )

    prices_by_name = defaultdict(set)
    lines = [tuple(line.values()) for line in shop.tables["order_products"]]
    for product_id, name in shop.names.items():
        if name is not None:
            prices_by_name[name] |= {shop.prices.get(product_id)} - {None}
    checks = {
        "line_without_order": count_orphans(
            "order_products", "order_id", get_column("grocery_orders", "order_id")
        ),
        "line_without_product": count_orphans(
            "order_products", "product_id", shop.names
        ),
        "line_without_price": count_orphans(
            "order_products", "product_id", shop.prices
        ),
        "repeated_line": (len(lines), len(lines) - len(set(lines))),
        "order_without_lines": count_orphans(
            "grocery_orders", "order_id", get_column("order_products", "order_id")
        ),
        "order_without_user": count_orphans(
            "grocery_orders", "user_id", get_column("grocery_orders", "user_id")
        ),
        "product_without_aisle": count_orphans(
            "products", "aisle_id", get_column("aisles", "aisle_id")
        ),
        "product_without_department": count_orphans(
            "products", "department_id", get_column("departments", "department_id")
        ),
        "name_with_several_prices": (
            len(prices_by_name),
            sum(len(prices) > 1 for prices in prices_by_name.values()),
        ),
    }
    expected = [(name, *counts) for name, counts in checks.items()]
    assert_same_rows(ingestion.input_quality_report(spark, awkward_shop), expected)


def test_order_gap_std_is_numerically_stable_for_large_values(spark, tmp_path):
    gaps = {
        1: [1e9, 1e9 + 1, 1e9 + 2],
        2: [-1e12, -1e12 - 2, -1e12 - 4],
        3: [3.0, 6.0, 9.0],
        4: [0.0, 500.0, 1000.0],
    }
    orders = [
        (10 * user + n, user, n, 0, 0, gap)
        for user, user_gaps in gaps.items()
        for n, gap in enumerate(user_gaps)
    ]
    lines = [(order[0], 1) for order in orders]
    folder = write_source_tables(
        tmp_path / "shop", grocery_orders=orders, order_products=lines
    )
    write_table(tmp_path / "arrivals" / "0.parquet", "order_products", lines)
    stream = jobs.stream_customer_features(
        spark, folder, str(tmp_path / "arrivals"), str(tmp_path / "output")
    )
    for features_df in (customers.customer_features(spark, folder), stream.finish()):
        assert dict(
            collect_rows(features_df.select("user_id", "order_gap_std"))
        ) == pytest.approx({1: 1, 2: 2, 3: 3, 4: 500})
