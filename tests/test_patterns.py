"""Check basket anchors, high-utility itemsets and purchase sequences against brute-force search in plain Python."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests import by_hand
from tests.support import assert_same_rows, write_source_tables
from tillroll.operators import sequences, utility
from tillroll.operators.itemsets import MinSupport
from tillroll.plans import patterns


@pytest.mark.parametrize(
    "folder", ["small_shop", "awkward_shop", "tiny_shop", "empty_shop"]
)
def test_basket_anchors_count_baskets_and_co_purchased_products(
    spark, spread_out, request, folder
):
    folder = request.getfixturevalue(folder)
    shop = by_hand.ShopData(folder)
    lines_by_name = defaultdict(list)
    rows = []
    for line in shop.lines:
        lines_by_name[line["name"]].append(line)
    for name, product_lines in lines_by_name.items():
        order_ids = {line["order_id"] for line in product_lines}
        first_item_count = len(
            {
                line["order_id"]
                for line in product_lines
                if line["add_to_cart_order"] == 1
            }
        )
        reorder_flags = [
            line["reordered"] for line in product_lines if line["reordered"] is not None
        ]
        co_purchased = set().union(
            *(shop.baskets[order_id] for order_id in order_ids)
        ) - {name}
        reorder_rate = (
            sum(reorder_flags) / len(reorder_flags) if reorder_flags else None
        )
        rows.append(
            (
                name,
                len(order_ids),
                first_item_count,
                first_item_count / len(order_ids),
                reorder_rate,
                len(co_purchased),
            )
        )
    rows.sort(key=lambda row: (-row[2], row[0]))
    assert_same_rows(
        patterns.basket_anchors(spark, folder),
        [(row[0], n, *row[1:]) for n, row in enumerate(rows, 1)],
    )


def expected_high_utility_itemsets(folder: str) -> list[tuple]:
    shop = by_hand.ShopData(folder)
    utilities_by_order = defaultdict(Counter)
    expected = []
    for line in shop.lines:
        utilities_by_order[line["order_id"]][line["name"]] += max(
            round(shop.prices.get(line["product_id"], 0) * 100), 0
        )
    baskets = list(utilities_by_order.values())
    total_cents = sum(basket.total() for basket in baskets)
    for itemset, basket_indices in by_hand.find_frequent_itemsets(baskets, 5):
        utility_cents = sum(
            baskets[index][name] for index in basket_indices for name in itemset
        )
        if total_cents and Fraction(utility_cents, total_cents) >= Fraction(1, 1000):
            expected.append(
                (
                    list(itemset),
                    len(basket_indices),
                    utility_cents / 100,
                    utility_cents / total_cents,
                )
            )
    return expected


@pytest.mark.parametrize(
    "folder", ["small_shop", "awkward_shop", "tiny_shop", "empty_shop"]
)
def test_high_utility_itemsets_match_brute_force(spark, request, folder):
    if folder == "awkward_shop":
        request.getfixturevalue("spread_out")
    folder = request.getfixturevalue(folder)
    assert_same_rows(
        patterns.high_utility_itemsets(spark, folder),
        expected_high_utility_itemsets(folder),
    )


def test_bulk_orders_are_fully_counted_but_excluded_from_candidate_generation(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(6)
    catalog = range(120)
    tail_sizes = []
    regular_orders = [
        [*rng.sample(catalog[:8], 3), *rng.sample(catalog, 3)] for _ in range(150)
    ]
    bulk_orders = [rng.choices(catalog, k=size) for size in (450, 200, 100, 50)]
    lines = [
        (order_id, product_id)
        for order_id, basket in enumerate(regular_orders + bulk_orders)
        for product_id in basket
    ]
    products = [(product_id, f"name {product_id}") for product_id in catalog]
    prices = [(product_id, rng.randint(0, 900) / 100) for product_id in catalog]
    folder = write_source_tables(
        tmp_path, order_products=lines, products=products, product_prices=prices
    )

    def record_tail_size(branches, descend=utility._descend):
        tail_sizes.append(branches.selectExpr("max(size(tail))").first()[0])
        return descend(branches)

    monkeypatch.setattr(utility, "_descend", record_tail_size)
    expected = expected_high_utility_itemsets(folder)
    assert_same_rows(patterns.high_utility_itemsets(spark, folder), expected)
    assert max(len(itemset) for itemset, *_ in expected) >= 4 and max(tail_sizes) <= 6


def test_finds_high_utility_itemset_whose_subsets_are_below_threshold(spark, tmp_path):
    lines = [
        (order_id, product_id) for order_id in range(5) for product_id in range(4)
    ] + [(9, 4), (9, 5)]
    prices = [*((product_id, 1.0) for product_id in range(4)), (4, 180.0), (5, -50.0)]
    folder = write_source_tables(
        tmp_path,
        order_products=lines,
        products=enumerate("abcdef"),
        product_prices=prices,
    )
    assert_same_rows(
        patterns.high_utility_itemsets(spark, folder, min_share=0.1),
        [(list("abcd"), 5, 20.0, 0.1)],
    )


@pytest.mark.parametrize("local_entries", [10**6, 300])
def test_purchase_sequences_match_brute_force(
    spark, tmp_path, monkeypatch, local_entries
):
    monkeypatch.setattr(sequences, "LOCAL_ENTRIES", local_entries)
    rng = random.Random(5)
    names = [*"abAB", "🌶", "Ａ", "a", None, *(f"rare {n}" for n in range(60))]
    orders = [
        (n, rng.choice([None, *range(70)]), rng.choice([None, *range(9)]))
        for n in range(330)
    ]
    weights = [30, 15, 10, 10, 10, 10, 5, 5, *[1] * 60]
    lines = [
        (rng.randrange(340), product_id)
        for product_id in rng.choices(range(len(names)), weights, k=800)
    ]
    folder = write_source_tables(
        tmp_path, order_products=lines, grocery_orders=orders, products=enumerate(names)
    )

    baskets = defaultdict(set)
    steps_by_itemset = defaultdict(lambda: defaultdict(list))
    for order_id, product_id in lines:
        if order_id < len(orders) and None not in (
            *orders[order_id],
            names[product_id],
        ):
            baskets[orders[order_id][1:]].add(names[product_id])
    keys = sorted(baskets)
    users = {user for user, _ in baskets}
    for itemset, basket_indices in by_hand.find_frequent_itemsets(
        [baskets[key] for key in keys], 5
    ):
        for index in sorted(basket_indices):
            steps_by_itemset[itemset][keys[index][0]].append(keys[index][1])

    def extend_pattern(prefix: list, last_steps: dict):
        for itemset, steps in steps_by_itemset.items():
            suffixes = {
                user: steps[user][bisect_right(steps[user], last) :]
                for user, last in last_steps.items()
            }
            matches = {user: suffix[0] for user, suffix in suffixes.items() if suffix}
            if len(matches) * 10 >= len(users):
                yield [*prefix, list(itemset)], len(prefix) + 1, len(matches), len(
                    matches
                ) / len(users)
                yield from extend_pattern([*prefix, list(itemset)], matches)

    expected = list(extend_pattern([], dict.fromkeys(users, -1)))
    assert max(row[1] for row in expected) >= 3
    assert_same_rows(patterns.purchase_sequences(spark, folder), expected)


@pytest.mark.parametrize("folder", ["corner_shop", "empty_shop"])
def test_purchase_sequences_are_empty_with_too_few_customers(spark, request, folder):
    assert patterns.purchase_sequences(spark, request.getfixturevalue(folder)).isEmpty()


def test_hot_item_is_counted_in_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sequences, "LOCAL_ENTRIES", 1000)
    monkeypatch.setattr(sequences, "LOCAL_CANDIDATES", 1)
    block_sizes = set()

    def record_block_sizes(blocks, *args, count_followers=sequences._count_followers):
        block_sizes.add(
            tuple(
                blocks.selectExpr(
                    "sum(length(places)) DIV 4", "max(length(places)) DIV 4"
                ).first()
            )
        )
        return count_followers(blocks, *args)

    monkeypatch.setattr(sequences, "_count_followers", record_block_sizes)
    step_expr = "explode(sequence(1, if(id = 0, 200, 2 + id % 2))) AS step"
    purchases_df = spark.range(2000).selectExpr(
        "id AS user_id", step_expr, "'tea' AS product_name"
    )
    expected = [
        ([["tea"]] * length, count, count / 2000)
        for length, count in ((1, 2000), (2, 2000), (3, 1001))
    ]
    assert_same_rows(
        sequences.mine_frequent_sequences(purchases_df, MinSupport(0.1)), expected
    )
    ((total_entries, max_block_entries),) = block_sizes
    assert total_entries == purchases_df.count() and max_block_entries < 1500
