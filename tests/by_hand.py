"""Pure-Python reference implementations of baskets, frequent itemsets and association rules, using exact fractions."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import pyarrow.parquet as pq

from tillroll.sources.schemas import HISTORY_TABLES


class ShopData:
    """A shop's source tables, its order ``lines`` that have a product name, and the ``baskets`` built from them."""

    def __init__(self, folder: str):
        self.tables = {
            name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in HISTORY_TABLES
        }
        self.names = {
            product["product_id"]: product["product_name"]
            for product in self.tables["products"]
        }
        raw_prices = (
            (row["product_id"], row["price"]) for row in self.tables["product_prices"]
        )
        self.prices = {
            product_id: price
            for product_id, price in raw_prices
            if price is not None and not math.isnan(price)
        }
        enriched_lines = (
            {**line, "name": self.names.get(line["product_id"])}
            for line in self.tables["order_products"]
        )
        self.lines = [line for line in enriched_lines if line["name"] is not None]
        self.baskets, self._cents = {}, defaultdict(set)
        for line in self.lines:
            self.baskets.setdefault(line["order_id"], set()).add(line["name"])
            if line["product_id"] in self.prices:
                self._cents[line["name"]].add(
                    round(self.prices[line["product_id"]] * 100)
                )

    def name_cents(self, product_name: str) -> int:
        """Return the mean of a product name's distinct selling prices, in cents, rounded down."""
        return sum(self._cents[product_name]) // max(len(self._cents[product_name]), 1)

    def split(self) -> tuple[list[set], list[set]]:
        """Split the baskets into train and holdout sets, removing items unseen in training from the holdout."""
        train, holdout = [], []
        for order_id, basket in self.baskets.items():
            order_hash = int(hashlib.md5(f"42:{order_id}".encode()).hexdigest()[:8], 16)
            (train if order_hash * 5 < 4 * 2**32 else holdout).append(basket)
        train_items = set().union(*train)
        return train, [basket & train_items for basket in holdout]


class Rule(NamedTuple):
    left: tuple
    right: tuple
    support: Fraction
    left_support: Fraction
    right_support: Fraction

    @property
    def names(self) -> tuple:
        return self.left + self.right

    @property
    def confidence(self) -> Fraction:
        return self.support / self.left_support

    @property
    def lift(self) -> Fraction:
        return self.confidence / self.right_support


def find_frequent_itemsets(
    baskets: Sequence[set], min_count: int
) -> Iterator[tuple[tuple, set]]:
    """Yield each sorted itemset that occurs in at least ``min_count`` baskets, with the indices of those baskets."""
    basket_ids_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            basket_ids_by_item[item].add(basket_id)

    def extend_prefix(
        prefix: tuple, candidates: list[tuple]
    ) -> Iterator[tuple[tuple, set]]:
        candidates = [
            candidate for candidate in candidates if len(candidate[1]) >= min_count
        ]
        for i, (item, basket_ids) in enumerate(candidates):
            yield (*prefix, item), basket_ids
            yield from extend_prefix(
                (*prefix, item),
                [
                    (other, basket_ids & other_ids)
                    for other, other_ids in candidates[i + 1 :]
                ],
            )

    return extend_prefix((), sorted(basket_ids_by_item.items()))


def compute_supports(
    baskets: Sequence[set], min_support: str, min_baskets: int = 1
) -> dict[tuple, Fraction]:
    min_count = max(math.ceil(Fraction(min_support) * len(baskets)), min_baskets)
    return {
        itemset: Fraction(len(basket_ids), len(baskets))
        for itemset, basket_ids in find_frequent_itemsets(baskets, min_count)
    }


def generate_rules(
    baskets: Sequence[set],
    min_support: str,
    min_confidence: str,
    min_lift: str,
    min_baskets: int = 1,
) -> list[Rule]:
    """Return all association rules that meet the thresholds, which are given as decimal strings."""
    supports = compute_supports(baskets, min_support, min_baskets)
    rules = []
    for itemset, support in supports.items():
        for antecedent in (
            subset
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        ):
            consequent = tuple(item for item in itemset if item not in antecedent)
            rules.append(
                Rule(
                    antecedent,
                    consequent,
                    support,
                    supports[antecedent],
                    supports[consequent],
                )
            )
    return [
        rule
        for rule in rules
        if rule.confidence >= Fraction(min_confidence)
        and rule.lift >= Fraction(min_lift)
    ]
