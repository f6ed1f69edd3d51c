"""Arithmetic on counts stays exact where doubles would lose precision."""

import hashlib
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tests.support import evaluate, collect_rows
from tillroll.functions import draws, exact
from tillroll.sources.scratch import create_local_dataframe


def evaluate_on_fractions(spark, column, fractions: list[tuple[int, int]]) -> list:
    return [
        value
        for (value,) in collect_rows(
            create_local_dataframe(spark, fractions, "a bigint, b bigint").select(
                column
            )
        )
    ]


def test_threshold_is_compared_as_an_exact_decimal(spark):
    meets_threshold = exact.ratio_at_least(
        exact.as_wide_integer("a"), exact.as_wide_integer("b"), 0.1
    )
    assert evaluate_on_fractions(
        spark, meets_threshold, [(1, 10), (10**17, 10**18), (10**17, 10**18 + 1)]
    ) == [True, True, False]


def test_fraction_to_count_rounds_exactly(spark):
    totals = [100, 101, 0, 10**18]
    assert evaluate(
        spark, exact.fraction_to_count(F.col("value"), 0.07), totals, "bigint"
    ) == [7, 8, 0, 7 * 10**16]
    assert evaluate(
        spark,
        exact.fraction_to_count(F.col("value"), 0.29, round_down=True),
        totals[:2],
        "bigint",
    ) == [29, 29]


def test_format_two_decimals_rounds_half_up(spark):
    formatted = exact.format_two_decimals(
        exact.as_wide_integer("a"), exact.as_wide_integer("b")
    )
    fractions = [(1, 8), (201, 200), (1, 3), (0, 5), (1234567, 1)]
    assert evaluate_on_fractions(spark, formatted, fractions) == [
        "0.13",
        "1.01",
        "0.33",
        "0.00",
        "1234567.00",
    ]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    rng = random.Random(1)
    fractions = [
        (n, n + 1) for n in (10**13 + rng.randrange(50) for _ in range(40))
    ] + [(1, 3), (7, 21)]
    keys = evaluate_on_fractions(spark, exact.fraction_sort_key("a", "b"), fractions)
    assert len({a / b for a, b in fractions}) == 2
    assert [Fraction(*pair) for _, pair in sorted(zip(keys, fractions))] == sorted(
        Fraction(*f) for f in fractions
    )
    assert len(set(map(tuple, keys))) == len({Fraction(*pair) for pair in fractions})


def test_converts_prices_to_integer_cents(spark):
    prices = [1.15, 0.29, 0.0, None, float("inf")]
    assert evaluate(spark, exact.to_cents("value"), prices, "double") == [
        115,
        29,
        0,
        None,
        None,
    ]


def test_sample_membership_is_determined_by_md5_of_key(spark):
    keys = list(range(-20, 300))
    for fraction in (0, 0.05, 0.8, 1):
        expected = [
            int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
            < fraction * 2**32
            for key in keys
        ]
        assert (
            evaluate(spark, draws.is_in_sample("value", fraction), keys, "bigint")
            == expected
        )
