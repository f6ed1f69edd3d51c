"""Sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from tillroll.operators.shopping import estimate_department_reach
from tillroll.plans import shopping
from tillroll.plans.common_sql import PRICED_LINES
from tillroll.sources.history import History
from tillroll.sources.scratch import stage
from tillroll.sources.tables import Tables

parametrize_shops = pytest.mark.parametrize(
    "shop", ["medium_shop", "awkward_shop", "tiny_shop", "empty_shop"]
)

MEASURES = {
    "basket_size": "SELECT count(product_id) FROM order_products GROUP BY order_id",
    "orders_per_customer": "SELECT count(*) FROM grocery_orders WHERE user_id IS NOT NULL GROUP BY user_id",
    "order_gap": "SELECT days_since_prior_order FROM grocery_orders",
    "line_price": "SELECT price FROM order_products JOIN product_prices USING (product_id)",
}


@parametrize_shops
def test_approx_quartiles_are_within_rank_error_bound(spark, request, shop):
    shop = request.getfixturevalue(shop)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(shopping.approx_shopping_quartiles(spark, shop))
    }
    assert len(actual) == 12
    for measure, query in MEASURES.items():
        values = sorted(
            value for (value,) in run_sql(query, shop)[1] if value is not None
        )
        for percentile in (25, 50, 75):
            count, estimate = actual[measure, percentile]
            assert count == len(values) and (
                estimate in values if values else estimate is None
            )
            assert (
                bisect_left(values, estimate) <= (percentile / 100 + 0.001) * count + 1
            )
            assert (
                bisect_right(values, estimate) >= (percentile / 100 - 0.001) * count - 1
            )


@parametrize_shops
def test_approx_reach_is_within_three_percent(spark, request, shop):
    shop = request.getfixturevalue(shop)
    query = f"""WITH {PRICED_LINES}
    SELECT department, count(*), count(DISTINCT order_id), count(DISTINCT user_id), count(DISTINCT product_id)
    FROM priced_lines WHERE department IS NOT NULL GROUP BY department"""
    actual = sorted(collect_rows(shopping.approx_department_reach(spark, shop)))
    expected = sorted(run_sql(query, shop)[1])
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for estimates, exact_counts in zip(actual, expected):
        assert estimates[2:] == pytest.approx(exact_counts[2:], rel=0.03)


@pytest.mark.parametrize("partitions", [1, 5])
def test_approx_reach_is_invariant_to_duplicates_and_row_order(
    spark, medium_shop, partitions
):
    tables = Tables(spark, medium_shop)
    duplicated_df = tables["order_products"].union(tables["order_products"])
    reordered_df = duplicated_df.repartition(partitions).sortWithinPartitions(
        "product_id"
    )
    expected = collect_rows(
        shopping.approx_department_reach(spark, medium_shop).drop("line_count")
    )
    assert_same_rows(
        estimate_department_reach(History(stage(reordered_df), tables)).drop(
            "line_count"
        ),
        expected,
    )
