"""Descriptive reports on products, baskets and order times."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.exact import to_cents
from tillroll.operators import shopping, statistics
from tillroll.operators.statistics import value_counts
from tillroll.sources.history import load_history
from tillroll.sources.scratch import stage
from tillroll.sources.scratch import stage
from tillroll.sources.tables import Tables

SEARCH_TERMS = ("chips", "soda", "yogurt", "milk")


def shopping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for six measures of shopping behavior.

    The measures are products and departments per basket, orders per customer, days between orders, and the reorder
    flag and price of each order line. The mean of 'reordered' is the overall reorder rate.
    """
    history = load_history(spark, data_dir)
    orders = Tables(spark, data_dir)["grocery_orders"]
    basket_measures = {
        "basket_size": "basket_size",
        "basket_diversity": "department_count",
    }
    sales = stage(shopping.product_sales(history, "price", "reordered"))
    distributions = [
        value_counts(shopping.basket_contents(history), basket_measures),
        value_counts(shopping.orders_per_customer(orders), ["orders_per_customer"]),
        value_counts(shopping.order_gaps(orders), ["order_gap"]),
        value_counts(
            sales,
            {"reordered": "reordered", "line_price": "price"},
            weight="line_count",
        ),
    ]
    measures = [
        *basket_measures,
        "orders_per_customer",
        "order_gap",
        "reordered",
        "line_price",
    ]
    return statistics.describe(reduce(DataFrame.union, distributions), measures)


def shopping_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute histograms of basket size, orders per customer and line price.

    Returns one row per measure and equal-width bin, including empty bins. Prices are binned as integer cents, so
    floating-point rounding cannot move a price across a bin edge.
    """
    history = load_history(spark, data_dir)
    orders = Tables(spark, data_dir)["grocery_orders"]
    sales = shopping.product_sales(history, "price").withColumn(
        "line_price", to_cents("price")
    )
    distributions = [
        value_counts(shopping.basket_sizes(history), ["basket_size"]),
        value_counts(shopping.orders_per_customer(orders), ["orders_per_customer"]),
        value_counts(sales, ["line_price"], weight="line_count"),
    ]
    return statistics.histogram(
        stage(reduce(DataFrame.union, distributions)), bins, in_cents=["line_price"]
    )


def approx_shopping_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the shopping measures, avoiding a full sort.

    Returns one row per measure and percentile. The relative rank error is below 0.001.
    """
    history = load_history(spark, data_dir)
    orders = Tables(spark, data_dir)["grocery_orders"]
    measures = {
        "basket_size": shopping.basket_sizes(history),
        "orders_per_customer": shopping.orders_per_customer(orders),
        "order_gap": shopping.order_gaps(orders),
        "line_price": history.lines("price").withColumnRenamed("price", "line_price"),
    }
    percentiles = list(statistics.QUARTILES)
    estimates = (
        statistics.estimate_quantiles(df, name, percentiles)
        for name, df in measures.items()
    )
    return reduce(DataFrame.union, estimates)


def approx_department_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of orders, customers and products per department.

    Order line counts are exact. The distinct counts are typically within 1% and avoid shuffling the IDs.
    """
    return shopping.estimate_department_reach(load_history(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the top products by order line count.

    Products with the same name are aggregated together. Ties are broken by name.
    """
    return shopping.best_sellers(load_history(spark, data_dir), limit).select(
        "rank", "product_name", "line_count"
    )


def top_departments_and_aisles(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top departments and the top aisles by order line count.

    Both rankings are computed in a single pass and distinguished by the ``level`` column.
    """
    return shopping.rank_departments_and_aisles(
        load_history(spark, data_dir), limit
    ).select("level", "rank", "name", "line_count")


def orders_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by weekday (0 is Sunday) and by hour.

    An order with a null in one dimension is still counted in the other.
    """
    return shopping.count_orders_by_time(Tables(spark, data_dir)["grocery_orders"])


def product_reorder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ordered products by reorder rate.

    Returns one row per product name with its order line count, reorder rate and rank. No minimum volume is applied,
    so filter on ``frequency`` before relying on the top ranks.
    """
    return shopping.reorder_stats(load_history(spark, data_dir))


def order_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and department diversity of each basket.

    Returns one row per non-empty order, with its product count and sorted distinct department names.
    """
    return shopping.basket_contents(load_history(spark, data_dir))


def repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders placed by returning customers.

    Repeat orders are identified by a stored ``order_number`` greater than 1.
    """
    return Tables(spark, data_dir)["grocery_orders"].filter("order_number > 1")


def search_products(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = SEARCH_TERMS,
    limit: int = 20,
) -> DataFrame:
    """Search ordered products by name and return the matches with their aisle and department.

    Use this to find the exact names that rules and carts require. Terms match as case-insensitive substrings, and
    the first ``limit`` matches in alphabetical order are returned for each term.
    """
    matches = shopping.search(load_history(spark, data_dir), terms, limit)
    return matches.select("term", "rank", "product_name", "aisle", "department")


def product_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department, aisle and popularity of each ordered product name.

    A name with several locations has one row per location, each with the total order line count for that name.
    """
    return shopping.get_product_locations(load_history(spark, data_dir))
