"""Aggregations of product sales, order timing and basket composition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_n, top_n_per_group, with_rank
from tillroll.sources.history import History

# 2**15 registers per sketch give a standard error of about 0.6%.
_SKETCH_BITS = 15


def product_sales(history: History, *attributes: str) -> DataFrame:
    """Return the ``line_count`` of every ordered product, with the given product attributes."""
    return history.per_product(attributes, F.count("*").alias("line_count"))


def best_sellers(history: History, limit: int) -> DataFrame:
    """Return the top ``limit`` product names by order line count."""
    sales = product_sales(history, "product_name").filter("product_name IS NOT NULL")
    totals = sales.groupBy("product_name").agg(F.sum("line_count").alias("line_count"))
    return top_n(totals, [F.desc("line_count"), "product_name"], limit)


def rank_departments_and_aisles(history: History, limit: int) -> DataFrame:
    """Return the top ``limit`` departments and top ``limit`` aisles by order line count, labelled by ``level``."""
    totals = (
        product_sales(history, "department", "aisle")
        .unpivot("line_count", ["department", "aisle"], "level", "name")
        .filter("name IS NOT NULL")
        .groupBy("level", "name")
        .agg(F.sum("line_count").alias("line_count"))
    )
    return top_n_per_group(totals, ["level"], [F.desc("line_count"), "name"], limit)


def reorder_stats(history: History) -> DataFrame:
    """Compute each ordered product name's ``frequency``, ``reorder_rate`` and rank by that rate (``sticky_rank``)."""
    agg_exprs = (
        "count(*) AS lines",
        "sum(reordered) AS reorders",
        "count(reordered) AS flagged",
    )
    stats = (
        history.per_product(["product_name"], *map(F.expr, agg_exprs))
        .filter("product_name IS NOT NULL")
        .groupBy("product_name")
        .agg(
            F.expr("sum(lines) AS frequency"),
            F.expr("try_divide(sum(reorders), sum(flagged)) AS reorder_rate"),
        )
    )
    return with_rank(
        stats, "sticky_rank", [F.desc_nulls_last("reorder_rate"), "product_name"]
    )


def get_product_locations(
    history: History, location_columns: Sequence[str] = ("department", "aisle")
) -> DataFrame:
    """Return each ordered product name's locations, with its line count across all of them as ``popularity``."""
    sales = product_sales(history, "product_name", *location_columns).filter(
        "product_name IS NOT NULL"
    )
    locations = sales.groupBy("product_name", *location_columns).agg(
        F.sum("line_count").alias("popularity")
    )
    return locations.withColumn(
        "popularity", F.sum("popularity").over(Window.partitionBy("product_name"))
    )


def search(history: History, terms: Sequence[str], limit: int) -> DataFrame:
    """For each ``term``, return the first ``limit`` ordered products whose name contains it, ignoring case."""
    output_columns = ("product_name", "aisle", "department")
    matched_terms = F.filter(
        F.lit(list(terms)), lambda term: F.contains("folded", F.lower(term))
    )
    products = product_sales(history, *output_columns).withColumn(
        "folded", F.lower("product_name")
    )
    matches = products.select(
        F.explode(matched_terms).alias("term"), *output_columns
    ).distinct()
    return top_n_per_group(
        matches, ["term"], [F.asc_nulls_last(name) for name in output_columns], limit
    )


def basket_contents(history: History) -> DataFrame:
    """Return each order's ``basket_size``, sorted distinct ``department_names`` and ``department_count``."""
    agg_exprs = (
        "count(product_id) AS basket_size",
        "sort_array(collect_set(department)) AS department_names",
    )
    baskets = history.per_order([], *map(F.expr, agg_exprs), using=["department"])
    return baskets.withColumn("department_count", F.size("department_names"))


def count_orders_by_time(orders: DataFrame) -> DataFrame:
    """Compute the ``order_count`` per weekday and per hour of the day in a single pass."""
    slots = orders.selectExpr(
        "stack(2, 'weekday', order_dow, 'hour', order_hour_of_day) AS (dimension, slot)"
    )
    return (
        slots.filter("slot IS NOT NULL")
        .groupBy("dimension", "slot")
        .agg(F.count("*").alias("order_count"))
    )


def basket_sizes(history: History) -> DataFrame:
    """Return each order's ``basket_size``: the number of lines with a non-null ``product_id``."""
    return history.per_order([], F.count("product_id").alias("basket_size"))


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Count each customer's orders as ``orders_per_customer``, including orders with no lines."""
    return (
        orders.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.count("*").alias("orders_per_customer"))
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    """Return each order's ``order_gap``: the number of days since the customer's previous order."""
    return orders.selectExpr("days_since_prior_order AS order_gap")


def estimate_department_reach(history: History) -> DataFrame:
    """Return each department's exact ``line_count`` and approximate distinct order, customer and product counts.

    Only HyperLogLog sketches of a few kilobytes are shuffled, rather than the IDs themselves.
    """
    id_columns = {
        "approx_orders": "order_id",
        "approx_customers": "user_id",
        "approx_products": "product_id",
    }
    estimates = (
        _estimate_distinct(column).alias(alias) for alias, column in id_columns.items()
    )
    lines = history.lines("department", *id_columns.values()).filter(
        "department IS NOT NULL"
    )
    return lines.groupBy("department").agg(F.count("*").alias("line_count"), *estimates)


def _estimate_distinct(column: str) -> Column:
    # An unmerged sketch's estimate depends on input order. Union it with itself to make it order-independent.
    sketch = F.hll_sketch_agg(column, _SKETCH_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
