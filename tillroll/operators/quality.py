"""Data quality checks for source table issues that left joins and basket aggregation would silently hide."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.history import Lookups


def check_inputs(tables: Lookups) -> DataFrame:
    """Run the data quality checks and return one row per ``check_name`` with ``checked`` and ``failed`` counts."""
    lines = tables["order_products"]
    orders = tables["grocery_orders"]
    products = tables["products"]
    prices = tables["product_prices"]

    def count_lines_by(*keys: str) -> DataFrame:
        return lines.groupBy(*keys).agg(F.count("*").alias("lines"))

    def flag_existing_keys(table_name: str, key: str, flag_col: str) -> DataFrame:
        return tables[table_name].selectExpr(key, f"true AS {flag_col}")

    by_order = count_lines_by("order_id").join(
        orders.selectExpr("*", "1 AS headers"), "order_id", "full"
    )
    by_product = (
        count_lines_by("product_id")
        .join(
            flag_existing_keys("products", "product_id", "listed"), "product_id", "left"
        )
        .join(prices, "product_id", "left")
    )
    catalog = products.join(
        flag_existing_keys("aisles", "aisle_id", "has_aisle"), "aisle_id", "left"
    ).join(
        flag_existing_keys("departments", "department_id", "has_department"),
        "department_id",
        "left",
    )
    by_name = (
        products.filter("product_name IS NOT NULL")
        .join(prices, "product_id", "left")
        .groupBy("product_name")
        .agg(F.expr("min(price) < max(price) AS ambiguous"))
    )
    reports = [
        _run_checks(
            by_order,
            line_without_order=(
                "sum(lines)",
                "sum(lines) FILTER (WHERE headers IS NULL)",
            ),
            order_without_lines=(
                "sum(headers)",
                "sum(headers) FILTER (WHERE lines IS NULL)",
            ),
            order_without_user=(
                "sum(headers)",
                "sum(headers) FILTER (WHERE user_id IS NULL)",
            ),
        ),
        _run_checks(
            by_product,
            line_without_product=(
                "sum(lines)",
                "sum(lines) FILTER (WHERE listed IS NULL)",
            ),
            line_without_price=(
                "sum(lines)",
                "sum(lines) FILTER (WHERE price IS NULL)",
            ),
        ),
        _run_checks(
            count_lines_by(*lines.columns),
            repeated_line=("sum(lines)", "sum(lines - 1)"),
        ),
        _run_checks(
            catalog,
            product_without_aisle=("count(*)", "count_if(has_aisle IS NULL)"),
            product_without_department=("count(*)", "count_if(has_department IS NULL)"),
        ),
        _run_checks(
            by_name, name_with_several_prices=("count(*)", "count_if(ambiguous)")
        ),
    ]
    return reduce(DataFrame.union, reports)


def _run_checks(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Evaluate several checks in one pass. Each is a (checked, failed) pair of SQL aggregate expressions."""
    result_structs = ", ".join(
        f"struct('{name}' AS check_name, coalesce({checked_expr}, 0) AS checked, coalesce({failed_expr}, 0) AS failed)"
        for name, (checked_expr, failed_expr) in checks.items()
    )
    return df.selectExpr(f"array({result_structs}) AS outcomes").select(
        F.inline("outcomes")
    )
