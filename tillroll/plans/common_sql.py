"""Shared SQL fragments for the DuckDB reference queries, written for readability over performance."""

NAMED_LINES = """
named_lines AS (
    SELECT * FROM order_products JOIN products USING (product_id) WHERE product_name IS NOT NULL
)"""

PRICED_LINES = """
priced_lines AS (
    SELECT l.*, o.* EXCLUDE (order_id), p.* EXCLUDE (product_id), a.aisle, d.department, c.price
    FROM order_products l
    LEFT JOIN grocery_orders o ON o.order_id = l.order_id
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
    LEFT JOIN departments d ON d.department_id = p.department_id
    LEFT JOIN product_prices c ON c.product_id = l.product_id
)"""


def describe_sql(expr: str) -> str:
    """Return the SQL aggregates that compute summary statistics for a numeric expression."""
    value = f"({expr})::DOUBLE"
    return f"""count({value}) AS value_count, avg({value}) AS mean, stddev_samp({value}) AS std,
    min({value}) AS min_value, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
    quantile_cont({value}, 0.75) AS q3, max({value}) AS max_value"""


def union_all(queries) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)
