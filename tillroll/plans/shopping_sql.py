"""DuckDB SQL reference queries for the descriptive shopping reports."""

from tillroll.plans.common_sql import NAMED_LINES, PRICED_LINES, describe_sql

_BASKETS = """
baskets AS (
    SELECT order_id, count(product_id) AS basket_size,
        list_sort(list_distinct(list(department))) AS department_names,
        count(DISTINCT department)::INT AS department_count
    FROM priced_lines GROUP BY order_id
)"""
_CUSTOMERS = "customers AS (SELECT count(*) AS orders FROM grocery_orders WHERE user_id IS NOT NULL GROUP BY user_id)"

SHOPPING_STATISTICS = f"""
WITH {PRICED_LINES}, {_BASKETS}, {_CUSTOMERS}
SELECT 'basket_size' AS measure, {describe_sql("basket_size")} FROM baskets
UNION ALL SELECT 'basket_diversity', {describe_sql("department_count")} FROM baskets
UNION ALL SELECT 'orders_per_customer', {describe_sql("orders")} FROM customers
UNION ALL SELECT 'order_gap', {describe_sql("days_since_prior_order")} FROM grocery_orders
UNION ALL SELECT 'reordered', {describe_sql("reordered")} FROM priced_lines
UNION ALL SELECT 'line_price', {describe_sql("price")} FROM priced_lines"""

SHOPPING_HISTOGRAMS = f"""
WITH {PRICED_LINES}, {_BASKETS}, {_CUSTOMERS},
hundredths AS (
    SELECT 'basket_size' AS measure, basket_size * 100 AS v FROM baskets
    UNION ALL SELECT 'orders_per_customer', orders * 100 FROM customers
    UNION ALL SELECT 'line_price', round(price * 100)::BIGINT FROM priced_lines WHERE price IS NOT NULL
),
spans AS (
    SELECT measure, min(v) - if(min(v) = max(v), 50, 0) AS lo, max(v) + if(min(v) = max(v), 50, 0) AS hi
    FROM hundredths GROUP BY measure
),
counts AS (
    SELECT measure, least(49, 50 * (v - lo) // (hi - lo)) AS bin, count(*) AS n
    FROM hundredths JOIN spans USING (measure) GROUP BY ALL
)
SELECT measure, bin::INT AS bin, (lo + (hi - lo) * bin / 50) / 100 AS bin_start,
    (lo + (hi - lo) * (bin + 1) / 50) / 100 AS bin_end, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(50)) AS bin FROM spans) LEFT JOIN counts USING (measure, bin)"""

TOP_PRODUCTS = f"""
WITH {NAMED_LINES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, product_name))::INT AS rank, product_name, count(*) AS line_count
FROM named_lines GROUP BY product_name QUALIFY rank <= 50"""

TOP_DEPARTMENTS_AND_AISLES = f"""
WITH {PRICED_LINES}
SELECT level, (row_number() OVER (PARTITION BY level ORDER BY count(*) DESC, name))::INT AS rank, name,
    count(*) AS line_count
FROM (
    SELECT 'department' AS level, department AS name FROM priced_lines
    UNION ALL SELECT 'aisle', aisle FROM priced_lines
)
WHERE name IS NOT NULL GROUP BY level, name QUALIFY rank <= 10"""

ORDERS_BY_WEEKDAY_AND_HOUR = """
SELECT 'weekday' AS dimension, order_dow AS slot, count(*) AS order_count
FROM grocery_orders WHERE order_dow IS NOT NULL GROUP BY order_dow
UNION ALL SELECT 'hour', order_hour_of_day, count(*)
FROM grocery_orders WHERE order_hour_of_day IS NOT NULL GROUP BY order_hour_of_day"""

PRODUCT_REORDER_STATS = f"""
WITH {NAMED_LINES}
SELECT product_name, count(*) AS frequency, sum(reordered)::DOUBLE / count(reordered) AS reorder_rate,
    row_number() OVER (ORDER BY reorder_rate DESC NULLS LAST, product_name) AS sticky_rank
FROM named_lines GROUP BY product_name"""

ORDER_DEPARTMENTS = f"WITH {PRICED_LINES}, {_BASKETS} SELECT * FROM baskets"

REPEAT_ORDERS = "SELECT * FROM grocery_orders WHERE order_number > 1"

PRODUCT_SEARCH = f"""
WITH {PRICED_LINES}
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY product_name, aisle, department))::INT AS rank,
    product_name, aisle, department
FROM (SELECT DISTINCT product_name, aisle, department FROM priced_lines)
JOIN (SELECT unnest(['chips', 'soda', 'yogurt', 'milk']) AS term) ON contains(lower(product_name), term)
QUALIFY rank <= 20"""

PRODUCT_META = f"""
WITH {PRICED_LINES}
SELECT DISTINCT product_name, department, aisle, count(*) OVER (PARTITION BY product_name) AS popularity
FROM priced_lines WHERE product_name IS NOT NULL"""
