"""DuckDB reference queries for the ingestion jobs."""

from tillroll.plans.common_sql import PRICED_LINES, describe_sql, union_all
from tillroll.sources import schemas

PRODUCT_CATALOG = """
SELECT p.*, aisle, department
FROM products p LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)"""

ENRICHED_ORDER_LINES = f"WITH {PRICED_LINES} SELECT * FROM priced_lines"

ENRICHED_LINES_PROFILE = f"WITH {PRICED_LINES} " + union_all(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count, count({name}) AS non_null_count
    FROM priced_lines"""
    for name, dtype in schemas.PRICED_LINES.items()
)

SOURCE_TABLES_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count,
    count({name}) AS non_null_count FROM {table}"""
    for table in schemas.HISTORY_TABLES
    for name, dtype in schemas.SOURCE_TABLES[table].items()
)

NUMERIC_COLUMN_STATISTICS = union_all(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {describe_sql(name)} FROM {table}"
    for table in ("grocery_orders", "order_products", "products")
    for name, dtype in schemas.SOURCE_TABLES[table].items()
    if dtype != "string"
)

INPUT_QUALITY = """
SELECT 'line_without_order' AS check_name, count(*) AS checked, count(*) - count(o.order_id) AS failed
FROM order_products l LEFT JOIN grocery_orders o ON l.order_id = o.order_id
UNION ALL SELECT 'line_without_product', count(*), count(*) - count(p.product_id)
FROM order_products l LEFT JOIN products p ON l.product_id = p.product_id
UNION ALL SELECT 'line_without_price', count(*), count(*) - count(price)
FROM order_products LEFT JOIN product_prices USING (product_id)
UNION ALL SELECT 'repeated_line', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_products))
FROM order_products
UNION ALL SELECT 'order_without_lines', count(*),
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_products))
FROM grocery_orders
UNION ALL SELECT 'order_without_user', count(*), count(*) - count(user_id) FROM grocery_orders
UNION ALL SELECT 'product_without_aisle', count(*), count(*) - count(a.aisle_id)
FROM products p LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
UNION ALL SELECT 'product_without_department', count(*), count(*) - count(d.department_id)
FROM products p LEFT JOIN departments d ON p.department_id = d.department_id
UNION ALL SELECT 'name_with_several_prices', count(*), count(*) FILTER (prices > 1)
FROM (
    SELECT count(DISTINCT price) AS prices FROM products p LEFT JOIN product_prices USING (product_id)
    WHERE p.product_name IS NOT NULL GROUP BY p.product_name
)"""

_DELIVERED_ORDERS = r"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM order_files
),
texts AS (
    SELECT l.file_name, l.line_no, coalesce(len(l.fields) = len(h.fields), false) AS fits, list_transform(
        ['order_id', 'user_id', 'order_number', 'order_dow', 'order_hour_of_day', 'days_since_prior_order'],
        lambda name: nullif(l.fields[list_position(h.fields, name)], '')
    ) AS t
    FROM split_lines l LEFT JOIN split_lines h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no != 1 AND l.line_text != ''
),
judged AS (
    SELECT *, CASE
        WHEN NOT fits THEN 'bad_shape'
        WHEN list_bool_or(list_transform(t, lambda text, place: text IS NOT NULL AND NOT CASE
            WHEN place <= 2 THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN place <= 5 THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL
            ELSE regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        END)) THEN 'bad_value'
        WHEN t[1] IS NULL THEN 'no_order_id'
        ELSE 'ok'
    END AS status, if(status = 'ok', t, NULL) AS v
    FROM texts
),
delivered AS (
    SELECT file_name, line_no, status, v[1]::BIGINT AS order_id, v[2]::BIGINT AS user_id, v[3]::INT AS order_number,
        v[4]::INT AS order_dow, v[5]::INT AS order_hour_of_day, v[6]::DOUBLE AS days_since_prior_order
    FROM judged
)"""

DELIVERED_ORDERS = f"WITH {_DELIVERED_ORDERS} SELECT * FROM delivered"

MERGED_ORDERS = f"""
WITH {_DELIVERED_ORDERS},
winners AS (
    SELECT * EXCLUDE (file_name, line_no, status), file_name AS source_file FROM delivered WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM winners UNION ALL SELECT *, NULL FROM grocery_orders ANTI JOIN winners USING (order_id)"""
