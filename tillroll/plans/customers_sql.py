"""DuckDB reference queries for per-customer features and scores."""

from tillroll.operators.customers import FEATURES
from tillroll.plans.common_sql import PRICED_LINES

CUSTOMER_FEATURES = f"""
WITH {PRICED_LINES}
SELECT user_id, count(DISTINCT order_id) AS total_orders, count(product_id) AS total_products,
    total_products / total_orders AS avg_basket_size,
    coalesce(stddev_samp(days_since_prior_order), 0) AS order_gap_std,
    count(DISTINCT product_id) AS unique_products, coalesce(sum(price), 0) AS total_spent
FROM priced_lines WHERE user_id IS NOT NULL GROUP BY user_id"""

_Z_SCORES = ",\n".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS z_{name}"
    for name in FEATURES
)
STANDARDIZED_FEATURES = f"SELECT user_id, {_Z_SCORES} FROM ({CUSTOMER_FEATURES})"

ORDER_GRAIN_FEATURES = f"""
WITH {PRICED_LINES},
headers AS (
    SELECT user_id, count(*) AS total_orders, coalesce(stddev_samp(days_since_prior_order), 0) AS gap_std
    FROM grocery_orders WHERE user_id IS NOT NULL GROUP BY user_id
),
bought AS (
    SELECT user_id, count(product_id) AS products, count(DISTINCT product_id) AS different
    FROM priced_lines GROUP BY user_id
)
SELECT user_id, total_orders, products / total_orders AS avg_basket_size,
    total_orders * avg_basket_size AS value_proxy, gap_std AS std_days_between_orders,
    coalesce(different, 0) AS unique_products
FROM headers LEFT JOIN bought USING (user_id)"""

CUSTOMER_VALUE = f"""
WITH {PRICED_LINES}
SELECT user_id, count(*) AS total_orders, sum(products)::BIGINT AS total_products, avg(lines) AS avg_basket_size,
    stddev_samp(products) AS basket_size_std
FROM (SELECT user_id, order_id, count(*) AS lines, count(product_id) AS products FROM priced_lines GROUP BY ALL)
WHERE user_id IS NOT NULL GROUP BY user_id"""

CUSTOMER_ORDER_CADENCE = """
SELECT user_id, count(*) AS order_count, min(order_number) AS first_order_number,
    avg(days_since_prior_order) AS avg_gap_days
FROM grocery_orders WHERE user_id IS NOT NULL GROUP BY user_id"""

CUSTOMER_PROMO_SCORES = f"""
WITH {PRICED_LINES}
SELECT user_id, count(product_id)::DOUBLE AS promo_waste_risk, avg(reordered) AS reorder_rate,
    1 - reorder_rate AS promo_sensitivity
FROM priced_lines WHERE user_id IS NOT NULL GROUP BY user_id"""

BUYER_LABELS = """
SELECT user_id, if(count(*) >= 50, 'Frequent Buyer', 'Irregular Buyer') AS buyer_type
FROM grocery_orders SEMI JOIN order_products USING (order_id) WHERE user_id IS NOT NULL GROUP BY user_id"""

BUYER_TYPES = f"""
SELECT buyer_type, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share
FROM ({BUYER_LABELS}) GROUP BY buyer_type"""
