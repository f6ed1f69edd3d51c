"""DuckDB reference queries for the basket tables."""

from tillroll.plans.common_sql import NAMED_LINES

ALL_ITEMS = (
    f"{NAMED_LINES}, items AS (SELECT DISTINCT order_id, product_name FROM named_lines)"
)

BEST_SELLING_ITEMS = f"""{NAMED_LINES},
items AS (
    SELECT DISTINCT order_id, product_name FROM named_lines WHERE product_name IN (
        SELECT product_name FROM named_lines GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 500
    )
)"""

NAME_PRICES = """
name_prices AS (
    SELECT product_name, count(*) AS price_count, floor(sum(cents) / count(*))::BIGINT AS cents
    FROM (
        SELECT DISTINCT l.product_name, round(price * 100)::BIGINT AS cents
        FROM named_lines l JOIN product_prices USING (product_id) WHERE price IS NOT NULL
    )
    GROUP BY product_name
)"""

SPLIT_ITEMS = f"""{ALL_ITEMS},
split_items AS (
    SELECT *, bool_or(is_train) OVER (PARTITION BY product_name) AS seen
    FROM (SELECT *, ('0x' || md5('42:' || order_id)[:8])::BIGINT < 0.8 * 4294967296 AS is_train FROM items)
)"""

BASKETS = f"""
WITH {BEST_SELLING_ITEMS}
SELECT order_id, list(product_name ORDER BY product_name) AS item_names FROM items GROUP BY order_id"""

ENCODED_BASKETS = f"""
WITH {BEST_SELLING_ITEMS}
SELECT order_id, list(number ORDER BY number) AS item_indexes,
    (SELECT count(DISTINCT product_name)::INT FROM items) AS vocabulary_size
FROM (SELECT order_id, (dense_rank() OVER (ORDER BY product_name) - 1)::INT AS number FROM items) GROUP BY order_id"""

HOLDOUT_BASKETS = f"""
WITH {SPLIT_ITEMS}
SELECT order_id, if(is_train, 'train', 'holdout') AS split,
    coalesce(list(product_name ORDER BY product_name) FILTER (seen), []) AS item_names,
    (count(*) FILTER (NOT seen))::INT AS dropped_count
FROM split_items GROUP BY order_id, is_train"""

ITEM_SUPPORT_AND_PRICE = f"""
WITH {ALL_ITEMS}, {NAME_PRICES}
SELECT product_name, basket_count, basket_count / (SELECT count(DISTINCT order_id) FROM items) AS support,
    coalesce(price_count, 0)::INT AS price_count, cents / 100 AS price
FROM (SELECT product_name, count(*) AS basket_count FROM items GROUP BY ALL)
LEFT JOIN name_prices USING (product_name)"""
