"""DuckDB SQL queries for recommendations. Fuzzy matching has no SQL equivalent and is validated against difflib."""

from tillroll.plans.merchandising_sql import BUSINESS_RULES
from tillroll.plans.rule_review_sql import CLEAN_RULES
from tillroll.plans.shopping_sql import PRODUCT_META
from tillroll.plans.validation_sql import TRAINED_RULES

_CART_NAMES = """
cart_names AS (
    SELECT DISTINCT cart_id, cart_items, name, list_position(cart_items, name) AS position
    FROM (SELECT *, unnest(cart_items) AS name FROM carts) WHERE name IS NOT NULL
)"""

CASCADE_RECOMMENDATIONS = f"""
WITH {_CART_NAMES},
meta AS ({PRODUCT_META}),
catalog AS (SELECT DISTINCT product_name, lower(product_name) AS folded, popularity FROM meta),
barred AS (
    SELECT cart_id, product_name FROM cart_names JOIN (
        SELECT name, product_name FROM (SELECT DISTINCT name, lower(name) AS typed FROM cart_names)
        JOIN catalog ON contains(folded, typed) OR contains(typed, folded)
    ) USING (name)
),
by_rule AS (
    SELECT cart_id, consequent AS product_name, 'rule' AS source, [1, position, rule_rank] AS place
    FROM cart_names JOIN ({BUSINESS_RULES}) ON antecedent = name
),
shelves AS (
    SELECT *, row_number() OVER (PARTITION BY source, shelf ORDER BY popularity DESC, product_name) AS slot FROM (
        SELECT 'department' AS source, department AS shelf, product_name, popularity FROM meta
        UNION SELECT 'popular', '', product_name, popularity FROM meta
    )
),
visits AS (
    SELECT cart_id, 'department' AS source, department AS shelf, 2 AS tier
    FROM cart_names ANTI JOIN by_rule USING (cart_id) JOIN meta ON product_name = name
    UNION SELECT cart_id, 'popular', '', 3 FROM cart_names
),
-- Five suitable names lie within the first five plus as many as the cart bars.
candidates AS (
    SELECT * FROM by_rule
    UNION ALL
    SELECT cart_id, product_name, source, [tier, 0, -popularity] FROM (
        SELECT visits.*, unnest(generate_series(1, 5 + coalesce(bars, 0))) AS slot
        FROM visits LEFT JOIN (SELECT cart_id, count(*) AS bars FROM barred GROUP BY cart_id) USING (cart_id)
    ) JOIN shelves USING (source, shelf, slot)
)
SELECT cart_id, (row_number() OVER (PARTITION BY cart_id ORDER BY min(place), product_name))::INT AS rank,
    product_name, arg_min(source, place) AS source
FROM candidates ANTI JOIN barred USING (cart_id, product_name)
GROUP BY cart_id, product_name QUALIFY rank <= 5"""

CONFIDENT_PAIR_RECOMMENDATIONS = f"""
WITH RECURSIVE {TRAINED_RULES}, {_CART_NAMES}
SELECT cart_id,
    (row_number() OVER (PARTITION BY cart_id ORDER BY confidence DESC, lift DESC, antecedent, consequent))::INT AS rank,
    antecedent, consequent, confidence, lift
FROM cart_names JOIN kept_pairs ON antecedent = name QUALIFY rank <= 5"""

CART_MATCHING_RULES = f"""
WITH {CLEAN_RULES}, {_CART_NAMES}
SELECT cart_id, (row_number() OVER (PARTITION BY cart_id ORDER BY confidence DESC, rule_id))::INT AS rank,
    rule_id, antecedents, consequents, confidence, lift
FROM cart_names JOIN rules ON antecedents[1] = name AND list_has_all(cart_items, antecedents) QUALIFY rank <= 3"""
