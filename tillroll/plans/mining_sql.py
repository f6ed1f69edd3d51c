"""Recursive DuckDB SQL queries for frequent itemsets and association rules of any size."""

from tillroll.plans.baskets_sql import ALL_ITEMS, BEST_SELLING_ITEMS, NAME_PRICES
from tillroll.plans.customers_sql import BUYER_LABELS


def build_mining_ctes(
    min_count_expr: str, items_sql: str = "SELECT 0 AS grp, * FROM items"
) -> str:
    """Build the ``itemsets`` and ``splits`` (candidate rule) CTEs for each ``grp`` in ``items_sql``.

    ``min_count_expr`` may reference ``n``, the group's basket count.
    """
    return f"""
members AS (SELECT *, count(DISTINCT order_id) OVER (PARTITION BY grp) AS n FROM ({items_sql})),
grown AS (
    SELECT grp, n, [product_name] AS itemset, list(order_id) AS holders
    FROM members GROUP BY grp, n, product_name HAVING count(*) >= {min_count_expr}
    UNION ALL
    SELECT grp, n, list_append(itemset, product_name), list(order_id)
    FROM (SELECT itemset, unnest(holders) AS order_id FROM grown) JOIN members USING (order_id)
    WHERE product_name > itemset[-1] GROUP BY grp, n, itemset, product_name HAVING count(*) >= {min_count_expr}
),
itemsets AS (SELECT grp, n, itemset, len(holders) AS support_count, len(holders) / n AS support FROM grown),
sides AS (
    SELECT *, list_filter(itemset, lambda name, place: mask & (1 << (place - 1)) > 0) AS antecedents,
        list_filter(itemset, lambda name, place: mask & (1 << (place - 1)) = 0) AS consequents
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM itemsets)
),
splits AS (
    SELECT sides.*, a.support_count AS n_a, c.support_count AS n_c,
        sides.support_count / n_a AS confidence, sides.support_count * sides.n / (n_a * n_c) AS lift
    FROM sides
    LEFT JOIN itemsets a ON a.grp = sides.grp AND a.itemset = antecedents
    LEFT JOIN itemsets c ON c.grp = sides.grp AND c.itemset = consequents
)"""


_STRONG_RULE_PREDICATE = "support_count * 10 >= n_a AND support_count * n >= n_a * n_c"
_ITEMSET_PRICES = f"""{NAME_PRICES},
itemset_prices AS (
    SELECT itemset, coalesce(sum(cents), 0)::BIGINT AS cents
    FROM (SELECT itemset, unnest(itemset) AS product_name FROM itemsets) LEFT JOIN name_prices USING (product_name)
    GROUP BY itemset
)"""

VALUED_RULES = f"""{BEST_SELLING_ITEMS}, {build_mining_ctes("0.002 * n")}, {_ITEMSET_PRICES},
valued_rules AS (
    SELECT *, cents / 100 AS rule_utility, support * cents / 100 AS expected_revenue
    FROM splits JOIN itemset_prices USING (itemset) WHERE {_STRONG_RULE_PREDICATE}
)"""

PRICED_RULES = f"""
WITH RECURSIVE {VALUED_RULES}
SELECT antecedents, consequents, support_count, support, confidence, lift, rule_utility, expected_revenue
FROM valued_rules"""

RULE_INTEREST_METRICS = f"""
WITH RECURSIVE {BEST_SELLING_ITEMS}, {build_mining_ctes("0.002 * n")}
SELECT antecedents, consequents, array_to_string(antecedents, ', ') AS antecedents_str,
    array_to_string(consequents, ', ') AS consequents_str,
    n_a / n AS antecedent_support, n_c / n AS consequent_support,
    support - antecedent_support * consequent_support AS leverage,
    if(support_count = n_a, 'inf'::DOUBLE, (1 - consequent_support) / (1 - confidence)) AS conviction,
    support / (antecedent_support + consequent_support - support) AS jaccard,
    (support / antecedent_support + support / consequent_support) / 2 AS kulczynski
FROM splits WHERE {_STRONG_RULE_PREDICATE}"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {BEST_SELLING_ITEMS}, {build_mining_ctes("0.002 * n")}, {_ITEMSET_PRICES}
SELECT itemset, support_count, support, cents / 100 AS itemset_utility, support * cents / 100 AS expected_revenue
FROM itemsets JOIN itemset_prices USING (itemset)"""

MIN_COUNT_ITEMSETS = f"""
WITH RECURSIVE {ALL_ITEMS}, {build_mining_ctes("n // 100")}
SELECT itemset, support_count, support FROM itemsets"""

SUPPORT_BY_ITEMSET_SIZE = f"""
WITH RECURSIVE {BEST_SELLING_ITEMS}, {build_mining_ctes("0.002 * n")}
SELECT len(itemset)::INT AS itemset_size, count(*) AS itemset_count, avg(support) AS avg_support
FROM itemsets GROUP BY ALL"""

SUPPORT_SWEEP = f"""
WITH RECURSIVE {ALL_ITEMS}, {build_mining_ctes("0.001 * n")}
SELECT bar::DOUBLE AS min_support,
    (SELECT count(*) FROM itemsets WHERE support_count >= bar * n) AS itemset_count,
    (SELECT count(*) FROM splits WHERE support_count >= bar * n AND support_count * 5 >= n_a) AS rule_count
FROM (SELECT unnest([0.001, 0.002, 0.003, 0.005]) AS bar)"""


def rules_by_label_sql(label_col: str, user_labels_sql: str) -> str:
    """Build a query that mines rules per label. ``user_labels_sql`` must return ``label_col`` for each ``user_id``."""
    items_sql = f"""SELECT {label_col} AS grp, order_id, product_name
    FROM items JOIN grocery_orders USING (order_id) JOIN ({user_labels_sql}) USING (user_id)"""
    return f"""
WITH RECURSIVE {BEST_SELLING_ITEMS}, {build_mining_ctes("greatest(0.002 * n, 5)", items_sql)}
SELECT grp AS {label_col}, antecedents, consequents, n AS basket_count, support_count, support, confidence, lift
FROM splits WHERE {_STRONG_RULE_PREDICATE}"""


RULES_BY_BUYER_TYPE = rules_by_label_sql("buyer_type", BUYER_LABELS)
