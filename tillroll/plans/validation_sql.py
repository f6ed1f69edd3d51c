"""DuckDB SQL equivalents of the holdout validation jobs."""

from tillroll.plans.baskets_sql import SPLIT_ITEMS
from tillroll.plans.mining_sql import build_mining_ctes

TRAINED_RULES = f"""{SPLIT_ITEMS},
{build_mining_ctes("0.003 * n", "SELECT 0 AS grp, order_id, product_name FROM split_items WHERE is_train")},
trained_rules AS (
    SELECT *, (SELECT count(*) FROM members WHERE list_contains(consequents, product_name)) AS consequent_total
    FROM splits WHERE support_count * 5 >= n_a AND support_count * n * 5 >= n_a * n_c * 6
),
kept_rules AS (SELECT * FROM trained_rules WHERE consequent_total * 10 < n * len(consequents)),
kept_pairs AS (
    SELECT antecedents[1] AS antecedent, consequents[1] AS consequent, support, confidence, lift
    FROM kept_rules WHERE len(itemset) = 2
)"""

VALIDATED_RULES = f"""
WITH RECURSIVE {TRAINED_RULES},
holdout AS (SELECT list(product_name) AS basket FROM split_items WHERE NOT is_train GROUP BY order_id),
checked AS (
    SELECT *, (SELECT avg(list_has_all(basket, itemset)::INT) FROM holdout) AS val_support FROM kept_rules
)
SELECT antecedents, consequents, support, confidence, lift,
    consequent_total / (n * len(consequents)) AS consequent_popularity, val_support,
    abs(support - val_support) AS support_gap
FROM checked"""

HOLDOUT_LEADERBOARDS = f"""
SELECT board, (row_number() OVER (
    PARTITION BY board ORDER BY if(board = 'most_stable', support_gap, -val_support), antecedents, consequents
))::INT AS rank, antecedents, consequents, support, val_support, support_gap
FROM (SELECT *, unnest(['most_confirmed', 'most_stable']) AS board FROM ({VALIDATED_RULES}))
QUALIFY rank <= 10"""

LIFT_RANKED_PAIRS = f"""
WITH RECURSIVE {TRAINED_RULES}
SELECT antecedent, consequent,
    row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedent, consequent) AS rule_rank,
    row_number() OVER (PARTITION BY antecedent ORDER BY lift DESC, confidence DESC, consequent) <= 3 AS in_top_three,
    support, confidence, lift
FROM kept_pairs"""

RULE_SENTENCES = f"""
WITH RECURSIVE {TRAINED_RULES},
parts AS (
    SELECT antecedents, consequents, array_to_string(antecedents, ', ') AS a, array_to_string(consequents, ', ') AS c,
        printf('%.2f', ((200 * support_count + n_a) // (2 * n_a)) / 100) AS x,
        printf('%.2f', ((200 * support_count * n + n_a * n_c) // (2 * n_a * n_c)) / 100) AS y
    FROM kept_rules
)
SELECT antecedents, consequents,
    printf('If a customer buys [%s], they are likely to buy [%s] (confidence=%s, lift=%s)', a, c, x, y) AS sentence,
    printf('When customers buy %s, they are %s× more likely to buy %s (confidence=%s).', a, y, c, x) AS lift_sentence
FROM parts"""

RULE_COVERAGE = f"""
WITH RECURSIVE {TRAINED_RULES}
SELECT *, covered_items / nullif(total_items, 0) AS coverage FROM (
    SELECT (SELECT count(DISTINCT antecedent) FROM kept_pairs) AS covered_items,
        (SELECT count(DISTINCT product_name) FROM members) AS total_items
)"""

NEXT_ITEM_HIT_RATE = f"""
WITH RECURSIVE {TRAINED_RULES},
trials AS (
    SELECT order_id, hidden.product_name AS hidden_name, list(shown.product_name) AS cart
    FROM split_items hidden JOIN split_items shown USING (order_id)
    WHERE NOT hidden.is_train AND hidden.seen AND shown.seen AND hidden.product_name != shown.product_name
    GROUP BY ALL
),
suggestions AS (
    SELECT order_id, hidden_name, consequent, row_number() OVER (
        PARTITION BY order_id, hidden_name ORDER BY max([confidence, lift]) DESC, consequent
    ) AS place
    FROM (SELECT *, unnest(cart) AS antecedent FROM trials) JOIN kept_pairs USING (antecedent)
    WHERE NOT list_contains(cart, consequent) GROUP BY order_id, hidden_name, consequent
)
SELECT *, hits / nullif(trials, 0) AS hit_rate FROM (
    SELECT k, (SELECT count(*) FROM trials) AS trials,
        (SELECT count(*) FROM suggestions WHERE place = 1) AS covered_trials,
        (SELECT count(*) FROM suggestions WHERE place <= k AND consequent = hidden_name) AS hits
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS k)
)"""
