"""DuckDB reference queries for the business rules and their derived tables."""

from tillroll.plans.customers_sql import CUSTOMER_FEATURES
from tillroll.plans.mining_sql import VALUED_RULES

BUSINESS_RULES = f"""
WITH RECURSIVE {VALUED_RULES}
SELECT antecedents[1] AS antecedent, consequents[1] AS consequent,
    row_number() OVER (
        ORDER BY support_count * cents DESC, lift DESC, confidence DESC, antecedents, consequents
    ) AS rule_rank,
    support, confidence, lift, rule_utility, expected_revenue
FROM valued_rules
WHERE len(itemset) = 2
    AND NOT contains(lower(itemset[1]), lower(itemset[2])) AND NOT contains(lower(itemset[2]), lower(itemset[1]))"""

TOP_RULES_PER_ITEM = f"""
SELECT antecedent, (row_number() OVER (PARTITION BY antecedent ORDER BY rule_rank))::INT AS rank,
    * EXCLUDE (antecedent, rule_rank)
FROM ({BUSINESS_RULES}) QUALIFY rank <= 3"""

TOP_BUNDLES = f"""
SELECT rule_rank::INT AS rank, * EXCLUDE (rule_rank, rule_utility) FROM ({BUSINESS_RULES}) WHERE rule_rank <= 20"""

RULE_LOOKUP = f"""
SELECT antecedent, list(consequent ORDER BY rule_rank) AS consequents, count(*)::INT AS rule_count,
    arg_min(rule_utility, rule_rank) AS best_rule_utility,
    arg_min(expected_revenue, rule_rank) AS best_expected_revenue
FROM ({BUSINESS_RULES}) GROUP BY antecedent"""

_RULES_IN_SCENARIOS = f"""
SELECT *, unnest((SELECT list(scenario) FROM promo_scenarios scenario), recursive := true) FROM ({BUSINESS_RULES})"""

REVENUE_PROJECTION = f"""
SELECT scenario_id, antecedent, consequent,
    coalesce(monthly_orders, 5000)::DOUBLE * coalesce(adoption_pct, 100) / 100 AS effective_orders,
    expected_revenue, effective_orders * expected_revenue AS monthly_gain
FROM ({_RULES_IN_SCENARIOS})"""

PROMOTION_IMPACT = f"""
SELECT scenario_id, antecedent, consequent, targeted * (1 - d) AS targeted_revenue, -targeted * d AS targeted_roi,
    untargeted * (1 - d) AS untargeted_revenue, -untargeted * d AS untargeted_roi
FROM (
    SELECT *, coalesce(discount_pct, 10) / 100 AS d, coalesce(targeted_customers, 2000) * rule_utility AS targeted,
        coalesce(untargeted_customers, 20000) * rule_utility AS untargeted
    FROM ({_RULES_IN_SCENARIOS})
)"""

DASHBOARD_KPIS = f"""
WITH features AS (SELECT * EXCLUDE (user_id) FROM ({CUSTOMER_FEATURES}))
SELECT count(*) AS customer_count, least(4, count(DISTINCT features)) AS segment_count,
    (SELECT count(*) FROM ({BUSINESS_RULES})) AS rule_count,
    round_even(avg(avg_basket_size), 2) AS avg_basket_size, round_even(avg(total_orders), 2) AS avg_orders,
    round_even(avg(order_gap_std), 2) AS avg_order_gap_std
FROM features"""
