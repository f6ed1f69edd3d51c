"""DuckDB SQL query for the expected artifact row counts after a full refresh."""

from tillroll.plans.customers_sql import CUSTOMER_FEATURES
from tillroll.plans.merchandising_sql import BUSINESS_RULES, TOP_RULES_PER_ITEM
from tillroll.plans.mining_sql import PRICED_RULES

ARTIFACT_ROW_COUNTS = f"""
SELECT 'merged_lines' AS artifact, 'enrich' AS stage, count(*) AS row_count FROM order_products
UNION ALL SELECT 'priced_lines', 'enrich', count(*) FROM order_products
UNION ALL SELECT 'customer_segments', 'segment', count(*) FROM ({CUSTOMER_FEATURES})
UNION ALL SELECT 'all_rules', 'mine', count(*) FROM ({PRICED_RULES})
UNION ALL SELECT 'business_rules', 'mine', count(*) FROM ({BUSINESS_RULES})
UNION ALL SELECT 'top_rules_per_item', 'mine', count(*) FROM ({TOP_RULES_PER_ITEM})"""
