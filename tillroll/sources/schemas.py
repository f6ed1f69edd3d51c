"""Explicit schemas. Types are never inferred from files, which prevents schema drift between runs."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

ORDER_PRODUCTS = {
    "order_id": "bigint",
    "product_id": "bigint",
    "add_to_cart_order": "int",
    "reordered": "int",
}
GROCERY_ORDERS = {
    "order_id": "bigint",
    "user_id": "bigint",
    "order_number": "int",
    "order_dow": "int",
    "order_hour_of_day": "int",
    "days_since_prior_order": "double",
}
PRODUCTS = {
    "product_id": "bigint",
    "product_name": "string",
    "aisle_id": "bigint",
    "department_id": "bigint",
}

RULE_SIDES_AS_TEXT = {"antecedents": "string", "consequents": "string"}
RULE_METRICS = {"support": "double", "confidence": "double", "lift": "double"}
INTEREST_METRICS = {
    "leverage": "double",
    "conviction": "double",
    "jaccard": "double",
    "kulczynski": "double",
}

SOURCE_TABLES: Mapping[str, Schema] = {
    "order_products": ORDER_PRODUCTS,
    "grocery_orders": GROCERY_ORDERS,
    "products": PRODUCTS,
    "aisles": {"aisle_id": "bigint", "aisle": "string"},
    "departments": {"department_id": "bigint", "department": "string"},
    "product_prices": {"product_id": "bigint", "price": "double"},
    "order_files": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "carts": {
        "cart_id": "bigint",
        "requested_at": "timestamp_ltz",
        "cart_items": "array<string>",
    },
    "typed_carts": {
        "cart_id": "bigint",
        "requested_at": "timestamp_ltz",
        "cart_text": "string",
        "top_k": "int",
    },
    "saved_rules": {
        "rule_id": "bigint",
        **RULE_SIDES_AS_TEXT,
        **RULE_METRICS,
        **INTEREST_METRICS,
    },
    "segment_rule_files": {
        "rule_id": "bigint",
        "file_name": "string",
        **RULE_SIDES_AS_TEXT,
        **RULE_METRICS,
    },
    "promo_scenarios": {
        "scenario_id": "bigint",
        "monthly_orders": "int",
        "adoption_pct": "int",
        "discount_pct": "int",
        "targeted_customers": "int",
        "untargeted_customers": "int",
    },
}
HISTORY_TABLES = (
    "order_products",
    "grocery_orders",
    "products",
    "aisles",
    "departments",
    "product_prices",
)

MERGED_LINES = {
    **ORDER_PRODUCTS,
    **GROCERY_ORDERS,
    **PRODUCTS,
    "aisle": "string",
    "department": "string",
}
PRICED_LINES = {**MERGED_LINES, "price": "double"}
CUSTOMER_FEATURES = {
    "user_id": "bigint",
    "total_orders": "bigint",
    "total_products": "bigint",
    "avg_basket_size": "double",
    "order_gap_std": "double",
    "unique_products": "bigint",
    "total_spent": "double",
}
CUSTOMER_SEGMENTS = {**CUSTOMER_FEATURES, "cluster": "int"}

_RULE_VALUE_METRICS = {"rule_utility": "double", "expected_revenue": "double"}
ALL_RULES = {
    "antecedents": "array<string>",
    "consequents": "array<string>",
    "support_count": "bigint",
    **RULE_METRICS,
    **INTEREST_METRICS,
    **_RULE_VALUE_METRICS,
}
BUSINESS_RULES = {
    "antecedent": "string",
    "consequent": "string",
    "rule_rank": "bigint",
    **RULE_METRICS,
    **_RULE_VALUE_METRICS,
}
TOP_RULES_PER_ITEM = {
    "antecedent": "string",
    "rank": "int",
    "consequent": "string",
    **RULE_METRICS,
    **_RULE_VALUE_METRICS,
}
RECOMMENDATIONS = {
    "cart_id": "bigint",
    "rank": "int",
    "product_name": "string",
    "source": "string",
}
PUBLISHED_RECOMMENDATIONS = {"cart_table": "string", **RECOMMENDATIONS}
ITEMSETS = {
    "itemset": "array<string>",
    "support_count": "bigint",
    "support": "double",
    "itemset_utility": "double",
    "expected_revenue": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )
