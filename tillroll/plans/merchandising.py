"""Jobs that build the business rules and the merchandising and planning tables derived from them.

Jobs that accept ``rules_dir`` read the business rules from it and fail if they are missing. If it is not set, they
mine the rules from ``data_dir`` using the given thresholds and the ``top_names`` best sellers (all names if None).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import rules, scenarios
from tillroll.operators.rules import METRIC_COLUMNS
from tillroll.operators.segments import compute_kpis
from tillroll.parallel import run_concurrently
from tillroll.plans.baskets import TOP_NAMES
from tillroll.plans.mining import (
    MIN_CONFIDENCE,
    MIN_LIFT,
    MIN_SUPPORT,
    mine_business_rules,
)
from tillroll.plans.segmentation import segment_customers
from tillroll.sources.artifacts import (
    BUSINESS_RULES,
    CUSTOMER_SEGMENTS,
    TOP_RULES_PER_ITEM,
)
from tillroll.sources.history import load_history
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.tables import Tables

_RULE_SCENARIO_KEYS = ("scenario_id", "antecedent", "consequent")


def business_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Rank the cross-sells that a shop can act on, and write ``business_rules.csv``.

    These are the rules with one name on each side, unless one name contains the other, like "Plum" and "Net of
    Plums". ``rule_rank`` goes by expected revenue, then lift, then confidence.
    """
    ranked = mine_business_rules(
        load_history(spark, data_dir), top_names, min_support, min_confidence, min_lift
    )
    BUSINESS_RULES.write(
        ranked.orderBy("rule_rank"), OutputWriter(spark, output_dir).folder
    )
    return ranked


def open_business_rules(
    spark: SparkSession,
    history_dir: str,
    rules_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Read business rules from ``rules_dir`` if set; otherwise mine them from ``history_dir``."""
    if rules_dir is None:
        return mine_business_rules(
            load_history(spark, history_dir),
            top_names,
            min_support,
            min_confidence,
            min_lift,
        )
    return BUSINESS_RULES.read(spark, rules_dir)


def top_rules_per_item(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_dir: str | None = None,
    limit: int = 3,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Select the top recommendations for each product and write ``top_rules_per_item.csv``.

    Returns the top ``limit`` business rules per antecedent, ranked by expected revenue.
    """
    ranked = open_business_rules(
        spark, data_dir, rules_dir, top_names, min_support, min_confidence, min_lift
    )
    top_rules = rules.top_n_per_antecedent(ranked, limit)
    TOP_RULES_PER_ITEM.write(top_rules, OutputWriter(spark, output_dir).folder)
    return top_rules.select(*TOP_RULES_PER_ITEM.schema)


def top_bundles(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    limit: int = 20,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Select the highest-ranked product pairs to promote as bundles.

    Returns the top ``limit`` business rules. Each direction of a pair has its own row.
    """
    ranked = open_business_rules(
        spark, data_dir, rules_dir, top_names, min_support, min_confidence, min_lift
    )
    bundles = ranked.filter(F.col("rule_rank") <= limit)
    return bundles.selectExpr(
        "int(rule_rank) AS rank",
        "antecedent",
        "consequent",
        *METRIC_COLUMNS,
        "expected_revenue",
    )


def rule_lookup(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Build a lookup table of business rules by product for bundle selection.

    Returns one row per antecedent with its consequents in rank order and its top rule's utility and expected revenue.
    """
    ranked = open_business_rules(
        spark, data_dir, rules_dir, top_names, min_support, min_confidence, min_lift
    )
    return rules.collect_bundle_partners(ranked)


def revenue_projection(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Project the monthly revenue gain of each business rule under each scenario in ``promo_scenarios``.

    The gain is the rule's expected revenue times the adoption-adjusted monthly orders. Null settings use defaults.
    """
    promo_scenarios = Tables(spark, data_dir)["promo_scenarios"]
    ranked = open_business_rules(
        spark, data_dir, rules_dir, top_names, min_support, min_confidence, min_lift
    )
    projected = scenarios.project_revenue(ranked, promo_scenarios)
    return projected.select(
        *_RULE_SCENARIO_KEYS, "effective_orders", "expected_revenue", "monthly_gain"
    )


def promotion_impact(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Compare targeted and untargeted discounts for each business rule and scenario.

    No sales uplift is assumed, so the ``_roi`` columns hold the discount cost as a negative amount.
    """
    promo_scenarios = Tables(spark, data_dir)["promo_scenarios"]
    ranked = open_business_rules(
        spark, data_dir, rules_dir, top_names, min_support, min_confidence, min_lift
    )
    impact = scenarios.estimate_promotion_impact(ranked, promo_scenarios)
    impact_columns = (
        "targeted_revenue",
        "targeted_roi",
        "untargeted_revenue",
        "untargeted_roi",
    )
    return impact.select(*_RULE_SCENARIO_KEYS, *impact_columns)


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Summarize customer segments and business rules as a single row of dashboard KPIs.

    Both are read from ``results_dir``. If it is not set, they are first built from ``data_dir`` and saved.
    """
    if results_dir is None:
        results_dir = OutputWriter(spark, None).folder
        mine = partial(
            business_rules,
            spark,
            data_dir,
            results_dir,
            top_names,
            min_support,
            min_confidence,
            min_lift,
        )
        run_concurrently(
            spark, [mine, partial(segment_customers, spark, data_dir, results_dir)]
        )
    return compute_kpis(
        CUSTOMER_SEGMENTS.read(spark, results_dir),
        BUSINESS_RULES.read(spark, results_dir),
    )
