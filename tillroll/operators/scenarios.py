"""Revenue and cost projections for each business rule under each planning scenario."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.parallel import get_shuffle_partitions

# Default values for null scenario settings.
SCENARIO_DEFAULTS = {
    "monthly_orders": 5000,
    "adoption_pct": 100,
    "discount_pct": 10,
    "targeted_customers": 2000,
    "untargeted_customers": 20000,
}
SCENARIOS_PER_BLOCK = 16
_TILES_PER_PARTITION = 16


def project_revenue(rules: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Add ``effective_orders`` (monthly orders that adopt a rule) and the resulting ``monthly_gain`` per scenario."""
    rule_scenarios = _cross_join_scenarios(rules, scenarios)
    projected_orders = rule_scenarios.withColumn(
        "effective_orders", F.expr("double(monthly_orders) * adoption_pct / 100")
    )
    return projected_orders.withColumn(
        "monthly_gain", F.expr("effective_orders * expected_revenue")
    )


def estimate_promotion_impact(rules: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Add the revenue from selling a rule's bundle at a discount, to a targeted and an untargeted audience.

    The ``_roi`` columns hold the cost of the discount: discounted revenue minus the same sales at full price.
    """
    metric_exprs = []
    for audience in ("targeted", "untargeted"):
        full_price_revenue = f"{audience}_customers * rule_utility"
        revenue = f"{full_price_revenue} * (1 - discount_pct / 100)"
        metric_exprs += [
            f"{revenue} AS {audience}_revenue",
            f"{revenue} - {full_price_revenue} AS {audience}_roi",
        ]
    return _cross_join_scenarios(rules, scenarios).selectExpr("*", *metric_exprs)


def _cross_join_scenarios(rules: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join rules with scenarios, since the output needs one row per combination.

    Scenarios are hashed into small blocks and rules into buckets, and every block is joined to every bucket. There are
    enough (block, bucket) tiles for all tasks, so the load is balanced even when neither side can be broadcast.
    """
    num_blocks = max(1, math.ceil(scenarios.count() / SCENARIOS_PER_BLOCK))
    num_buckets = math.ceil(
        _TILES_PER_PARTITION * get_shuffle_partitions(rules.sparkSession) / num_blocks
    )

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        num_salts: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        salted_df = df.withColumn(
            salt_col, F.pmod(F.hash(*df.columns), F.lit(num_salts))
        )
        return salted_df.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        )

    salted_scenarios = salt_and_replicate(
        scenarios.fillna(SCENARIO_DEFAULTS), "block", num_blocks, "bucket", num_buckets
    )
    salted_rules = salt_and_replicate(rules, "bucket", num_buckets, "block", num_blocks)
    return salted_rules.join(salted_scenarios, ["block", "bucket"]).drop(
        "block", "bucket"
    )
