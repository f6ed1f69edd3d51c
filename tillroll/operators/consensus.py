"""Select the association rules with the best mean rank across several metrics.

Ranking every rule on every metric would take five sorts and joins of the full table just to keep ten rows. A
fine-grained histogram avoids those shuffles and bounds each rule's ranks to within one bucket. The bounds prune almost
all rules, and exact ranks are computed only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small, salted_join
from tillroll.operators.ranking import top_n, with_preceding_aggregate
from tillroll.operators.statistics import value_counts
from tillroll.sources.scratch import stage

RULE_METRICS = ("confidence", "lift", "conviction", "jaccard", "kulczynski")

# Relative bucket width for magnitudes down to _MIN_METRIC_VALUE. 730,000 buckets cover the full range of doubles.
BUCKET_WIDTH = 0.002
_MIN_METRIC_VALUE = 1e-4


def top_rules_by_consensus(
    rules: DataFrame, limit: int = 10, metrics: Sequence[str] = RULE_METRICS
) -> DataFrame:
    """Return the ``limit`` rules with the lowest ``consensus_score``, the mean rank across their non-null metrics.

    Values are ranked in descending order, and ties receive their average rank.
    """
    candidates = stage(_select_candidates(rules, limit, metrics))
    min_values = candidates.agg(*(F.min(name).alias(name) for name in metrics)).first()
    # Values below the candidates' minimum cannot affect their ranks.
    masked = rules.withColumns(
        {name: F.when(F.col(name) >= min_values[name], F.col(name)) for name in metrics}
    )
    ranked = with_preceding_aggregate(
        value_counts(masked, metrics),
        "ahead",
        F.sum,
        "weight",
        [F.desc("value")],
        ["measure"],
    )
    ranks = ranked.selectExpr(
        "measure", "value", "coalesce(ahead, 0) + (weight + 1) / 2 AS mean_rank"
    )

    values = candidates.unpivot("rule_id", list(metrics), "measure", "value")
    by_rule = salted_join(values, ranks, ["value", "measure"]).groupBy("rule_id")
    return top_n(
        by_rule.agg(F.avg("mean_rank").alias("consensus_score")),
        ["consensus_score", "rule_id"],
        limit,
    )


def _select_candidates(
    rules: DataFrame, limit: int, metrics: Sequence[str]
) -> DataFrame:
    """Keep the rules whose best-case score is no worse than the ``limit``-th best worst-case score."""
    buckets = value_counts(
        rules.withColumns({name: _bucketize(name) for name in metrics}), metrics
    )
    worst_rank = F.sum("weight").over(
        Window.partitionBy("measure").orderBy(F.desc("value"))
    )
    buckets = broadcast_if_small(stage(buckets.withColumn("worst", worst_rank)))

    bounds = rules.selectExpr(
        "rule_id", *metrics, "0 AS ranks", "0L AS best_sum", "0L AS worst_sum"
    )
    for name in metrics:
        join_condition = (F.col("measure") == name) & (
            F.col("value") == _bucketize(name)
        )
        bounds = bounds.join(buckets, join_condition, "left").selectExpr(
            "rule_id",
            *metrics,
            "ranks + int(worst IS NOT NULL) AS ranks",
            "best_sum + coalesce(worst - weight + 1, 0) AS best_sum",
            "worst_sum + coalesce(worst, 0) AS worst_sum",
        )
    bounds = bounds.filter("ranks > 0")
    upper_bounds = (
        bounds.selectExpr("worst_sum / ranks AS score").orderBy("score").limit(limit)
    )
    is_candidate = (
        F.try_divide("best_sum", "ranks") <= upper_bounds.agg(F.max("score")).scalar()
    )
    return bounds.filter(is_candidate).select("rule_id", *metrics)


def _bucketize(measure: str) -> Column:
    """Map a metric to a log-scale bucket index that is monotonically non-decreasing in its value."""
    return F.rint(
        F.signum(measure) * F.log1p(F.abs(measure) / _MIN_METRIC_VALUE) / BUCKET_WIDTH
    )
