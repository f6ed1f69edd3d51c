"""Comparison of association rules across customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_n_per_group, with_rank, with_rank_per_group
from tillroll.operators.rules import SIDE_COLUMNS
from tillroll.operators.statistics import quantiles, value_counts
from tillroll.sources.scratch import stage

SEGMENT_FILE_REGEX = r"(?s)\Arules_segment_(.*)\.csv\z"

# Insight labels for segments with a below-median rule count and for all other segments, respectively.
FEW_RULES_INSIGHT = "Sparse behavior / diverse baskets"
MANY_RULES_INSIGHT = "Strong co-purchase structure"

# Round means to this many decimals before ranking, so floating-point summation order cannot break a tie.
_MEAN_DECIMALS = 11


def with_segment(df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` matches ``rules_segment_<segment>.csv`` and extract the ``segment``."""
    matched_df = df.filter(F.col("file_name").rlike(SEGMENT_FILE_REGEX))
    return matched_df.withColumn(
        "segment", F.regexp_extract("file_name", SEGMENT_FILE_REGEX, 1)
    )


def compare_segments(rules: DataFrame) -> DataFrame:
    """Return each segment's rule count, mean metrics, ``rank`` by mean lift and ``insight`` label."""
    agg_exprs = (
        "count(*) AS num_rules",
        "avg(confidence) AS avg_confidence",
        "avg(lift) AS avg_lift",
    )
    segment_stats = stage(rules.groupBy("segment").agg(*map(F.expr, agg_exprs)))
    median_rule_count = (
        quantiles(value_counts(segment_stats, ["num_rules"]), [50])
        .agg(F.max("above"))
        .scalar()
    )
    sort_order = [
        F.round(metric, _MEAN_DECIMALS).desc_nulls_last()
        for metric in ("avg_lift", "avg_confidence")
    ]
    insight = F.when(
        F.col("num_rules") < median_rule_count, FEW_RULES_INSIGHT
    ).otherwise(MANY_RULES_INSIGHT)
    ranked_segments = with_rank(segment_stats, "rank", [*sort_order, "segment"])
    return ranked_segments.withColumns(
        {"rank": F.col("rank").cast("int"), "insight": insight}
    )


def top_n_per_segment(rules: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` rules per segment by lift, then confidence."""
    sort_order = [F.desc_nulls_last("lift"), F.desc_nulls_last("confidence"), "rule_id"]
    return top_n_per_group(rules, ["segment"], sort_order, limit)


def count_shared_rules(rules: DataFrame, segments: DataFrame) -> DataFrame:
    """Count the distinct rules shared by each pair of ``segments``, including zero counts.

    To avoid a self-join, rules are first counted by the exact set of segments they appear in. Only these few sets,
    plus the set of all segments with a count of 0, are then exploded into segment pairs.
    """
    segment_set = F.sort_array(F.collect_set("segment")).alias("members")
    counts_by_segment_set = (
        rules.groupBy(*SIDE_COLUMNS)
        .agg(segment_set)
        .groupBy("members")
        .agg(F.count("*").alias("rules"))
    )
    return (
        counts_by_segment_set.union(segments.agg(segment_set, F.lit(0).alias("rules")))
        .select("*", F.posexplode("members").alias("place", "segment_a"))
        .withColumn(
            "segment_b", F.expr("explode(slice(members, place + 2, size(members)))")
        )
        .groupBy("segment_a", "segment_b")
        .agg(F.sum("rules").alias("shared_rules"))
    )


def rank_and_compare(rules: DataFrame) -> DataFrame:
    """Add a per-segment ``rank`` by lift, then confidence, and ``also_in``, the other segments containing the rule."""
    segment_set = F.sort_array(
        F.collect_set("segment").over(Window.partitionBy(*SIDE_COLUMNS))
    )
    rules_with_overlap = rules.withColumn(
        "also_in", F.array_remove(segment_set, F.col("segment"))
    )
    return with_rank_per_group(
        rules_with_overlap,
        "rank",
        ["segment"],
        [F.desc("lift"), F.desc("confidence"), *SIDE_COLUMNS],
    )
