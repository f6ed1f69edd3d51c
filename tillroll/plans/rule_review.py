"""Analysis of saved association rules, overall or per segment.

``data_dir`` contains ``saved_rules`` or ``segment_rule_files``, or is the output directory of a mining run. Duplicate
rules are counted separately. Analyses that use only metrics keep rules with unparseable antecedents or consequents.
If a directory contains mined rules for both segment types, ``labeling`` selects 'cluster' or 'buyer_type'.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import rule_review, segment_rules, statistics
from tillroll.operators.consensus import top_rules_by_consensus
from tillroll.operators.rules import METRIC_COLUMNS, SIDE_COLUMNS, with_labels
from tillroll.parallel import run_concurrently, repartition_for_parsing
from tillroll.sources.artifacts import ALL_RULES
from tillroll.sources.files import MissingInputError, join_path, is_write_complete
from tillroll.sources.handovers import read_rule_files
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.scratch import stage
from tillroll.sources.tables import Tables

LENGTH_COLUMNS = ("antecedent_len", "consequent_len")
CORRELATED_METRICS = (
    *METRIC_COLUMNS,
    "rule_length",
    "leverage",
    "conviction",
    "jaccard",
)
LABELINGS = ("cluster", "buyer_type")
EXPORTED_BOARDS = ("confidence_top50", "lift_top15")


def read_saved_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``saved_rules``, falling back to the full output of a mining run. Rule sides are left unparsed."""
    tables = Tables(spark, folder)
    if "saved_rules" not in tables and ALL_RULES.is_stored(spark, folder):
        return read_rule_files(spark, ALL_RULES.path(folder))
    return tables["saved_rules"]


def list_mined_labelings(spark: SparkSession, folder: str) -> list[str]:
    """List the labelings (segment types) whose mined rules have been fully written to ``folder``."""
    return [
        labeling
        for labeling in LABELINGS
        if is_write_complete(spark, join_path(folder, f"rules_by_{labeling}.csv"))
    ]


def load_segment_rules(
    spark: SparkSession, folder: str, labeling: str | None = None
) -> DataFrame:
    """Load the rules mined for ``labeling``, with a ``segment`` column and unparsed rule sides.

    If ``labeling`` is omitted, read ``segment_rule_files``, falling back to the first mined labeling in ``folder``.
    """
    tables = Tables(spark, folder)
    mined_labelings = list_mined_labelings(spark, folder)
    if labeling is None and ("segment_rule_files" in tables or not mined_labelings):
        return segment_rules.with_segment(tables["segment_rule_files"])
    labeling = labeling or mined_labelings[0]
    if labeling not in mined_labelings:
        raise MissingInputError(
            f"Missing input: {folder} has no rules_by_{labeling}.csv."
        )
    rules = read_rule_files(
        spark, join_path(folder, f"rules_by_{labeling}.csv"), partitions=[labeling]
    )
    return rules.withColumnRenamed(labeling, "segment")


def import_saved_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import saved rules, parsing antecedents and consequents into sorted arrays of product names.

    Writes valid rows to ``clean_rules``, and rows with an unparseable side or a missing metric to ``rejected_rules``.
    The text is parsed with a regular expression and never evaluated.
    """
    raw_rules = read_saved_rules(spark, data_dir)
    writer = OutputWriter(spark, output_dir)
    tables = {
        "clean_rules": rule_review.clean_rules(raw_rules),
        "rejected_rules": rule_review.rejected_rules(raw_rules),
    }
    valid_rules, _ = run_concurrently(
        spark, (partial(writer.table, name, df) for name, df in tables.items())
    )
    return valid_rules.select(
        "rule_id", *SIDE_COLUMNS, *LENGTH_COLUMNS, "rule_length", *METRIC_COLUMNS
    )


def rule_leaderboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build four leaderboards of the top rules by lift and by confidence.

    Rule sides are formatted as display strings. Writes ``confidence_top50.csv`` and ``lift_top15.csv``.
    """
    top_rules = rule_review.build_leaderboards(
        stage(_rules(spark, data_dir).select("rule_id", *METRIC_COLUMNS))
    )
    output_columns = (
        "board",
        "rank",
        "rule_id",
        "antecedents_str",
        "consequents_str",
        *METRIC_COLUMNS,
    )
    leaderboards = stage(
        with_labels(_join_rule_sides(spark, data_dir, top_rules)).select(
            *output_columns
        )
    )
    writer = OutputWriter(spark, output_dir)
    exports = {
        name: leaderboards.filter(F.col("board") == name).drop("board")
        for name in EXPORTED_BOARDS
    }
    run_concurrently(
        spark,
        (partial(writer.csv, name, df, order=["rank"]) for name, df in exports.items()),
    )
    return leaderboards


def top_scored_rules(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top rules for each of five scores, since no single metric captures rule quality.

    Rules are ranked per ``score_name``; see :data:`tillroll.operators.rule_review.SCORES` for the formulas.
    """
    top_rules = rule_review.top_by_score(
        stage(
            _rules(spark, data_dir).select("rule_id", "rule_length", *METRIC_COLUMNS)
        ),
        limit,
    )
    return _join_rule_sides(spark, data_dir, top_rules).select(
        "score_name", "rank", "rule_id", *SIDE_COLUMNS, "score"
    )


def actionable_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all rules by actionability (confidence / rule length) and write ``actionable_rules.csv``.

    Shorter rules are easier to turn into promotions, so they rank above longer rules with the same confidence.
    """
    rule_columns = (*SIDE_COLUMNS, "rule_length", "confidence", "lift")
    ranked = rule_review.rank_by_actionability(
        _rules(spark, data_dir).select("rule_id", *rule_columns)
    )
    ranked = ranked.select("rule_id", "rank", *rule_columns, "actionability")
    OutputWriter(spark, output_dir).csv("actionable_rules", ranked, order=["rank"])
    return ranked


def sweet_spot_rules(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top short, high-confidence rules, ranked by actionability (confidence / rule length).

    A rule qualifies if its length is at most the median and its confidence is at least the mean.
    """
    rules = stage(
        _rules(spark, data_dir).select("rule_id", "rule_length", "confidence", "lift")
    )
    top_rules = _join_rule_sides(
        spark, data_dir, rule_review.select_sweet_spot_rules(rules, limit)
    )
    return top_rules.select(
        "rank", "rule_id", *SIDE_COLUMNS, "confidence", "lift", "actionability"
    )


def consensus_rules(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top rules by mean rank across interestingness measures.

    The score averages a rule's ranks on confidence, lift, conviction, Jaccard and Kulczynski, ignoring missing metrics.
    Lower is better.
    """
    return top_rules_by_consensus(
        _read_rules_with_valid_metrics(spark, data_dir), limit
    ).select("rank", "rule_id", "consensus_score")


def pareto_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules on the Pareto front of confidence and lift.

    A rule is dominated if another is at least as good on both metrics and better on one. Exact ties are all retained.
    """
    return rule_review.compute_pareto_front(
        _read_rules_with_valid_metrics(spark, data_dir)
    ).select("rule_id", *METRIC_COLUMNS)


def redundant_rules(
    spark: SparkSession, data_dir: str, prefer: str = "specific"
) -> DataFrame:
    """Flag rules made redundant by another rule with the same consequents and equal or higher confidence.

    By default, the other rule's antecedents must be a strict superset of the flagged rule's. With ``prefer='general'``
    they must be a strict subset.
    """
    return rule_review.flag_redundant(
        stage(_rules(spark, data_dir).select("rule_id", *SIDE_COLUMNS, "confidence")),
        prefer,
    )


def redundancy_counts(
    spark: SparkSession, data_dir: str, prefer: str = "specific"
) -> DataFrame:
    """Count redundant and non-redundant rules to show how many pruning would remove."""
    return (
        redundant_rules(spark, data_dir, prefer)
        .groupBy("is_redundant")
        .agg(F.count("*").alias("rule_count"))
    )


def pruned_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefer: str = "specific",
) -> DataFrame:
    """Drop redundant rules and write the rest to ``pruned_rules.csv``."""
    rules = stage(
        _rules(spark, data_dir).select("rule_id", *SIDE_COLUMNS, *METRIC_COLUMNS)
    )
    non_redundant = stage(
        rule_review.flag_redundant(rules, prefer)
        .filter("NOT is_redundant")
        .drop("is_redundant")
    )
    OutputWriter(spark, output_dir).csv("pruned_rules", non_redundant)
    return non_redundant


def high_impact_rules(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 0.6,
    min_lift: float = 2.0,
) -> DataFrame:
    """Return the rules with both high confidence and high lift.

    Three flags indicate whether a rule meets the fixed thresholds, the 90th percentile and the 85th percentile
    on both metrics.
    """
    rules = _read_rules_with_valid_metrics(spark, data_dir).select(
        "rule_id", "confidence", "lift"
    )
    return rule_review.select_high_impact_rules(rules, min_confidence, min_lift)


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary with the rule count, distinct antecedent and consequent counts, and mean metrics."""
    return rule_review.summary(_rules(spark, data_dir))


def rule_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for the rule metrics and the antecedent and consequent lengths.

    Returns one row per metric, with exact quartiles. Writes ``rule_statistics.csv``.
    """
    metrics = (*METRIC_COLUMNS, *LENGTH_COLUMNS)
    stats = statistics.describe(
        statistics.value_counts(_rules(spark, data_dir), metrics), metrics
    )
    stats = stage(stats.withColumnRenamed("measure", "metric"))
    OutputWriter(spark, output_dir).csv("rule_statistics", stats)
    return stats


def top_rule_sides(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most frequent antecedent and consequent itemsets.

    Each itemset is counted as a whole, regardless of the order in which its items were saved.
    """
    return rule_review.get_most_frequent_sides(_rules(spark, data_dir), limit).select(
        "side", "rank", "side_text", "rule_count"
    )


def item_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear most often in rules.

    Products are ranked separately by appearances in antecedents, in consequents, and on either side.
    """
    return rule_review.get_most_frequent_items(_rules(spark, data_dir)).select(
        "side", "rank", "product_name", "appearances"
    )


def rule_strength_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rules from 'Weak' to 'Very Strong' by confidence and lift, and count the rules in each class."""
    by_strength = _read_rules_with_valid_metrics(spark, data_dir).groupBy(
        rule_review.strength().alias("strength")
    )
    return by_strength.agg(F.count("*").alias("rule_count"))


def rule_metric_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute histograms of support, confidence and lift.

    Returns one row per metric and equal-width bin, including empty bins.
    """
    values = (
        _read_rules_with_valid_metrics(spark, data_dir)
        .unpivot([], list(METRIC_COLUMNS), "measure", "value")
        .withColumn("weight", F.lit(1))
    )
    histograms = statistics.histogram(values, bins)
    return histograms.withColumnsRenamed(
        {"measure": "metric", "value_count": "rule_count"}
    )


def rule_density(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute a 2D histogram of support and lift, to show whether high-lift rules all have low support.

    Returns one row per heatmap cell, including empty cells.
    """
    grid = statistics.density_grid(
        _read_rules_with_valid_metrics(spark, data_dir), "support", "lift", bins
    )
    return grid.withColumnRenamed("value_count", "rule_count")


def rule_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full Pearson correlation matrix of the rule metrics.

    Each pair of metrics uses only the rules where both are finite, since conviction is often infinite.
    """
    return statistics.correlations(_rules(spark, data_dir), CORRELATED_METRICS)


def confidence_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.2, 0.3, 0.4, 0.5, 0.6),
) -> DataFrame:
    """Compute the rule count and mean lift at each minimum confidence threshold."""
    return rule_review.sweep_confidence(
        _read_rules_with_valid_metrics(spark, data_dir), thresholds
    )


def quality_by_rule_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean confidence and lift by rule length (number of items)."""
    return rule_review.summarize_quality_by(_rules(spark, data_dir), "rule_length")


def quality_by_support_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean confidence and lift by support quintile.

    Rules with equal support share a bin, so there may be fewer than five bins.
    """
    return rule_review.summarize_quality_by_support(
        _read_rules_with_valid_metrics(spark, data_dir)
    )


def segment_rule_report(
    spark: SparkSession, data_dir: str, labeling: str | None = None
) -> DataFrame:
    """Rank segments by the mean lift of their saved rules, to compare cross-selling potential.

    Each ``rules_segment_<segment>.csv`` file defines a segment; other files are ignored. Segments with fewer rules
    than the median are labeled as having diverse baskets.
    """
    return segment_rules.compare_segments(load_segment_rules(spark, data_dir, labeling))


def top_rules_per_segment(
    spark: SparkSession, data_dir: str, limit: int = 5, labeling: str | None = None
) -> DataFrame:
    """Return the top rules in each segment, ranked by lift and then confidence.

    Antecedents and consequents are returned unparsed.
    """
    top_rules = segment_rules.top_n_per_segment(
        load_segment_rules(spark, data_dir, labeling), limit
    )
    return top_rules.select(
        "segment", "rank", "rule_id", *SIDE_COLUMNS, "confidence", "lift"
    )


def segment_rule_overlap(
    spark: SparkSession, data_dir: str, labeling: str | None = None
) -> DataFrame:
    """Count the distinct rules shared by each pair of segments.

    Rules are matched on antecedents and consequents only. Pairs with no shared rules are included with a count of 0.
    """
    rules = load_segment_rules(spark, data_dir, labeling)
    return segment_rules.count_shared_rules(
        rule_review.parse_sides(repartition_for_parsing(rules, "rule_id")), rules
    )


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_review.clean_rules(read_saved_rules(spark, data_dir))


def _join_rule_sides(
    spark: SparkSession, data_dir: str, shortlist: DataFrame
) -> DataFrame:
    """Add parsed rule sides to a shortlist ranked on metrics alone. Its bounded size makes it safe to broadcast."""
    raw_sides = read_saved_rules(spark, data_dir).select("rule_id", *SIDE_COLUMNS)
    return rule_review.parse_sides(raw_sides.join(F.broadcast(shortlist), "rule_id"))


def _read_rules_with_valid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_saved_rules(spark, data_dir).filter(rule_review.has_valid_metrics())
