"""Validation, scoring and summaries of association rules, whether mined here or imported as text.

Input rules need a unique ``rule_id``, support, confidence, lift and, where used, antecedents and consequents as
sorted arrays. Rule tables grow with every appended file, so these functions do not assume they are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import is_finite
from tillroll.functions.sets import subset, subset_masks
from tillroll.functions.text import is_name_set, parse_name_set
from tillroll.operators.containment import join_subsets
from tillroll.operators.joins import broadcast_if_small, shuffled_join
from tillroll.operators.ranking import (
    top_n,
    top_n_per_group,
    with_preceding_aggregate,
    with_rank,
)
from tillroll.operators.rules import (
    METRIC_COLUMNS,
    SIDE_COLUMNS,
    with_labels,
    with_lengths,
)
from tillroll.operators.statistics import quantiles, value_counts
from tillroll.parallel import repartition_for_parsing
from tillroll.sources.scratch import stage

# Row limit and sort metrics (all descending) for each leaderboard.
LEADERBOARDS = {
    "lift_top10": (10, ("lift", "confidence", "support")),
    "lift_top15": (15, ("lift", "confidence")),
    "confidence_top50": (50, ("confidence", "lift", "support")),
    "confidence_top10": (10, ("confidence", "lift")),
}

# SQL expressions for scoring a rule; higher is better.
SCORES = {
    "rule_score": "confidence * lift",
    "stability_score": "confidence * support",
    "explainability": "1 / rule_length",
    "novelty": "lift * (1 - support)",
    "quality_index": "0.4D * confidence + 0.4D * relative_lift + 0.2D * relative_support",
}

# Strength classes with their minimum confidence and lift. The first matching class applies.
STRENGTH_CLASSES = (
    ("Very Strong", 0.7, 1.8),
    ("Strong", 0.5, 1.4),
    ("Moderate", 0.3, 1.2),
)
WEAKEST_CLASS = "Weak"

# Up to this many antecedents, enumerating all subsets is cheaper than a containment join against the rules.
_MAX_SHORT_SIDE_LENGTH = 4

# Relative tolerance for floating-point summation error when comparing a value with a mean.
_SUMMATION_TOLERANCE = 1e-13


def has_valid_metrics() -> Column:
    """Check that support, confidence and lift are all non-null and finite."""
    return F.coalesce(
        reduce(Column.__and__, map(is_finite, METRIC_COLUMNS)), F.lit(False)
    )


def has_parsable_sides() -> Column:
    """Check that both sides can be parsed as sets of product names."""
    return F.coalesce(
        reduce(Column.__and__, map(is_name_set, SIDE_COLUMNS)), F.lit(False)
    )


def parse_sides(raw_rules: DataFrame) -> DataFrame:
    """Parse both sides into sorted arrays of distinct names, dropping rows that cannot be parsed."""
    return raw_rules.filter(has_parsable_sides()).withColumns(
        {side: parse_name_set(side) for side in SIDE_COLUMNS}
    )


def clean_rules(raw_rules: DataFrame) -> DataFrame:
    """Return the valid rows of a saved rule table, with parsed sides and length columns."""
    return with_lengths(
        parse_sides(
            repartition_for_parsing(raw_rules.filter(has_valid_metrics()), "rule_id")
        )
    )


def rejected_rules(raw_rules: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_rules` drops, with a rejection ``reason``."""
    reason = F.when(~has_parsable_sides(), "unreadable_side").when(
        ~has_valid_metrics(), "missing_figure"
    )
    return raw_rules.withColumn("reason", reason).filter("reason IS NOT NULL")


def build_leaderboards(
    rules: DataFrame,
    leaderboards: Mapping[str, tuple[int, Sequence[str]]] = LEADERBOARDS,
) -> DataFrame:
    """Return the top rules for each leaderboard, identified by ``board`` and ``rank``."""
    rankings = (
        top_n(rules, [*map(F.desc, metrics), "rule_id"], limit).withColumn(
            "board", F.lit(name)
        )
        for name, (limit, metrics) in leaderboards.items()
    )
    return reduce(DataFrame.union, rankings)


def with_scores(rules: DataFrame) -> DataFrame:
    """Add a column for each of :data:`SCORES`. ``quality_index`` is null if the maximum lift or support is 0."""
    max_metrics = rules.selectExpr(
        "struct(max(lift) AS lift, max(support) AS support)"
    ).scalar()
    normalized_rules = rules.withColumn("largest", max_metrics).selectExpr(
        "*",
        "try_divide(lift, largest.lift) AS relative_lift",
        "try_divide(support, largest.support) AS relative_support",
    )
    return normalized_rules.selectExpr(
        *rules.columns, *(f"{formula} AS {name}" for name, formula in SCORES.items())
    )


def top_by_score(rules: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` rules for each score, identified by ``score_name`` and ``rank``."""
    scored_rules = with_scores(rules)
    score_dfs = (
        scored_rules.selectExpr(
            *rules.columns, f"'{name}' AS score_name", f"{name} AS score"
        )
        for name in SCORES
    )
    rankings = (
        top_n(df.filter("score IS NOT NULL"), [F.desc("score"), "rule_id"], limit)
        for df in score_dfs
    )
    return reduce(DataFrame.union, rankings)


def with_actionability(rules: DataFrame) -> DataFrame:
    """Add ``actionability`` (confidence divided by rule length), which favours short, reliable rules."""
    return rules.withColumn("actionability", F.expr("confidence / rule_length"))


def rank_by_actionability(rules: DataFrame) -> DataFrame:
    """Add ``actionability`` and a ``rank`` by descending actionability."""
    return with_rank(
        with_actionability(rules), "rank", [F.desc("actionability"), "rule_id"]
    )


def select_sweet_spot_rules(rules: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most actionable rules with at most median length and at least mean confidence."""
    max_length = (
        quantiles(value_counts(rules, ["rule_length"]), [50])
        .agg(F.max("below"))
        .scalar()
    )
    min_confidence = rules.selectExpr(
        f"avg(confidence) - abs(avg(confidence)) * {_SUMMATION_TOLERANCE}"
    ).scalar()
    eligible_rules = rules.filter(
        (F.col("rule_length") <= max_length) & (F.col("confidence") >= min_confidence)
    )
    return top_n(
        with_actionability(eligible_rules), [F.desc("actionability"), "rule_id"], limit
    )


def compute_pareto_front(rules: DataFrame) -> DataFrame:
    """Return the rules that are not Pareto-dominated on confidence and lift.

    In descending confidence order, the maximum lift at each confidence is on the front if it exceeds all earlier lifts.
    """
    max_lifts = rules.groupBy("confidence").agg(F.max("lift").alias("lift"))
    running_max = with_preceding_aggregate(
        max_lifts, "record", F.max, "lift", [F.desc("confidence")]
    )
    pareto_front = stage(
        running_max.filter("record IS NULL OR lift > record").select(
            "confidence", "lift"
        )
    )
    return rules.join(
        broadcast_if_small(pareto_front), ["confidence", "lift"], "left_semi"
    ).select(*rules.columns)


def flag_redundant(rules: DataFrame, prefer: str = "specific") -> DataFrame:
    """Add ``is_redundant``, true when a preferred rule has the same consequents and equal or higher confidence.

    With ``prefer='specific'``, the preferred rule's antecedents are a proper superset of this rule's. With
    ``prefer='general'``, they are a proper subset, so the shortest rules remain unflagged.

    No lookup is broadcast: each grows with the rule count and takes several times its stored size as a hash table.
    """
    if prefer not in ("specific", "general"):
        raise ValueError(f"prefer is 'specific' or 'general', not {prefer!r}.")
    flagged_role = "general" if prefer == "specific" else "specific"
    distinct_rules = stage(
        rules.groupBy(*SIDE_COLUMNS).agg(F.max("confidence").alias("best"))
    )

    def alias_for_role(role: str) -> DataFrame:
        return distinct_rules.selectExpr(
            f"antecedents AS {role}", "consequents", f"best AS {role}_best"
        )

    general_rules = alias_for_role("general")
    specific_rules = alias_for_role("specific")
    masks = F.explode(subset_masks("specific", proper=True))
    subset_pairs = specific_rules.filter(
        F.size("specific").between(2, _MAX_SHORT_SIDE_LENGTH)
    ).withColumn("mask", masks)
    subset_pairs = subset_pairs.withColumn("general", subset("specific", "mask")).drop(
        "mask"
    )
    if prefer == "general":
        subset_pairs = shuffled_join(
            subset_pairs, general_rules, ["general", "consequents"]
        )
    long_rules = specific_rules.filter(F.size("specific") > _MAX_SHORT_SIDE_LENGTH)
    if not long_rules.isEmpty():
        long_rules = stage(long_rules)
        antecedent_items = long_rules.select(
            "consequents", F.explode("specific").alias("name")
        ).distinct()
        candidate_rules = shuffled_join(
            general_rules.withColumn("name", F.get("general", 0)),
            antecedent_items,
            antecedent_items.columns,
        ).drop("name")
        matches = join_subsets(
            stage(candidate_rules),
            "general",
            long_rules,
            "specific",
            by=["consequents"],
            join=shuffled_join,
        )
        subset_pairs = subset_pairs.union(
            matches.filter("size(general) < size(specific)").select(
                *subset_pairs.columns
            )
        )
    by_rule = subset_pairs.groupBy(
        F.col(flagged_role).alias("antecedents"), "consequents"
    )
    preferred_confidences = by_rule.agg(F.max(f"{prefer}_best").alias("rival"))
    return shuffled_join(rules, preferred_confidences, SIDE_COLUMNS, "left").selectExpr(
        *rules.columns, "coalesce(rival >= confidence, false) AS is_redundant"
    )


def select_high_impact_rules(
    rules: DataFrame,
    min_confidence: float = 0.6,
    min_lift: float = 2.0,
    percentiles: Sequence[int] = (90, 85),
) -> DataFrame:
    """Return rules whose confidence and lift meet fixed (``passes_fixed``) or percentile (``passes_q<pct>``) cutoffs."""
    quantile_rows = quantiles(
        value_counts(rules, ["confidence", "lift"]), percentiles
    ).collect()
    cutoffs = {(row.measure, row.pct): row.above for row in quantile_rows}
    thresholds = {
        f"passes_q{pct}": (cutoffs.get(("confidence", pct)), cutoffs.get(("lift", pct)))
        for pct in percentiles
    }
    flags = {
        name: (F.col("confidence") >= confidence) & (F.col("lift") >= lift)
        for name, (confidence, lift) in {
            "passes_fixed": (min_confidence, min_lift),
            **thresholds,
        }.items()
    }
    return rules.withColumns(flags).filter(" OR ".join(flags))


def summary(rules: DataFrame) -> DataFrame:
    """Return one row of summary statistics. ``lift_gain`` is the mean improvement over independence."""
    return rules.selectExpr(
        "count(*) AS rule_count",
        *(f"count(DISTINCT {side}) AS distinct_{side}" for side in SIDE_COLUMNS),
        *(f"avg({metric}) AS avg_{metric}" for metric in METRIC_COLUMNS),
        "max(lift) AS max_lift",
        "avg(lift) - 1 AS lift_gain",
    )


def get_most_frequent_sides(rules: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most frequent antecedent sets and consequent sets, formatted as ``side_text``."""
    unpivot_expr = "stack(2, 'antecedent', antecedents_str, 'consequent', consequents_str) AS (side, side_text)"
    counts = (
        with_labels(rules)
        .selectExpr(unpivot_expr)
        .groupBy("side", "side_text")
        .agg(F.count("*").alias("rule_count"))
    )
    return top_n_per_group(counts, ["side"], [F.desc("rule_count"), "side_text"], limit)


def get_most_frequent_items(
    rules: DataFrame, per_side_limit: int = 15, overall_limit: int = 20
) -> DataFrame:
    """Return the products with the most ``appearances`` as an 'antecedent', as a 'consequent' and as 'either'."""
    counts = (
        rules.selectExpr(
            "size(antecedents) AS split",
            "posexplode(concat(antecedents, consequents)) AS (place, name)",
        )
        .groupBy(F.col("name").alias("product_name"))
        .agg(
            F.expr("count_if(place < split) AS antecedent"),
            F.expr("count_if(place >= split) AS consequent"),
            F.expr("count(*) AS either"),
        )
        .unpivot(
            "product_name",
            ["antecedent", "consequent", "either"],
            "side",
            "appearances",
        )
        .filter("appearances > 0")
    )
    ranked_items = top_n_per_group(
        counts,
        ["side"],
        [F.desc("appearances"), "product_name"],
        max(per_side_limit, overall_limit),
    )
    return ranked_items.filter(
        F.col("rank")
        <= F.when(F.col("side") == "either", overall_limit).otherwise(per_side_limit)
    )


def strength() -> Column:
    """Classify a rule according to :data:`STRENGTH_CLASSES`."""
    class_matches = (
        F.when((F.col("confidence") >= confidence) & (F.col("lift") >= lift), name)
        for name, confidence, lift in STRENGTH_CLASSES
    )
    return F.coalesce(*class_matches, F.lit(WEAKEST_CLASS))


def sweep_confidence(rules: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute ``rule_count`` and ``avg_lift`` at each ``min_confidence`` threshold in a single pass."""
    threshold_aggs = ", ".join(
        f"struct({threshold!r}D AS min_confidence, count_if(confidence >= {threshold!r}D) AS rule_count, "
        f"avg(lift) FILTER (WHERE confidence >= {threshold!r}D) AS avg_lift)"
        for threshold in map(float, thresholds)
    )
    return rules.selectExpr(f"array({threshold_aggs}) AS levels").select(
        F.inline("levels")
    )


def summarize_quality_by(rules: DataFrame, group_col: Column | str) -> DataFrame:
    """Compute ``rule_count``, ``avg_confidence`` and ``avg_lift`` for each group."""
    return rules.groupBy(group_col).agg(
        F.count("*").alias("rule_count"),
        F.avg("confidence").alias("avg_confidence"),
        F.avg("lift").alias("avg_lift"),
    )


def summarize_quality_by_support(
    rules: DataFrame, percentiles: Sequence[int] = (0, 20, 40, 60, 80, 100)
) -> DataFrame:
    """Apply :func:`summarize_quality_by` to support quantile bins, numbered from 1.

    Bins are right-inclusive, and the first also includes the minimum. Duplicate edges are merged, so ties share a bin.
    """
    quantile_rows = sorted(
        quantiles(value_counts(rules, ["support"]), percentiles).collect(),
        key=lambda edge: edge.pct,
    )
    edges = list(
        {
            (edge.below, edge.hundredths if edge.above > edge.below else 0): edge
            for edge in quantile_rows
        }.values()
    )
    bin_number = sum(
        ((F.col("support") > edge.below).cast("int") for edge in edges[1:-1]), F.lit(1)
    )
    edge_values = F.lit([edge.quantile for edge in edges + edges[-1:]]).cast(
        "array<double>"
    )
    bins = summarize_quality_by(rules.withColumn("bin", bin_number), "bin")
    start = F.get(edge_values, F.col("bin") - 1)
    end = F.get(edge_values, "bin")
    return bins.select(
        "bin", start.alias("bin_start"), end.alias("bin_end"), *bins.columns[1:]
    )
