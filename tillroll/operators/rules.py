"""Association rule generation from frequent itemsets, with metrics, expected revenue and ranking.

All metrics derive from four counts: the total ``basket_count``, and the number of baskets that contain both sides
(``support_count``), the antecedents (``antecedent_count``) and the consequents (``consequent_count``). A rule's
sides are the arrays ``antecedents`` and ``consequents``; a *pair rule* has one ``antecedent`` and one ``consequent``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import (
    fraction_sort_key,
    ratio_at_least,
    format_two_decimals,
    as_wide_integer,
)
from tillroll.functions.sets import subset, subset_masks
from tillroll.functions.text import is_similar_name, join_names
from tillroll.operators.itemsets import MinSupport
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ranking import top_n_per_group, with_rank

SIDE_COLUMNS = ("antecedents", "consequents")
PAIR_COLUMNS = ("antecedent", "consequent")
METRIC_COLUMNS = ("support", "confidence", "lift")

# Rule description templates for merchandisers. Arguments: antecedents, consequents, confidence, lift.
SENTENCE_TEMPLATE = "If a customer buys [%1$s], they are likely to buy [%2$s] (confidence=%3$s, lift=%4$s)"
LIFT_SENTENCE_TEMPLATE = (
    "When customers buy %1$s, they are %4$s× more likely to buy %2$s (confidence=%3$s)."
)


def derive_rules(
    itemsets: DataFrame,
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split frequent itemsets into two non-empty sides and return all rules meeting both thresholds, with metrics."""

    def get_side_counts(side: str) -> DataFrame:
        return broadcast_if_small(
            itemsets.selectExpr(
                *by, f"itemset AS {side}s", f"support_count AS {side}_count"
            )
        )

    candidate_rules = (
        itemsets.filter("size(itemset) > 1")
        .withColumn("mask", F.explode_outer(subset_masks("itemset", proper=True)))
        .withColumns(
            {
                "antecedents": subset("itemset", "mask"),
                "consequents": subset("itemset", "~mask"),
            }
        )
        .drop("itemset", "mask")
        .join(get_side_counts("antecedent"), [*by, "antecedents"])
        .join(get_side_counts("consequent"), [*by, "consequents"])
    )
    return with_metrics(
        candidate_rules.filter(meets_thresholds(min_confidence, min_lift))
    )


def derive_pairs(
    frequent_pairs: DataFrame,
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Expand frequent pairs in both directions and return the rules meeting both thresholds, with metrics."""
    direction_structs = (
        f"struct({antecedent} AS antecedent, {consequent} AS consequent, {antecedent}_count AS antecedent_count, "
        f"{consequent}_count AS consequent_count)"
        for antecedent, consequent in (("rare", "common"), ("common", "rare"))
    )
    inline_expr = f"inline(array({', '.join(direction_structs)}))"
    candidate_rules = frequent_pairs.selectExpr(
        *by, inline_expr, "support_count", "basket_count"
    )
    return with_metrics(
        candidate_rules.filter(meets_thresholds(min_confidence, min_lift))
    )


def meets_thresholds(min_confidence: float, min_lift: float) -> Column:
    """Check that a rule's confidence and lift meet the thresholds, using exact fractions."""
    return ratio_at_least(*_confidence_fraction(), min_confidence) & ratio_at_least(
        *_lift_fraction(), min_lift
    )


def with_metrics(rules: DataFrame) -> DataFrame:
    """Add ``support``, ``confidence`` and ``lift``."""
    return rules.selectExpr(
        "*",
        "support_count / basket_count AS support",
        "support_count / antecedent_count AS confidence",
        "double(support_count) * basket_count / (double(antecedent_count) * consequent_count) AS lift",
    )


def with_interest_metrics(rules: DataFrame) -> DataFrame:
    """Add the support of each side, ``leverage``, ``conviction``, ``jaccard`` and ``kulczynski``.

    Conviction is infinite when confidence is 1.
    """
    return rules.selectExpr(
        "*",
        "antecedent_count / basket_count AS antecedent_support",
        "consequent_count / basket_count AS consequent_support",
    ).selectExpr(
        "*",
        "support - antecedent_support * consequent_support AS leverage",
        "coalesce(try_divide(1 - consequent_support, 1 - confidence), double('inf')) AS conviction",
        "support_count / (antecedent_count + consequent_count - support_count) AS jaccard",
        "(confidence + support_count / consequent_count) / 2 AS kulczynski",
    )


def with_expected_revenue(
    df: DataFrame, utility_col: str = "rule_utility"
) -> DataFrame:
    """Add the total item price in currency units as ``utility_col``, and the ``expected_revenue`` per basket."""
    price = F.col("cents") / 100
    return df.withColumns(
        {utility_col: price, "expected_revenue": F.col("support") * price}
    )


def with_labels(rules: DataFrame) -> DataFrame:
    """Add each side as readable text: ``antecedents_str`` and ``consequents_str``."""
    return rules.withColumns({f"{side}_str": join_names(side) for side in SIDE_COLUMNS})


def with_lengths(rules: DataFrame) -> DataFrame:
    """Add the item count of each side and the total ``rule_length``."""
    return rules.selectExpr(
        "*",
        "size(antecedents) AS antecedent_len",
        "size(consequents) AS consequent_len",
        "size(antecedents) + size(consequents) AS rule_length",
    )


def with_sentences(rules: DataFrame) -> DataFrame:
    """Add two human-readable descriptions of each rule: ``sentence`` and ``lift_sentence``."""
    format_args = [
        *map(join_names, SIDE_COLUMNS),
        format_two_decimals(*_confidence_fraction()),
        format_two_decimals(*_lift_fraction()),
    ]
    return rules.withColumns(
        {
            "sentence": F.format_string(SENTENCE_TEMPLATE, *format_args),
            "lift_sentence": F.format_string(LIFT_SENTENCE_TEMPLATE, *format_args),
        }
    )


def select_pair_rules(rules: DataFrame) -> DataFrame:
    """Select the rules with a single item on each side and convert them to pair rules."""
    one_to_one_rules = rules.filter("size(antecedents) = 1 AND size(consequents) = 1")
    return one_to_one_rules.withColumns(
        {name: F.get(side, 0) for name, side in zip(PAIR_COLUMNS, SIDE_COLUMNS)}
    ).drop(*SIDE_COLUMNS)


def rank_by_revenue(pair_rules: DataFrame) -> DataFrame:
    """Build the business rules: drop pairs with near-identical names and add a ``rule_rank`` by expected revenue."""
    revenue = as_wide_integer("support_count") * as_wide_integer("cents")
    dissimilar_pairs = pair_rules.filter(~is_similar_name(*PAIR_COLUMNS))
    return with_rank(
        dissimilar_pairs,
        "rule_rank",
        [revenue.desc(), _lift_sort_key(), _confidence_sort_key(), *PAIR_COLUMNS],
    )


def rank_by_lift(pair_rules: DataFrame) -> DataFrame:
    """Add a ``rule_rank`` by lift, then confidence."""
    return with_rank(
        pair_rules,
        "rule_rank",
        [_lift_sort_key(), _confidence_sort_key(), *PAIR_COLUMNS],
    )


def rank_by_confidence(
    pair_rules: DataFrame, ties: Sequence[str] = PAIR_COLUMNS
) -> DataFrame:
    """Add a ``rule_rank`` by confidence, then lift, then the tie-breaker columns in ``ties``."""
    return with_rank(
        pair_rules, "rule_rank", [_confidence_sort_key(), _lift_sort_key(), *ties]
    )


def top_n_per_antecedent(ranked_rules: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` rules per antecedent by ``rule_rank``, with their ``rank`` within the group."""
    return top_n_per_group(ranked_rules, ["antecedent"], ["rule_rank"], limit)


def collect_bundle_partners(ranked_rules: DataFrame) -> DataFrame:
    """Collect each antecedent's consequents in rank order, with the utility and expected revenue of its top rule.

    The array size is bounded by the number of frequent items.
    """
    return ranked_rules.groupBy("antecedent").agg(
        F.expr(
            "sort_array(collect_list(struct(rule_rank, consequent))).consequent AS consequents"
        ),
        F.count("*").cast("int").alias("rule_count"),
        F.min_by("rule_utility", "rule_rank").alias("best_rule_utility"),
        F.min_by("expected_revenue", "rule_rank").alias("best_expected_revenue"),
    )


def rules_for_pairs(ranked_rules: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the rules whose ``antecedent`` and ``consequent`` match a row in ``pairs``."""
    return ranked_rules.join(pairs, list(PAIR_COLUMNS), "left_semi")


def count_by_support(
    itemsets: DataFrame, rules: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``itemset_count`` and ``rule_count`` at each ``min_support`` threshold, including zero counts."""
    support_counts = itemsets.selectExpr(
        "support_count", "basket_count", "false AS is_rule"
    ).union(rules.selectExpr("support_count", "basket_count", "true"))
    threshold_aggs = []
    for min_support in thresholds:
        is_frequent = MinSupport(min_support).is_reached()
        itemset_count = F.count_if(is_frequent & ~F.col("is_rule")).alias(
            "itemset_count"
        )
        rule_count = F.count_if(is_frequent & F.col("is_rule")).alias("rule_count")
        threshold_aggs.append(
            F.struct(
                F.lit(float(min_support)).alias("min_support"),
                itemset_count,
                rule_count,
            )
        )
    return support_counts.agg(F.array(*threshold_aggs).alias("levels")).select(
        F.inline("levels")
    )


def _confidence_sort_key() -> Column:
    return fraction_sort_key("support_count", "antecedent_count").desc()


def _lift_sort_key() -> Column:
    """Return a descending lift sort key, omitting ``basket_count`` as it is constant for rules from the same baskets."""
    return fraction_sort_key(
        "support_count", "antecedent_count", "consequent_count"
    ).desc()


def _confidence_fraction() -> tuple[Column, Column]:
    return as_wide_integer("support_count"), as_wide_integer("antecedent_count")


def _lift_fraction() -> tuple[Column, Column]:
    return as_wide_integer("support_count") * as_wide_integer(
        "basket_count"
    ), as_wide_integer("antecedent_count") * as_wide_integer("consequent_count")
