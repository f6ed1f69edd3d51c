"""Validate association rules against holdout baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED, is_in_sample
from tillroll.functions.exact import ratio_at_least, as_wide_integer
from tillroll.operators.containment import join_subsets
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage

TRAIN, HOLDOUT = "train", "holdout"


def split_label(
    train_share: float = 0.8, seed: int = SEED, order_id: Column | str = "order_id"
) -> Column:
    """Label an order as 'train' or 'holdout'. The assignment is stable as new orders are added."""
    return F.when(is_in_sample(order_id, train_share, seed), TRAIN).otherwise(HOLDOUT)


def split_item_baskets(lines: DataFrame) -> DataFrame:
    """Aggregate lines with an ``item`` column into one row per ``order_id`` with its distinct ``items`` and ``split``.

    The split is derived from an aggregate so that Spark cannot push down a filter on it and hash every line.
    """
    split = split_label(order_id=F.first("order_id")).alias("split")
    return lines.groupBy("order_id").agg(F.collect_set("item").alias("items"), split)


def split_baskets(lines: DataFrame, split: Column) -> DataFrame:
    """Build ``product_name`` baskets labeled with their ``split``, dropping names absent from the training set.

    Holdout baskets that end up empty are kept because they still count towards holdout support.
    """
    named_lines = lines.filter("product_name IS NOT NULL")
    train_names = stage(
        named_lines.filter(split == TRAIN)
        .select("product_name", F.lit(True).alias("seen"))
        .distinct()
    )
    baskets = (
        named_lines.join(broadcast_if_small(train_names), "product_name", "left")
        .groupBy("order_id")
        .agg(
            F.expr(
                "sort_array(collect_set(product_name) FILTER (WHERE seen)) AS item_names"
            ),
            F.expr(
                "size(collect_set(product_name) FILTER (WHERE seen IS NULL)) AS dropped_count"
            ),
        )
    )
    return baskets.select(
        "order_id", split.alias("split"), "item_names", "dropped_count"
    )


def drop_popular_consequents(
    rules: DataFrame, itemsets: DataFrame, popularity_cap: float = 0.1
) -> DataFrame:
    """Keep rules whose mean consequent support (``consequent_popularity``) is strictly below ``popularity_cap``.

    Recommending products that most customers already buy adds no revenue.
    """
    item_counts = itemsets.filter("size(itemset) = 1").selectExpr(
        "itemset[0] AS item", "support_count AS item_count"
    )
    denominator = as_wide_integer("basket_count") * F.size("consequents")
    return (
        rules.withColumn("item", F.explode("consequents"))
        .join(broadcast_if_small(item_counts), "item")
        .groupBy(*rules.columns)
        .agg(F.sum("item_count").alias("item_total"))
        .filter(
            ~ratio_at_least(as_wide_integer("item_total"), denominator, popularity_cap)
        )
        .select(
            *rules.columns,
            (F.col("item_total") / denominator.cast("double")).alias(
                "consequent_popularity"
            ),
        )
    )


def drop_popular_pairs(pairs: DataFrame, popularity_cap: float = 0.1) -> DataFrame:
    """Apply the :func:`drop_popular_consequents` filter to one-to-one rules."""
    return pairs.filter(
        ~ratio_at_least(
            as_wide_integer("consequent_count"),
            as_wide_integer("basket_count"),
            popularity_cap,
        )
    )


def with_holdout_support(rules: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add holdout support (``val_support``) and its absolute difference from training support (``support_gap``).

    Both columns are null if the holdout set is empty.
    """
    keyed = rules.withColumn(
        "itemset", F.sort_array(F.concat("antecedents", "consequents"))
    )
    matches = join_subsets(
        keyed.select("itemset").distinct(), "itemset", holdout.select("items"), "items"
    )
    match_counts = matches.groupBy("itemset").agg(F.count("*").alias("fired"))
    val_support = F.try_divide(
        F.coalesce("fired", F.lit(0)), holdout.agg(F.count("*")).scalar()
    )
    validated = keyed.join(match_counts, "itemset", "left").select(
        *rules.columns, val_support.alias("val_support")
    )
    return validated.withColumn("support_gap", F.expr("abs(support - val_support)"))


def distinct_items(baskets: DataFrame) -> DataFrame:
    """Return the distinct ``item`` values across all baskets."""
    return baskets.select(F.explode("items").alias("item")).distinct()


def compute_coverage(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return one row with the fraction of distinct basket items that are the antecedent of a one-to-one rule."""
    total = distinct_items(baskets).agg(F.count("*")).scalar()
    counts = pairs.agg(
        F.count_distinct("antecedent").alias("covered_items")
    ).withColumn("total_items", total)
    return counts.withColumn("coverage", F.try_divide("covered_items", "total_items"))


def leave_one_out_hits(
    ranked: DataFrame, holdout: DataFrame, known_items: DataFrame, max_k: int = 5
) -> DataFrame:
    """Compute the leave-one-out hit rate at each ``k`` from 1 to ``max_k``.

    In baskets with at least two known items, each is left out in turn and predicted from the rest, with
    recommendations ordered by ``rule_rank``. Materializing these trials would be quadratic in basket size, so the
    results are derived from the rules that match the full basket: consequents *inside* the basket are candidate
    hits, and those *outside* compete with them for the top ``k`` positions.
    """
    trials = _evaluate_trials(_match_holdout_rules(ranked, holdout, known_items))
    hits = ", ".join(
        f"coalesce(sum(size(filter(places, place -> place <= {k}))), 0)"
        for k in range(1, max_k + 1)
    )
    totals = trials.selectExpr(
        "coalesce(sum(trials), 0) AS trials",
        "coalesce(sum(covered), 0) AS covered_trials",
        f"array({hits}) AS by_k",
    )
    return totals.selectExpr("*", "posexplode(by_k) AS (place, hits)").selectExpr(
        "place + 1 AS k",
        "trials",
        "covered_trials",
        "hits",
        "try_divide(hits, trials) AS hit_rate",
    )


def _match_holdout_rules(
    ranked: DataFrame, holdout: DataFrame, known_items: DataFrame
) -> DataFrame:
    """Return each basket's number of ``trials`` and its matching rules in rank order.

    Rules are split by whether their consequent is ``inside`` or ``outside`` the basket.
    """
    by_item = known_items.join(
        ranked, F.col("item") == F.col("antecedent"), "left"
    ).groupBy("item")
    rules_sql = "collect_list(struct(rule_rank, antecedent, consequent)) FILTER (WHERE rule_rank IS NOT NULL) AS fired"
    return (
        holdout.select("order_id", F.explode("items").alias("item"))
        .join(broadcast_if_small(stage(by_item.agg(F.expr(rules_sql)))), "item")
        .groupBy("order_id")
        .agg(
            F.collect_list("item").alias("items"),
            F.sort_array(F.flatten(F.collect_list("fired"))).alias("fired"),
        )
        .filter("size(items) > 1")
        .selectExpr(
            "size(items) AS trials",
            "filter(fired, rule -> array_contains(items, rule.consequent)) AS inside",
            "filter(fired, rule -> NOT array_contains(items, rule.consequent)) AS outside",
        )
    )


def _evaluate_trials(baskets: DataFrame) -> DataFrame:
    """Return each basket's hit ranks (``places``) and number of trials with a recommendation (``covered``)."""
    best_rule = "element_at(inside, int(array_position(inside.consequent, hidden)))"
    # A left-out item cannot trigger rules, so exclude those that have it as their antecedent.
    competing_rules = "filter(outside, rival -> rival.rule_rank < hit.rule_rank AND rival.antecedent != hit.consequent)"
    # A trial loses all outside recommendations only if the left-out item is their sole antecedent.
    covered = """CASE size(sources)
                     WHEN 0 THEN size(hits)
                     WHEN 1 THEN trials - if(array_contains(hits.consequent, sources[0]), 0, 1)
                     ELSE trials
                 END"""
    return baskets.selectExpr(
        "*",
        f"transform(array_distinct(inside.consequent), hidden -> {best_rule}) AS hits",
        "array_distinct(outside.antecedent) AS sources",
    ).selectExpr(
        "trials",
        f"transform(hits, hit -> 1 + size(array_distinct({competing_rules}.consequent))) AS places",
        f"{covered} AS covered",
    )
