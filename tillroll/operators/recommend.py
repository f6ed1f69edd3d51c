"""Batch recommendations for DataFrames of carts. Duplicate carts produce a single set of results.

Business rules only involve frequent products, so offer lists stay short regardless of the size of the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.best_sellers import BestSellers
from tillroll.operators.containment import join_subsets, join_substrings
from tillroll.operators.joins import lookup_join, measured_join
from tillroll.operators.offers import OfferSelector, explode_suggestions, build_offer
from tillroll.operators.ranking import top_n_per_group, with_rank
from tillroll.operators.rules import PAIR_COLUMNS, top_n_per_antecedent
from tillroll.operators.spelling import parse_cart_terms, resolve_terms
from tillroll.sources.scratch import stage

DEFAULT_TOP_K = 5

_RANKED_CONSEQUENT_COLUMNS = ("rule_rank", "consequent")


@dataclass(frozen=True)
class CascadeRecommender:
    """Rule-based recommender that falls back to department best sellers and pads with overall best sellers.

    Build it once with :meth:`of`, and call :meth:`recommend` for each table or batch of carts.
    """

    rule_offers: DataFrame
    best_sellers: BestSellers

    @classmethod
    def of(
        cls,
        rules: DataFrame,
        best_sellers: BestSellers,
        min_lift: float = 1.0,
        min_confidence: float = 0.1,
    ) -> CascadeRecommender:
        """Build a recommender from the business rules that meet both thresholds."""
        by_antecedent = _filter_strong_rules(rules, min_lift, min_confidence).groupBy(
            F.col("antecedent").alias("product_name")
        )
        return cls(
            stage(
                by_antecedent.agg(_collect_consequent_offers("rule").alias("offers"))
            ),
            best_sellers,
        )

    def recommend(
        self, carts: DataFrame, top_k: int = DEFAULT_TOP_K, avoid_similar: bool = True
    ) -> DataFrame:
        """Recommend up to ``top_k`` products per cart, prioritising rules for earlier entries in ``cart_items``.

        Products already in the cart are excluded, as are near-identical names when ``avoid_similar`` is set. The
        department fallback only applies to carts that match no rules.
        """
        selector = OfferSelector(avoid_similar)
        items = _deduplicate_carts(carts).select(
            "cart_id", F.posexplode("cart").alias("position", "product_name")
        )
        for lookup in (self.rule_offers, self.best_sellers.names):
            items = lookup_join(items, lookup, ["product_name"], "left")
        enriched_carts = (
            items.groupBy("cart_id")
            .agg(
                F.collect_list(selector.cart_name(F.col("product_name"))).alias("cart"),
                F.expr(
                    "collect_list(struct(position, offers)) FILTER (WHERE offers IS NOT NULL) AS triggered"
                ),
                F.flatten(F.collect_list("departments")).alias("departments"),
            )
            .withColumn(
                "top_k", F.when(selector.can_serve(), max(top_k, 0)).otherwise(0)
            )
        )
        selected_offers = selector.first_of(
            F.flatten(F.sort_array("triggered")["offers"])
        )
        rule_recommendations = enriched_carts.withColumns(
            {
                "picks": F.transform(
                    selected_offers,
                    lambda offer, index: offer.withField("place", index.cast("bigint")),
                ),
                "departments": F.expr(
                    "if(size(triggered) = 0, array_distinct(departments), array())"
                ),
            }
        )
        return explode_suggestions(
            self.best_sellers.fill_up(rule_recommendations, selector, top_k)
        )


def get_rule_product_names(rules: DataFrame) -> DataFrame:
    """Return the ``product_name`` on each side of every pair rule, including duplicates."""
    return rules.select(F.explode(F.array(*PAIR_COLUMNS)).alias("product_name"))


def recommend_for_typed_carts(
    typed_carts: DataFrame,
    rules: DataFrame,
    min_lift: float = 1.0,
    min_confidence: float = 0.1,
    avoid_similar: bool = True,
) -> DataFrame:
    """Recommend up to ``top_k`` products for each ``cart_text``, tolerating typos and partial names.

    Terms are resolved to known product names. Rules whose antecedent contains a resolved name are merged in
    ``rule_rank`` order. Short lists are not padded; only empty ones fall back to the top consequents across all rules.

    A short term can match most rules, so offers are computed once per term and joined only after terms are grouped
    by cart. Each term then contributes at most its first ``top_k`` eligible offers.
    """
    terms = resolve_terms(
        parse_cart_terms(typed_carts, "top_k"), get_rule_product_names(rules)
    )
    terms = terms.fillna({"top_k": DEFAULT_TOP_K}).filter("top_k > 0")
    substrings = terms.select(F.lower("resolved_name").alias("part")).distinct()
    strong_rules = _filter_strong_rules(rules, min_lift, min_confidence).select(
        F.lower("antecedent").alias("whole"), *_RANKED_CONSEQUENT_COLUMNS
    )
    matches = _get_best_rule_ranks(
        join_substrings(substrings, "part", strong_rules, "whole"), "part"
    )
    offers = stage(
        matches.groupBy("part").agg(_collect_consequent_offers("rule").alias("offers")),
        compressed=False,
    )

    selector = OfferSelector(avoid_similar)
    fallback_selector = OfferSelector(avoid_similar=False)
    names_by_cart = terms.groupBy("cart_id", "top_k").agg(
        F.collect_set("resolved_name").alias("names")
    )
    cart_terms = names_by_cart.withColumn(
        "cart", F.transform("names", selector.cart_name)
    )
    cart_terms = cart_terms.withColumn("part", F.explode("names")).withColumn(
        "part", F.lower("part")
    )
    carts = (
        lookup_join(cart_terms, offers, ["part"], "left")
        .groupBy("cart_id", "top_k", "names")
        .agg(
            F.sort_array(F.flatten(F.collect_list(selector.first_of("offers")))).alias(
                "picks"
            )
        )
        .withColumns(
            {
                "cart": F.col("names"),
                "fallback": _get_best_rule_ranks(rules)
                .agg(_collect_consequent_offers("fallback"))
                .scalar(),
            }
        )
    )
    # Only the cart's own products can be excluded, so top_k plus the cart size is enough fallback candidates.
    fallback = fallback_selector.first_of(
        F.slice("fallback", 1, F.least(F.size("fallback"), "top_k") + F.size("cart"))
    )
    return explode_suggestions(
        carts.withColumn(
            "picks", F.when(F.size("picks") == 0, fallback).otherwise(F.col("picks"))
        )
    )


def recommend_by_segment(
    customers: DataFrame,
    segment_col: str,
    segment_rules: DataFrame,
    shop_rules: DataFrame,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend up to ``top_k`` products per ``user_id``, based on ``segment_col`` and a set of ``cart_items``.

    Pair rules from the customer's segment take priority over shop-wide rules, each in ``rule_rank`` order.
    Names near-identical to a cart item are excluded, and short lists are not padded.
    """
    selector = OfferSelector()
    customer_items = customers.withColumns(
        {
            "top_k": F.lit(max(top_k, 0)),
            "cart": F.transform("cart_items", selector.cart_name),
        }
    )
    customer_items = customer_items.withColumn(
        "antecedent", F.explode("cart_items")
    ).drop("cart_items")
    for source, rules, group_cols in (
        ("segment", segment_rules, [segment_col]),
        ("shop", shop_rules, []),
    ):
        join_keys = [*group_cols, "antecedent"]
        offers = stage(
            rules.groupBy(*join_keys).agg(
                _collect_consequent_offers(source).alias("offers")
            ),
            compressed=False,
        )
        customer_items = (
            lookup_join(customer_items, offers, join_keys, "left")
            .withColumn(source, selector.first_of("offers"))
            .drop("offers")
        )
    selected_offers = F.sort_array(
        F.flatten(F.concat(F.collect_list("segment"), F.collect_list("shop")))
    ).alias("picks")
    return explode_suggestions(
        customer_items.groupBy("user_id", segment_col, "top_k").agg(selected_offers),
        ["user_id", segment_col],
    )


def match_pair_rules(
    carts: DataFrame, ranked_rules: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each cart's ``top_k`` pair rules by ``rule_rank``, among those whose antecedent is in the cart."""
    candidate_rules = stage(top_n_per_antecedent(ranked_rules, top_k).drop("rank"))
    items = _deduplicate_carts(carts).select(
        "cart_id", F.explode("cart").alias("antecedent")
    )
    return top_n_per_group(
        lookup_join(items, candidate_rules, ["antecedent"]),
        ["cart_id"],
        ["rule_rank"],
        top_k,
    )


def match_rules(carts: DataFrame, rules: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each cart's ``top_k`` highest-confidence rules of any size whose antecedents are a subset of the cart.

    Candidates are pruned to the best ``top_k`` rules per antecedent set. A rule is also pruned if it is outranked by
    ``top_k`` single-antecedent rules for any one of its antecedents. Matching uses integer IDs, and the full rule
    columns are joined back only for the top matches.
    """
    sort_order = [F.desc("confidence"), "rule_id"]
    top_rules = (
        top_n_per_group(rules, ["antecedents"], sort_order, top_k)
        .drop("rank")
        .distinct()
    )
    candidate_rules = with_rank(top_rules, "_number", sort_order)
    antecedent_items = candidate_rules.selectExpr(
        "_number", "size(antecedents) = 1 AS alone", "explode(antecedents) AS name"
    )
    rank_cutoff = F.when(
        F.count_if("alone") == top_k, F.expr("max(_number) FILTER (WHERE alone)")
    ).alias("bar")
    item_lookup = stage(
        antecedent_items.groupBy("name")
        .agg(rank_cutoff)
        .withColumn("item", F.monotonically_increasing_id())
    )
    pruned_candidates = stage(
        measured_join(antecedent_items, item_lookup, ["name"])
        .groupBy("_number")
        .agg(
            F.sort_array(F.collect_list("item")).alias("needed"),
            F.min("bar").alias("bar"),
        )
        .filter("bar IS NULL OR _number <= bar")
        .groupBy("needed")
        .agg(F.collect_list("_number").alias("numbers"))
    )

    items = _deduplicate_carts(carts).select("cart_id", F.explode("cart").alias("name"))
    encoded_carts = (
        measured_join(items, item_lookup, ["name"])
        .groupBy("cart_id")
        .agg(F.collect_list("item").alias("cart"))
    )
    matches = join_subsets(
        pruned_candidates, "needed", stage(encoded_carts), "cart", keep_whole=False
    )
    rule_number = F.explode("numbers").alias("_number")
    top_matches = stage(
        top_n_per_group(
            matches.select("cart_id", rule_number), ["cart_id"], ["_number"], top_k
        )
    )
    rule_details = candidate_rules.join(
        top_matches.select("_number").distinct().hint("merge"), "_number"
    )
    return measured_join(top_matches, rule_details, ["_number"]).select(
        "cart_id", *rules.columns, "rank"
    )


def _deduplicate_carts(carts: DataFrame) -> DataFrame:
    """Return one row per ``cart_id``, with its distinct non-null product names as ``cart``, in insertion order."""
    distinct_items = F.array_distinct(F.array_compact("cart_items")).alias("cart")
    return (
        carts.select("cart_id", "cart_items")
        .dropDuplicates(["cart_id"])
        .select("cart_id", distinct_items)
    )


def _filter_strong_rules(
    rules: DataFrame, min_lift: float, min_confidence: float
) -> DataFrame:
    return rules.filter(
        (F.col("lift") >= min_lift) & (F.col("confidence") >= min_confidence)
    )


def _get_best_rule_ranks(rules: DataFrame, *group_cols: str) -> DataFrame:
    return rules.groupBy(*group_cols, "consequent").agg(
        F.min("rule_rank").alias("rule_rank")
    )


def _collect_consequent_offers(source: str) -> Column:
    """Aggregate rules into an array of offers sorted by ``rule_rank``."""
    return F.sort_array(
        F.collect_list(build_offer(source, F.col("rule_rank"), "consequent"))
    )
