"""Batch recommendation jobs for cart tables.

Jobs given a ``rules_dir`` read the business rules stored there and fail if they are missing. Otherwise, they first
mine rules from ``data_dir`` at ``min_support``, limited to the ``top_names`` best sellers (None for all products).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers, recommend, spelling
from tillroll.operators.best_sellers import BestSellers
from tillroll.operators.recommend import DEFAULT_TOP_K, CascadeRecommender
from tillroll.operators.rule_review import clean_rules
from tillroll.operators.rules import PAIR_COLUMNS, SIDE_COLUMNS, rank_by_confidence
from tillroll.operators.shopping import product_sales
from tillroll.parallel import run_concurrently
from tillroll.plans.baskets import TOP_NAMES
from tillroll.plans.merchandising import open_business_rules
from tillroll.plans.mining import (
    MIN_CONFIDENCE,
    MIN_LIFT,
    MIN_SUPPORT,
    cluster_customers,
    mine_pairs_by_label,
)
from tillroll.plans.rule_review import read_saved_rules
from tillroll.plans.validation import HoldoutExperiment
from tillroll.sources.artifacts import PRICED_LINES, RECOMMENDATIONS
from tillroll.sources.history import History, load_history
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.scratch import stage, temporary_stages
from tillroll.sources.tables import Tables


def prepare_cascade(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    lines_dir: str | None = None,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
) -> CascadeRecommender:
    """Build the cascade recommender. Popularity is computed from the priced lines in ``lines_dir``, if given."""
    history = (
        load_history(spark, data_dir)
        if lines_dir is None
        else History(PRICED_LINES.read(spark, lines_dir))
    )
    sales_df = product_sales(history, "product_name", "department")
    load_rules = partial(
        _load_candidate_rules,
        spark,
        data_dir,
        rules_dir,
        top_names,
        min_support,
        min_confidence,
        min_lift,
    )
    rules_df, best_sellers = run_concurrently(
        spark, [load_rules, partial(BestSellers.of, sales_df)]
    )
    return CascadeRecommender.of(rules_df, best_sellers, min_lift, min_confidence)


def recommend_cascade(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    lines_dir: str | None = None,
    top_k: int = DEFAULT_TOP_K,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
    avoid_similar: bool = True,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Recommend ``top_k`` products for each cart in ``carts``, even when no rule matches.

    Rule matches take priority. Carts with no matching rule fall back to the best sellers in their departments, and
    short lists are padded with overall best sellers; ``source`` identifies the tier. If ``lines_dir`` is set, sales
    are read from the priced lines stored there, and the job fails if they are missing.
    """
    carts_df = Tables(spark, data_dir)["carts"]
    recommender = prepare_cascade(
        spark,
        data_dir,
        rules_dir,
        lines_dir,
        min_lift,
        min_confidence,
        top_names,
        min_support,
    )
    return recommender.recommend(carts_df, top_k, avoid_similar)


def resolve_cart_terms(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    cutoff: float = 0.6,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Fuzzy-match the free-text terms in ``typed_carts`` to product names.

    Returns one row per comma-separated term with the most similar product name in the business rules. A term is
    left unchanged if no name has a similarity of at least ``cutoff``.
    """
    terms_df = spelling.parse_cart_terms(Tables(spark, data_dir)["typed_carts"])
    rules_df = open_business_rules(
        spark, data_dir, rules_dir, top_names, min_support, min_confidence, min_lift
    )
    return spelling.resolve_terms(
        terms_df, recommend.get_rule_product_names(rules_df), cutoff
    )


def recommend_fuzzy(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
    avoid_similar: bool = True,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Recommend products for each cart in ``typed_carts``, using fuzzy matching for typos and partial names.

    Matching rules for all of a cart's terms are combined and ranked by expected revenue. Carts with no rule-based
    recommendation get the highest-revenue consequents overall, with ``source`` set to 'fallback'.
    """
    carts_df = Tables(spark, data_dir)["typed_carts"]
    rules_df = _load_candidate_rules(
        spark, data_dir, rules_dir, top_names, min_support, min_confidence, min_lift
    )
    return recommend.recommend_for_typed_carts(
        carts_df, rules_df, min_lift, min_confidence, avoid_similar
    )


def publish_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Precompute recommendations for all ``carts`` and ``typed_carts`` so downstream jobs need not rescore them.

    Writes ``recommendations.csv`` and returns the rows read back. ``cart_table`` identifies each cart's source table.
    """
    tables = Tables(spark, data_dir)
    folder = OutputWriter(spark, output_dir).folder
    with temporary_stages(spark):
        sales_df = product_sales(
            load_history(spark, data_dir), "product_name", "department"
        )
        load_rules = partial(
            open_business_rules, spark, data_dir, rules_dir, top_names, min_support
        )
        rules_df, best_sellers = run_concurrently(
            spark, [load_rules, partial(BestSellers.of, sales_df)]
        )
        recommenders = {
            "carts": CascadeRecommender.of(rules_df, best_sellers).recommend,
            "typed_carts": partial(recommend.recommend_for_typed_carts, rules=rules_df),
        }
        results = run_concurrently(
            spark,
            (
                partial(recommend_fn, tables[table_name])
                for table_name, recommend_fn in recommenders.items()
            ),
        )
        cascade_df, fuzzy_df = (
            df.withColumn("cart_table", F.lit(table_name))
            for table_name, df in zip(recommenders, results)
        )
        RECOMMENDATIONS.write(cascade_df.union(fuzzy_df), folder)
    return read_stored_recommendations(spark, folder)


def read_stored_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`publish_recommendations` from ``folder``. Fails if it is missing."""
    return RECOMMENDATIONS.read(spark, folder)


def recommend_for_customers(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None = None,
    top_k: int = DEFAULT_TOP_K,
    clusters: int = 4,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Recommend products for each customer based on their latest basket and their segment's rules.

    The segment's one-to-one rules rank first, by expected revenue, followed by the global business rules;
    ``source`` identifies the rule set. Customers whose basket matches no rule get no recommendations.
    """
    history = load_history(spark, data_dir)
    mining_args = (top_names, min_support, min_confidence, min_lift)
    user_clusters_df, global_rules_df, latest_baskets_df = run_concurrently(
        spark,
        [
            partial(cluster_customers, history, clusters),
            partial(open_business_rules, spark, data_dir, rules_dir, *mining_args),
            lambda: stage(customers.latest_baskets(history)),
        ],
    )
    segment_rules_df = mine_pairs_by_label(
        history, user_clusters_df, "cluster", *mining_args
    )
    labelled_baskets_df = latest_baskets_df.join(
        user_clusters_df.select("user_id", "cluster"), "user_id"
    )
    return recommend.recommend_by_segment(
        labelled_baskets_df, "cluster", segment_rules_df, global_rules_df, top_k
    )


def recommend_by_confidence(
    spark: SparkSession, data_dir: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``top_k`` validated one-to-one rules that match each cart, ranked by confidence.

    Each row is a rule rather than a product, so a consequent may be duplicated or already be in the cart.
    """
    carts_df = Tables(spark, data_dir)["carts"]
    ranked_rules_df = rank_by_confidence(
        HoldoutExperiment.of(spark, data_dir).mine_named_pairs()
    )
    output_cols = (*PAIR_COLUMNS, "confidence", "lift")
    return recommend.match_pair_rules(
        carts_df, ranked_rules_df.select(*output_cols, "rule_rank"), top_k
    ).select("cart_id", "rank", *output_cols)


def cart_matching_rules(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` highest-confidence saved rules per cart whose antecedents are all in that cart.

    Rules may be any size. Uses the saved or mined rules in ``rules_dir``, which defaults to ``data_dir``.
    """
    carts_df = Tables(spark, data_dir)["carts"]
    output_cols = ("rule_id", *SIDE_COLUMNS, "confidence", "lift")
    saved_rules_df = clean_rules(read_saved_rules(spark, rules_dir or data_dir)).select(
        *output_cols
    )
    return recommend.match_rules(carts_df, saved_rules_df, top_k).select(
        "cart_id", "rank", *output_cols
    )


def _load_candidate_rules(
    spark: SparkSession,
    data_dir: str,
    rules_dir: str | None,
    top_names: int | None,
    min_support: float,
    min_confidence: float,
    min_lift: float,
) -> DataFrame:
    """Load business rules for a recommender, capping the confidence and lift thresholds at their defaults.

    Stricter thresholds should filter the recommendations without shrinking the recommender's product vocabulary.
    """
    thresholds = min(min_confidence, MIN_CONFIDENCE), min(min_lift, MIN_LIFT)
    return open_business_rules(
        spark, data_dir, rules_dir, top_names, min_support, *thresholds
    )
