"""Frequent itemset and association rule mining over all baskets, basket samples and customer segments.

Jobs that accept ``top_names`` mine only the top N best-selling product names. Pass None to mine the full catalog.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import join_names
from tillroll.operators import customers, itemsets, rules, segments
from tillroll.operators.baskets import (
    Vocabulary,
    build_vocabulary,
    estimate_baskets,
    item_baskets,
)
from tillroll.operators.itemsets import MinSupport
from tillroll.operators.joins import lookup_join, salted_join
from tillroll.operators.rules import METRIC_COLUMNS, PAIR_COLUMNS, SIDE_COLUMNS
from tillroll.operators.sampling import sample_exactly
from tillroll.operators.segment_rules import compare_segments
from tillroll.parallel import run_concurrently
from tillroll.plans.baskets import TOP_NAMES
from tillroll.sources.artifacts import (
    ALL_RULES,
    BUSINESS_RULES,
    ITEMSETS,
    TOP_RULES_PER_ITEM,
)
from tillroll.sources.history import History, load_history
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.schemas import INTEREST_METRICS
from tillroll.sources.scratch import cached, stage

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.1
MIN_LIFT = 1.0

# Minimum support count per segment. In a small segment, a single basket could meet the relative threshold.
MIN_SEGMENT_COUNT = 5

log = logging.getLogger(__name__)


def mine_rules(
    history: History,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
    priced: bool = True,
) -> DataFrame:
    """Mine rules from order lines, with product names, counts, metrics and, if ``priced``, expected revenue."""
    vocabulary = build_vocabulary(history, top_names, priced)
    itemsets_df = itemsets.frequent_itemsets(
        item_baskets(history, vocabulary), MinSupport(min_support)
    )
    rules_df = vocabulary.decode_sets(
        rules.derive_rules(itemsets_df, min_confidence, min_lift), *SIDE_COLUMNS
    )
    return rules.with_expected_revenue(rules_df) if priced else rules_df


def mine_business_rules(
    history: History,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine business rules and rank them by expected revenue. Only item pairs need to be counted."""
    vocabulary = build_vocabulary(history, top_names, priced=True)
    pairs_df = itemsets.frequent_pairs(
        item_baskets(history, vocabulary), MinSupport(min_support)
    )
    rules_df = vocabulary.decode_items(
        rules.derive_pairs(pairs_df, min_confidence, min_lift), *PAIR_COLUMNS
    )
    return rules.rank_by_revenue(rules.with_expected_revenue(rules_df)).select(
        *BUSINESS_RULES.schema
    )


def mine_priced_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Run the main mining job: mine association rules and compute their expected revenue.

    Antecedents and consequents may contain any number of the ``top_names`` best-selling products. A rule's
    ``expected_revenue`` is its support times the total price of its products. Writes ``all_rules.csv``,
    ``business_rules.csv`` and ``top_rules_per_item.csv``. Fails unless ``data_dir`` contains either the stored
    priced lines or the source tables.
    """
    rules_df = stage(
        mine_rules(
            load_history(spark, data_dir),
            top_names,
            min_support,
            min_confidence,
            min_lift,
        )
    )
    ranked_pairs_df = rules.rank_by_revenue(rules.select_pair_rules(rules_df))
    folder = OutputWriter(spark, output_dir).folder
    exports = [
        (ALL_RULES, rules.with_interest_metrics(rules_df)),
        (BUSINESS_RULES, ranked_pairs_df.orderBy("rule_rank")),
        (TOP_RULES_PER_ITEM, rules.top_n_per_antecedent(ranked_pairs_df)),
    ]
    run_concurrently(
        spark, (partial(artifact.write, df, folder) for artifact, df in exports)
    )
    return rules_df.select(
        *SIDE_COLUMNS,
        "support_count",
        *METRIC_COLUMNS,
        "rule_utility",
        "expected_revenue",
    )


def rule_interest_metrics(
    spark: SparkSession,
    data_dir: str,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Compute interest metrics beyond confidence and lift for the mined rules.

    Returns one row per rule with display labels and support for its antecedents and consequents, plus its leverage,
    conviction, Jaccard and Kulczynski scores.
    """
    rules_df = mine_rules(
        load_history(spark, data_dir),
        top_names,
        min_support,
        min_confidence,
        min_lift,
        priced=False,
    )
    return rules.with_labels(rules.with_interest_metrics(rules_df)).select(
        *SIDE_COLUMNS,
        "antecedents_str",
        "consequents_str",
        "antecedent_support",
        "consequent_support",
        *INTEREST_METRICS,
    )


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Mine frequent itemsets of best-selling products as bundle candidates.

    Returns itemsets of any size, each with its total price and expected revenue per basket. Prices do not affect
    which itemsets are returned.
    """
    vocabulary, baskets_df = _load_baskets(spark, data_dir, top_names, priced=True)
    priced_df = rules.with_expected_revenue(
        _mine_named_itemsets(vocabulary, baskets_df, MinSupport(min_support)),
        "itemset_utility",
    )
    return priced_df.select(
        "itemset", "support_count", "support", "itemset_utility", "expected_revenue"
    )


def publish_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Mine priced frequent itemsets and write them to ``frequent_itemsets.csv`` for reuse by downstream jobs.

    Returns the itemsets read back from the output, each with the count and mean support of itemsets of the same size.
    """
    folder = OutputWriter(spark, output_dir).folder
    ITEMSETS.write(frequent_itemsets(spark, data_dir, top_names, min_support), folder)
    stored_df = ITEMSETS.read(spark, folder)
    size_stats_df = stage(
        _summarize_by_size(stored_df).toDF(
            "itemset_size", "size_itemset_count", "size_avg_support"
        )
    )
    enriched_df = lookup_join(
        stored_df.withColumn("itemset_size", F.size("itemset")),
        size_stats_df,
        ["itemset_size"],
    )
    return enriched_df.select("itemset", *enriched_df.drop("itemset").columns)


def min_count_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Mine the full catalog for itemsets that meet a minimum support count.

    The threshold is ``min_support`` times the total basket count, rounded down, with a minimum of 1.
    """
    itemsets_df = _mine_named_itemsets(
        *_load_baskets(spark, data_dir), MinSupport(min_support, round_down=True)
    )
    return itemsets_df.select("itemset", "support_count", "support")


def support_by_itemset_size(
    spark: SparkSession,
    data_dir: str,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    itemsets_dir: str | None = None,
) -> DataFrame:
    """Summarize frequent itemsets by size to show which bundle sizes are viable.

    Returns one row per size with the itemset count and mean support. If ``itemsets_dir`` is set, skips mining and
    reads the output of :func:`publish_itemsets` from that directory, failing if it is missing.
    """
    if itemsets_dir is not None:
        return _summarize_by_size(ITEMSETS.read(spark, itemsets_dir))
    itemsets_df = itemsets.frequent_itemsets(
        _load_baskets(spark, data_dir, top_names)[1], MinSupport(min_support)
    )
    return _summarize_by_size(
        itemsets_df.withColumn("support", F.expr("support_count / basket_count"))
    )


def support_sweep(
    spark: SparkSession,
    data_dir: str,
    supports: Sequence[float] = (0.001, 0.002, 0.003, 0.005),
    min_confidence: float = 0.2,
) -> DataFrame:
    """Count itemsets and rules over the full catalog at several minimum support thresholds.

    Returns one row per threshold. Baskets are mined only once, at the lowest threshold, because its results are a
    superset of those at any higher threshold.
    """
    _, baskets_df = _load_baskets(spark, data_dir)
    itemsets_df = itemsets.frequent_itemsets(baskets_df, MinSupport(min(supports)))
    return rules.count_by_support(
        itemsets_df, rules.derive_rules(itemsets_df, min_confidence), supports
    )


def sampled_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_names: int | None = 100,
    min_support: float = 0.01,
    sample_size: int = 10_000,
) -> DataFrame:
    """Mine frequent itemsets from a random sample of baskets for a quick preview.

    Support is relative to the sample. Writes the human-readable ``sampled_itemsets.csv``, sorted by descending support.
    """
    vocabulary, sample_df = _load_sampled_baskets(
        spark, data_dir, top_names, sample_size
    )
    itemsets_df = stage(
        _mine_named_itemsets(
            vocabulary, sample_df, MinSupport(min_support, round_down=True)
        )
    )
    report_df = itemsets_df.select(
        join_names("itemset").alias("itemset"), "support", "support_count"
    )
    OutputWriter(spark, output_dir).csv(
        "sampled_itemsets", report_df, order=[F.desc("support"), "itemset"]
    )
    return itemsets_df.selectExpr(
        "itemset", "basket_count AS sample_size", "support_count", "support"
    )


def sampled_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.01,
    min_confidence: float = 0.2,
    top_names: int | None = 200,
    sample_size: int = 5000,
) -> DataFrame:
    """Mine association rules from a random sample of baskets for a quick preview.

    No lift filter is applied, so negatively correlated products are included. Writes ``sampled_rules.csv`` and logs
    the itemset and rule counts.
    """
    vocabulary, sample_df = _load_sampled_baskets(
        spark, data_dir, top_names, sample_size
    )
    itemsets_df = itemsets.frequent_itemsets(sample_df, MinSupport(min_support))
    decoded_df = vocabulary.decode_sets(
        rules.derive_rules(itemsets_df, min_confidence), *SIDE_COLUMNS
    )
    rules_df = stage(
        decoded_df.selectExpr(
            *SIDE_COLUMNS,
            "basket_count AS sample_size",
            "support_count",
            *METRIC_COLUMNS,
        )
    )
    write_rules = partial(
        OutputWriter(spark, output_dir).csv, "sampled_rules", rules_df
    )
    results = run_concurrently(spark, [itemsets_df.count, rules_df.count, write_rules])
    log.info(
        "The sample has %d frequent itemsets and %d rules, written to %s.", *results
    )
    return rules_df


def sample_vs_full_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.01,
    min_confidence: float = 0.2,
    top_names: int | None = 200,
    sample_size: int = 5000,
) -> DataFrame:
    """Compare rules mined from a sample with those from the full history to measure missed and spurious rules.

    Returns a single row with the basket and rule counts for the sample and for the full history, plus the number of
    rules found in both.
    """

    def mine_basket_rules(baskets_df: DataFrame) -> DataFrame:
        return rules.derive_rules(
            itemsets.frequent_itemsets(baskets_df, MinSupport(min_support)),
            min_confidence,
        )

    with cached(_load_baskets(spark, data_dir, top_names)[1]) as baskets_df:
        basket_count = baskets_df.count()
        sample_df = sample_exactly(
            baskets_df, "order_id", sample_size, total=basket_count
        )
        full_rules_df, sample_rules_df = run_concurrently(
            spark,
            [
                partial(mine_basket_rules, baskets_df),
                partial(mine_basket_rules, sample_df),
            ],
        )
    joined_df = full_rules_df.selectExpr(*SIDE_COLUMNS, "1 AS in_full").join(
        sample_rules_df.selectExpr(*SIDE_COLUMNS, "1 AS in_sample"),
        [*SIDE_COLUMNS],
        "full",
    )
    return joined_df.selectExpr(
        f"{basket_count}L AS full_baskets",
        "count(in_full) AS full_rules",
        f"{min(basket_count, sample_size)}L AS sample_baskets",
        "count(in_sample) AS sample_rules",
        "count(in_full, in_sample) AS shared_rules",
    )


def mine_rules_by_label(
    history: History,
    user_labels_df: DataFrame,
    label_col: str,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine rules per segment, where ``user_labels_df`` maps each ``user_id`` to a segment in ``label_col``.

    All segments are mined in the same passes over the baskets. Best-selling products are selected once, across all
    order lines, so that rules are comparable between segments.
    """
    vocabulary = build_vocabulary(history, top_names)
    baskets_df = _build_labelled_baskets(history, vocabulary, user_labels_df, label_col)
    itemsets_df = itemsets.frequent_itemsets(
        baskets_df, MinSupport(min_support, MIN_SEGMENT_COUNT), by=[label_col]
    )
    rules_df = vocabulary.decode_sets(
        rules.derive_rules(itemsets_df, min_confidence, min_lift, by=[label_col]),
        *SIDE_COLUMNS,
    )
    return stage(
        rules_df.select(
            label_col, *SIDE_COLUMNS, "basket_count", "support_count", *METRIC_COLUMNS
        )
    )


def mine_pairs_by_label(
    history: History,
    user_labels_df: DataFrame,
    label_col: str,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine the one-to-one rules of :func:`mine_rules_by_label`, ranked by expected revenue within each label."""
    vocabulary = build_vocabulary(history, top_names, priced=True)
    baskets_df = _build_labelled_baskets(history, vocabulary, user_labels_df, label_col)
    pairs_df = itemsets.frequent_pairs(
        baskets_df, MinSupport(min_support, MIN_SEGMENT_COUNT), by=[label_col]
    )
    rules_df = rules.derive_pairs(pairs_df, min_confidence, min_lift, by=[label_col])
    return rules.rank_by_revenue(vocabulary.decode_items(rules_df, *PAIR_COLUMNS))


def cluster_customers(history: History, clusters: int) -> DataFrame:
    """Run customer segmentation and return each ``user_id`` with its assigned ``cluster``."""
    return segments.segment(
        segments.FeatureSpace.of(customers.line_features(history)), clusters
    ).customers


def rules_by_buyer_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_orders: int = 50,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine association rules separately for frequent and irregular buyers.

    Metrics are computed over each buyer type's own baskets. Writes ``rules_by_buyer_type.csv``, partitioned by
    buyer type. Use :func:`mine_rules_by_label` for other customer labels.
    """
    history = load_history(spark, data_dir)
    buyer_labels_df = customers.label_buyers(history, min_orders)
    rules_df = mine_rules_by_label(
        history,
        buyer_labels_df,
        "buyer_type",
        top_names,
        min_support,
        min_confidence,
        min_lift,
    )
    OutputWriter(spark, output_dir).csv(
        "rules_by_buyer_type", rules_df, partition_by=["buyer_type"]
    )
    return rules_df


def rules_by_cluster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine association rules separately for each customer cluster.

    Metrics are computed over each cluster's own baskets. Writes ``rules_by_cluster.csv``, partitioned by cluster,
    replacing all partitions from previous runs.
    """
    history = load_history(spark, data_dir)
    user_clusters_df = cluster_customers(history, clusters)
    rules_df = mine_rules_by_label(
        history,
        user_clusters_df,
        "cluster",
        top_names,
        min_support,
        min_confidence,
        min_lift,
    )
    OutputWriter(spark, output_dir).csv(
        "rules_by_cluster", rules_df, partition_by=["cluster"]
    )
    return rules_df


def cluster_rule_report(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Compare cross-sell potential across customer clusters.

    Returns one row per cluster that has rules, ranked by mean lift. Clusters with fewer rules than the median are
    flagged as having diverse baskets.
    """
    rules_df = rules_by_cluster(
        spark,
        data_dir,
        None,
        clusters,
        top_names,
        min_support,
        min_confidence,
        min_lift,
    )
    return compare_segments(
        rules_df.withColumnRenamed("cluster", "segment")
    ).withColumnRenamed("segment", "cluster")


def _load_baskets(
    spark: SparkSession,
    data_dir: str,
    top_names: int | None = None,
    priced: bool = False,
) -> tuple[Vocabulary, DataFrame]:
    history = load_history(spark, data_dir)
    vocabulary = build_vocabulary(history, top_names, priced)
    return vocabulary, item_baskets(history, vocabulary)


def _load_sampled_baskets(
    spark: SparkSession, data_dir: str, top_names: int | None, size: int
) -> tuple[Vocabulary, DataFrame]:
    tasks = [
        partial(_load_baskets, spark, data_dir, top_names),
        partial(estimate_baskets, load_history(spark, data_dir)),
    ]
    (vocabulary, baskets_df), estimated_count = run_concurrently(spark, tasks)
    return vocabulary, sample_exactly(
        baskets_df, "order_id", size, estimate=estimated_count
    )


def _build_labelled_baskets(
    history: History, vocabulary: Vocabulary, user_labels_df: DataFrame, label_col: str
) -> DataFrame:
    order_labels_df = salted_join(
        history.order_users(),
        user_labels_df.select("user_id", label_col).dropna(),
        ["user_id"],
    )
    return item_baskets(history, vocabulary).join(order_labels_df, "order_id")


def _summarize_by_size(itemsets_df: DataFrame) -> DataFrame:
    by_size = itemsets_df.groupBy(F.size("itemset").alias("itemset_size"))
    return by_size.agg(
        F.count("*").alias("itemset_count"), F.avg("support").alias("avg_support")
    )


def _mine_named_itemsets(
    vocabulary: Vocabulary, baskets_df: DataFrame, support: MinSupport
) -> DataFrame:
    itemsets_df = vocabulary.decode_sets(
        itemsets.frequent_itemsets(baskets_df, support), "itemset"
    )
    return itemsets_df.withColumn("support", F.expr("support_count / basket_count"))
