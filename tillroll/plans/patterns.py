"""Pattern mining beyond association rules: anchor products, high-utility itemsets and sequential patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exact import to_cents
from tillroll.operators import anchors, sequences, utility
from tillroll.operators.baskets import basket_lines, build_vocabulary
from tillroll.operators.itemsets import MinSupport
from tillroll.operators.ranking import with_rank
from tillroll.sources.history import load_history


def basket_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anchor products by the number of baskets in which they were added first.

    Each product name also gets the share of its baskets in which it was added first, its reorder rate, and the exact
    distinct count of co-purchased products.
    """
    stats_df = anchors.anchor_statistics(load_history(spark, data_dir))
    return with_rank(stats_df, "rank", [F.desc("first_count"), "product_name"]).select(
        "product_name",
        "rank",
        "basket_count",
        "first_count",
        "first_share",
        "reorder_rate",
        "partner_count",
    )


def high_utility_itemsets(
    spark: SparkSession, data_dir: str, min_share: float = 0.001, min_baskets: int = 5
) -> DataFrame:
    """Mine the full catalog for itemsets that account for at least ``min_share`` of total revenue.

    An itemset's revenue is summed over all units of its products in baskets that contain the entire itemset, so
    high-value itemsets can qualify without being frequent. ``min_baskets`` prevents a single bulk order from
    creating spurious patterns. Null and negative prices are treated as 0.
    """
    history = load_history(spark, data_dir)
    vocabulary = build_vocabulary(history)
    price_cents = F.greatest(to_cents("price"), F.lit(0)).alias("cents")
    lines_df = basket_lines(history, vocabulary, "price").select(
        "order_id", "item", price_cents
    )
    itemsets_df = vocabulary.decode_sets(
        utility.mine_high_utility_itemsets(lines_df, min_share, min_baskets), "itemset"
    )
    return itemsets_df.select(
        "itemset",
        "support_count",
        (F.col("cents") / 100).alias("revenue"),
        "revenue_share",
    )


def purchase_sequences(
    spark: SparkSession, data_dir: str, min_support: float = 0.1, min_customers: int = 5
) -> DataFrame:
    """Mine frequent sequential patterns of any length from customer order histories.

    A pattern is an ordered list of itemsets. A customer matches it if the itemsets appear in orders with increasing,
    but not necessarily consecutive, order numbers. Support is the fraction of customers who match.
    """
    purchases_df = load_history(spark, data_dir).lines(
        "user_id", "order_number", "product_name"
    )
    support_threshold = MinSupport(min_support, min_customers)
    sequences_df = sequences.mine_frequent_sequences(
        purchases_df.withColumnRenamed("order_number", "step"), support_threshold
    )
    return sequences_df.select(
        "pattern", F.size("pattern").alias("step_count"), "customer_count", "support"
    )
