"""Entry points for the file-based streaming jobs.

Each job reads new Parquet files from ``arrivals_dir`` and static tables from ``data_dir``, and writes its output and
checkpoint to ``output_dir``. ``every`` sets the trigger interval; if None, the job processes available data and stops.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.plans.baskets import TOP_NAMES
from tillroll.plans.merchandising import open_business_rules
from tillroll.plans.mining import MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT
from tillroll.plans.recommendations import prepare_cascade
from tillroll.sources.tables import Tables
from tillroll.streaming import carts, lines, pairs
from tillroll.streaming.runner import FILES_PER_BATCH, RunningJob, read_parquet_stream


def stream_enrich_lines(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> RunningJob:
    """Enrich incoming order lines and append them to the priced lines table.

    Each line is appended exactly once, even across restarts.
    """
    stream_df = read_parquet_stream(
        spark, arrivals_dir, "order_products", files_per_batch
    )
    return lines.start_enriched_lines_stream(
        stream_df, Tables(spark, data_dir), output_dir, every
    )


def stream_product_stats(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> RunningJob:
    """Update product purchase frequencies and reorder rates from incoming order lines.

    The output has one row per product name. Late-arriving lines are never dropped.
    """
    stream_df = read_parquet_stream(
        spark, arrivals_dir, "order_products", files_per_batch
    )
    return lines.start_product_stats_stream(
        stream_df, Tables(spark, data_dir), output_dir, every
    )


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> RunningJob:
    """Update customer segmentation features from incoming order lines.

    The output has one row per customer and is exact even when an order spans multiple micro-batches.
    """
    stream_df = read_parquet_stream(
        spark, arrivals_dir, "order_products", files_per_batch
    )
    return lines.start_customer_features_stream(
        stream_df, Tables(spark, data_dir), output_dir, every
    )


def stream_pair_rules(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> RunningJob:
    """Update pairwise association rules for the full catalog from incoming order lines.

    After each micro-batch, the rules reflect all lines processed so far. Rules that fall below a threshold are removed.
    """
    stream_df = read_parquet_stream(
        spark, arrivals_dir, "order_products", files_per_batch
    )
    tables = Tables(spark, data_dir)
    return pairs.start_pair_rules_stream(
        stream_df, tables, output_dir, every, min_support, min_confidence, min_lift
    )


def stream_cart_recommendations(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rules_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> RunningJob:
    """Generate recommendations for incoming carts with the cascade recommender.

    Rules and best sellers are fixed when the job starts. Duplicate carts are ignored.
    """
    stream_df = read_parquet_stream(spark, arrivals_dir, "carts", files_per_batch)
    recommender = prepare_cascade(
        spark,
        data_dir,
        rules_dir,
        None,
        min_lift,
        min_confidence,
        top_names,
        min_support,
    )
    return carts.start_recommendations_stream(stream_df, recommender, output_dir, every)


def stream_rule_firing(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rules_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> RunningJob:
    """Monitor business rules for drift by tracking their daily support in incoming carts.

    The output has one row per UTC date and rule whose antecedent appeared in a cart. Late carts update the rows for
    their event date.
    """
    stream_df = read_parquet_stream(spark, arrivals_dir, "carts", files_per_batch)
    rules = open_business_rules(
        spark, data_dir, rules_dir, top_names, min_support, min_confidence, min_lift
    )
    return carts.start_rule_firing_stream(stream_df, rules, output_dir, every)
