"""Streaming jobs for order lines: enrichment, product statistics and customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.operators.id_ranges import filter_by_ids
from tillroll.operators.joins import lookup_join
from tillroll.sources.files import join_path
from tillroll.sources.history import History, Lookups
from tillroll.sources.schemas import CUSTOMER_FEATURES, GROCERY_ORDERS, PRICED_LINES
from tillroll.sources.scratch import stage
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.runner import (
    RunningJob,
    for_each_batch,
    start_query,
    start_chained_queries,
)

PRODUCT_STATS = {
    "product_name": "string",
    "frequency": "bigint",
    "reorder_rate": "double",
}
_CUSTOMER_LINES = {
    **{
        name: PRICED_LINES[name]
        for name in (
            "order_id",
            "user_id",
            "product_id",
            "days_since_prior_order",
            "price",
        )
    },
    "is_marker": "boolean",
}


def start_enriched_lines_stream(
    lines: DataFrame, tables: Lookups, folder: str, trigger_interval: str | None = None
) -> RunningJob:
    """Enrich each order line from the lookup tables and append it to ``priced_lines`` exactly once."""
    sink = VersionedTable(
        lines.sparkSession, join_path(folder, "priced_lines"), PRICED_LINES
    )
    writer = for_each_batch(
        lines,
        lambda df, batch_id: sink.upsert(
            _enrich_batch(df, tables, *PRICED_LINES), batch_id
        ),
    )
    return RunningJob(start_query(writer, folder, trigger_interval), sink.read)


def start_product_stats_stream(
    lines: DataFrame, tables: Lookups, folder: str, trigger_interval: str | None = None
) -> RunningJob:
    """Maintain the line count and reorder rate per product name. The state holds one row per name."""
    sink = VersionedTable(
        lines.sparkSession,
        join_path(folder, "product_stats"),
        PRODUCT_STATS,
        ["product_name"],
    )
    stats = (
        History(lines, tables)
        .lines("product_name", "reordered")
        .filter("product_name IS NOT NULL")
        .groupBy("product_name")
        .agg(F.count("*").alias("frequency"), F.avg("reordered").alias("reorder_rate"))
    )
    writer = stats.writeStream.outputMode("update").foreachBatch(sink.upsert)
    return RunningJob(start_query(writer, folder, trigger_interval), sink.read)


def start_customer_features_stream(
    lines: DataFrame, tables: Lookups, folder: str, trigger_interval: str | None = None
) -> RunningJob:
    """Maintain the six customer features, upserting only the customers affected by each micro-batch.

    Each batch is joined to its order headers and then staged for a downstream stateful query. Per-customer state is a
    few running sums and a set of products, bounded by the catalog size. A set of orders could grow without bound, so
    each batch instead emits one marker row per order. Markers are deduplicated across batches and then counted.
    """
    sink = VersionedTable(
        lines.sparkSession,
        join_path(folder, "customer_features"),
        CUSTOMER_FEATURES,
        ["user_id"],
    )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        markers = (
            batch_df.select("order_id").distinct().withColumn("is_marker", F.lit(True))
        )
        with_markers = batch_df.unionByName(markers, allowMissingColumns=True)
        return _enrich_batch(with_markers, tables, *_CUSTOMER_LINES).filter(
            "user_id IS NOT NULL"
        )

    def build_features_writer(stream_df: DataFrame) -> DataStreamWriter:
        features = (
            stream_df.filter("is_marker IS NULL")
            .union(stream_df.filter("is_marker").dropDuplicates(["order_id"]))
            .groupBy("user_id")
            .agg(
                F.expr("count(is_marker) AS total_orders"),
                F.expr("count(product_id) AS total_products"),
                F.expr(
                    "stddev_samp(days_since_prior_order) FILTER (WHERE is_marker IS NULL) AS order_gap_std"
                ),
                F.expr("bigint(size(collect_set(product_id))) AS unique_products"),
                F.expr("sum(price) AS total_spent"),
            )
            .fillna(0, ["order_gap_std", "total_spent"])
            .withColumn(
                "avg_basket_size", F.try_divide("total_products", "total_orders")
            )
        )
        return features.writeStream.outputMode("update").foreachBatch(sink.upsert)

    upstream, downstream = start_chained_queries(
        lines,
        prepare_batch,
        _CUSTOMER_LINES,
        build_features_writer,
        folder,
        trigger_interval,
    )
    return RunningJob(upstream, sink.read, downstream)


def _enrich_batch(batch_df: DataFrame, tables: Lookups, *columns: str) -> DataFrame:
    """Enrich a batch of order lines and select ``columns``, reading only the headers of orders in the batch."""
    headers = tables["grocery_orders"].select(
        *(name for name in GROCERY_ORDERS if name in columns)
    )
    with_headers = lookup_join(
        batch_df,
        stage(filter_by_ids(headers, batch_df, "order_id")),
        ["order_id"],
        "left",
    )
    return History(with_headers, tables).lines(*columns)
