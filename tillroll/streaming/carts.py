"""Streaming jobs for carts: recommendations and daily monitoring of rule support.

Retries can arrive arbitrarily late, so carts are deduplicated by ID without a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.recommend import DEFAULT_TOP_K, CascadeRecommender
from tillroll.sources.files import join_path
from tillroll.sources.schemas import RECOMMENDATIONS
from tillroll.sources.scratch import cached, stage
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.runner import (
    RunningJob,
    deduplicate_stream,
    for_each_batch,
    start_query,
)

_DAILY_RULE_KEY = {"cart_date": "date", "antecedent": "string", "consequent": "string"}
RULE_FIRING = {
    **_DAILY_RULE_KEY,
    "cart_count": "bigint",
    "antecedent_carts": "bigint",
    "fired_carts": "bigint",
    "live_support": "double",
    "support_gap": "double",
}
_UTC_DATE_EXPR = "date_from_unix_date(int(floor(unix_seconds(requested_at) / 86400)))"


def start_recommendations_stream(
    carts: DataFrame,
    recommender: CascadeRecommender,
    folder: str,
    trigger_interval: str | None = None,
    top_k: int = DEFAULT_TOP_K,
    avoid_similar: bool = True,
) -> RunningJob:
    """Deduplicate incoming carts and append their recommendations to the ``recommendations`` table."""
    sink = VersionedTable(
        carts.sparkSession, join_path(folder, "recommendations"), RECOMMENDATIONS
    )

    def write_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        # count() consumes the whole batch, committing the deduplication state even if there are no candidates.
        with cached(batch_df) as cached_df:
            cached_df.count()
            sink.upsert(
                recommender.recommend(cached_df, top_k, avoid_similar), batch_id
            )

    unique_carts = deduplicate_stream(
        carts.select("cart_id", "cart_items"), ["cart_id"]
    )
    return RunningJob(
        start_query(
            for_each_batch(unique_carts, write_recommendations),
            folder,
            trigger_interval,
        ),
        sink.read,
    )


def start_rule_firing_stream(
    carts: DataFrame, rules: DataFrame, folder: str, trigger_interval: str | None = None
) -> RunningJob:
    """Count the carts matching each business rule's antecedent, and the full rule, per UTC date.

    ``support_gap`` is the absolute difference between daily and mined support. A late cart updates every row for
    its date because it changes the cart count used as the denominator.
    """
    key_cols = list(_DAILY_RULE_KEY)
    sink = VersionedTable(
        carts.sparkSession, join_path(folder, "rule_firing"), RULE_FIRING, key_cols
    )
    rules = broadcast_if_small(
        stage(rules.select("antecedent", "consequent", "support"))
    )
    dated_carts = carts.filter("requested_at IS NOT NULL").selectExpr(
        "cart_id", f"{_UTC_DATE_EXPR} AS cart_date", "cart_items"
    )
    # Each cart also emits exactly one row with a null antecedent, used to count the total carts per date.
    antecedent_expr = (
        "explode(array_union(coalesce(cart_items, array()), array(NULL))) AS antecedent"
    )
    counts = (
        deduplicate_stream(dated_carts, ["cart_id"])
        .selectExpr("cart_date", "cart_items", antecedent_expr)
        .join(rules, "antecedent", "left")
        .filter("antecedent IS NULL OR consequent IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS antecedent_carts"),
            F.expr("count_if(array_contains(cart_items, consequent)) AS fired_carts"),
        )
    )
    staging_table = VersionedTable(
        carts.sparkSession, join_path(folder, "changed_counts"), dict(counts.dtypes)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch before the self-join, since each evaluation would update the state again.
        staging_table.replace(batch_df, batch_id)
        updates_df = staging_table.read()
        daily_totals = updates_df.filter("antecedent IS NULL").selectExpr(
            "cart_date", "antecedent_carts AS cart_count"
        )
        unchanged_df = (
            sink.read(before=batch_id)
            .join(updates_df, key_cols, "left_anti")
            .select(*updates_df.columns)
        )
        metrics = (
            updates_df.union(unchanged_df)
            .join(daily_totals, "cart_date")
            .join(rules, ["antecedent", "consequent"])
        )
        metrics = metrics.withColumn("live_support", F.expr("fired_carts / cart_count"))
        sink.upsert(
            metrics.withColumn("support_gap", F.expr("abs(live_support - support)")),
            batch_id,
        )

    return RunningJob(
        start_query(
            counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
            folder,
            trigger_interval,
        ),
        sink.read,
    )
