"""Pairwise association rules over a stream of order lines, where a basket may span multiple micro-batches.

Counting every product pair is quadratic in basket size and would fill the state with infrequent pairs. Only pairs of
*tracked* products are counted: those that have maintained at least half the minimum support since the last rebuild.
A batch normally prunes products below that threshold, along with their pairs, and updates the counts incrementally.
If an untracked product reaches the minimum support, the tracked set is rebuilt and its pairs are recounted from the
stored baskets, so the rules are exact after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.id_ranges import filter_by_ids
from tillroll.operators.itemsets import MinSupport
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.operators.rules import derive_pairs
from tillroll.sources.files import join_path
from tillroll.sources.history import History, Lookups
from tillroll.sources.schemas import RULE_METRICS
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.runner import RunningJob, for_each_batch, start_query

PAIR_RULES = {
    "antecedent": "string",
    "consequent": "string",
    "support_count": "bigint",
    **RULE_METRICS,
}
_BASKET_DELTAS = {
    "order_id": "bigint",
    "earlier": "array<string>",
    "added": "array<string>",
}
_THRESHOLDS = {
    "basket_count": "bigint",
    "min_count": "bigint",
    "tracking_count": "bigint",
}
_NAME_COUNTS = {"name": "string", "support_count": "bigint", **_THRESHOLDS}
_TRACKED_ITEMS = {"name": "string", "item": "bigint"}
_PAIR_COUNTS = {"low": "bigint", "high": "bigint", "support_count": "bigint"}


def start_pair_rules_stream(
    lines: DataFrame,
    tables: Lookups,
    folder: str,
    trigger_interval: str | None = None,
    min_support: float = 0.002,
    min_confidence: float = 0.1,
    min_lift: float = 1.0,
) -> RunningJob:
    """Refresh the pairwise rules table after each micro-batch. Late lines are merged into their order's basket."""
    state = PairCountState(lines.sparkSession, folder, tables, min_support)
    sink = VersionedTable(
        lines.sparkSession, join_path(folder, "pair_rules"), PAIR_RULES
    )

    def refresh_rules(batch_df: DataFrame, batch_id: int) -> None:
        state.add_batch(batch_df, batch_id)
        sink.replace(
            derive_pairs(state.frequent_pairs(), min_confidence, min_lift), batch_id
        )

    writer = for_each_batch(lines.select("order_id", "product_id"), refresh_rules)
    return RunningJob(start_query(writer, folder, trigger_interval), sink.read)


class PairCountState:
    """State tables for pair counting. Each batch reads the state that preceded it, so replays are idempotent."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Lookups, min_support: float
    ):
        self._tables = tables
        min_count = MinSupport(min_support).min_count().alias("min_count")
        # Products that appear in a single order are tracked only while one order meets the minimum support.
        tracking_count = F.least(
            MinSupport(min_support / 2, at_least=2).min_count(), min_count
        )
        self._thresholds = F.struct(
            "basket_count", min_count, tracking_count.alias("tracking_count")
        )
        self._growth = VersionedTable(
            spark,
            join_path(folder, "basket_growth"),
            _BASKET_DELTAS,
            sorted_by=["order_id"],
        )
        self._names = VersionedTable(
            spark, join_path(folder, "name_counts"), _NAME_COUNTS
        )
        self._tracked = VersionedTable(
            spark, join_path(folder, "tracked_names"), _TRACKED_ITEMS
        )
        self._pairs = VersionedTable(
            spark, join_path(folder, "pair_counts"), _PAIR_COUNTS
        )

    def add_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Update the state from a batch of ``order_id`` and ``product_id`` rows."""
        self._growth.upsert(self._grow_baskets(lines, batch_id), batch_id)
        deltas = self._growth.read_version(batch_id)
        self._names.replace(self._count_names(deltas, batch_id), batch_id)
        self._pairs.replace(self._count_pairs(deltas, batch_id), batch_id)

    def frequent_pairs(self) -> DataFrame:
        """Return the pairs that meet the minimum support, with support counts for the pair and each of its items."""
        frequent_items = self._names.read().filter("support_count >= min_count")
        pairs = self._pairs.read()
        for id_col, name_col, extra_cols in (
            ("low", "rare", ["basket_count", "min_count"]),
            ("high", "common", []),
        ):
            item_names = self._tracked.read().selectExpr(
                f"item AS {id_col}", f"name AS {name_col}"
            )
            item_counts = frequent_items.selectExpr(
                f"name AS {name_col}", f"support_count AS {name_col}_count", *extra_cols
            )
            pairs = pairs.join(broadcast_if_small(item_names), id_col).join(
                broadcast_if_small(item_counts), name_col
            )
        return pairs.filter("support_count >= min_count")

    def _grow_baskets(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the existing (``earlier``) and new (``added``) product names for each basket the batch changes."""
        previous_deltas = filter_by_ids(
            self._growth.read(before=batch_id), lines, "order_id"
        )
        return (
            History(lines, self._tables)
            .lines("order_id", "product_name")
            .unionByName(
                previous_deltas.select("order_id", "added"), allowMissingColumns=True
            )
            .groupBy("order_id")
            .agg(
                F.collect_set("product_name").alias("arrived"),
                F.flatten(F.collect_list("added")).alias("earlier"),
            )
            .withColumn(
                "added",
                F.expr(
                    "if(size(earlier) = 0, arrived, array_except(arrived, earlier))"
                ),
            )
            .filter("size(added) > 0")
        )

    def _count_names(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        previous_counts = self._names.read(before=batch_id)
        previous_basket_count = previous_counts.selectExpr(
            "coalesce(max(basket_count), 0)"
        ).scalar()
        new_basket_count = deltas.selectExpr("count_if(size(earlier) = 0) AS new")
        basket_count = new_basket_count.select(
            (F.col("new") + previous_basket_count).alias("basket_count")
        )
        counts = previous_counts.drop(*_THRESHOLDS).union(
            deltas.select(F.explode("added"), F.lit(1))
        )
        counts = _sum_support_counts(counts, "name").withColumn(
            "thresholds", basket_count.select(self._thresholds).scalar()
        )
        return counts.select("*", "thresholds.*")

    def _count_pairs(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        item_counts = self._names.read()
        tracking_status = item_counts.join(
            self._tracked.read(before=batch_id), "name", "left"
        )
        num_untracked_frequent, num_to_prune = tracking_status.selectExpr(
            "count_if(item IS NULL AND support_count >= min_count)",
            "count_if(item IS NOT NULL AND support_count < tracking_count)",
        ).first()
        if not num_untracked_frequent:
            counts = self._pairs.read(before=batch_id)
            if num_to_prune:
                self._tracked.replace(
                    tracking_status.filter(
                        "item IS NOT NULL AND support_count >= tracking_count"
                    ),
                    batch_id,
                )
                for id_col in ("low", "high"):
                    tracked_ids = broadcast_if_small(
                        self._tracked.read().selectExpr(f"item AS {id_col}")
                    )
                    counts = counts.join(tracked_ids, id_col, "left_semi")
            return _sum_support_counts(
                counts.unionByName(_generate_new_pairs(deltas, self._tracked.read())),
                "low",
                "high",
            )
        candidates = item_counts.filter("support_count >= tracking_count")
        self._tracked.replace(
            candidates.withColumn("item", F.monotonically_increasing_id()), batch_id
        )
        return _sum_support_counts(
            _generate_new_pairs(self._growth.read(), self._tracked.read()),
            "low",
            "high",
        )


def _generate_new_pairs(deltas: DataFrame, tracked_items: DataFrame) -> DataFrame:
    """Generate the tracked item pairs added by each basket delta. Across all deltas, each pair appears once per basket."""
    explode_expr = "posexplode(concat(earlier, added)) AS (place, name)"
    items = deltas.filter("size(earlier) + size(added) > 1").selectExpr(
        "order_id", "size(earlier) AS known", explode_expr
    )
    return (
        lookup_join(items, tracked_items, ["name"])
        .groupBy("order_id", "known")
        .agg(
            F.expr("collect_list(item) FILTER (WHERE place < known) AS earlier"),
            F.expr("collect_list(item) FILTER (WHERE place >= known) AS added"),
        )
        .selectExpr("earlier", "added", "posexplode(added) AS (place, item)")
        .selectExpr(
            "item", "explode(concat(earlier, slice(added, 1, place))) AS partner"
        )
        .selectExpr(
            "least(item, partner) AS low",
            "greatest(item, partner) AS high",
            "1L AS support_count",
        )
    )


def _sum_support_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("support_count").alias("support_count"))
