"""High-utility itemset mining: find itemsets with a large share of total revenue, whether or not they are frequent.

Revenue is not anti-monotone (an itemset can earn more than its subsets), so the search is pruned with an upper bound
instead: the local utility of Zida et al. (2015). Itemsets are extended in a fixed item order, and each basket is
projected into *branches*: a ``prefix`` it contains, that prefix's revenue in the basket, and a ``tail`` of later items
with their revenues. The total revenue of a prefix's branches that contain a tail item bounds every extension with that
item; if the bound is below the threshold, the item is pruned from the tail. Identical branches are merged, and only
branches and partial sums are shuffled.

The largest baskets, at most ``min_count - 1`` of them, are treated as *bulk* baskets and never projected. This loses no
results, since every qualifying itemset must also occur in a non-bulk basket. Each item tracks the bulk baskets that
contain it and its revenue in them, so a very large order neither causes a combinatorial explosion nor adds its full
value to the upper bound of every itemset it contains.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import as_fraction
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_n
from tillroll.parallel import repartition_for_parsing
from tillroll.sources.scratch import stage, temporary_stages

# The bulk baskets containing an item or itemset are stored as a bitmask in one long, indexed by their 1-based rank.
_BULK_BITS = 63


def mine_high_utility_itemsets(
    lines: DataFrame, min_share: float, min_count: int = 1
) -> DataFrame:
    """Return each sorted ``itemset`` whose ``revenue_share`` meets ``min_share``, with ``support_count`` and ``cents``.

    ``lines`` has one row per unit sold, with ``order_id``, ``item`` and non-negative ``cents``. An itemset's revenue is
    that of its items in the baskets containing all of them, and it must occur in at least ``min_count`` baskets.
    """
    with temporary_stages(lines.sparkSession) as stage_result:
        entries = _build_basket_entries(
            lines, bulk_baskets=min(max(min_count - 1, 0), _BULK_BITS)
        )
        total = entries.agg(F.sum("cents")).first()[0] or 1
        min_utility = max(math.ceil(total * as_fraction(min_share)), 1)
        is_promising = (F.col("support_count") >= min_count) & (
            F.col("anywhere") >= min_utility
        )
        item_totals = stage(_aggregate_item_totals(entries).filter(is_promising))
        branches = _materialize_branches(
            _build_root_branches(entries.filter("rank IS NULL"), item_totals)
        )

        levels = [
            item_totals.selectExpr(
                "array(item) AS itemset", "support_count", "cents", "0L AS held_by"
            )
        ]
        while not branches.isEmpty():
            child_branches = _descend(branches)
            extensions = stage(_compute_extensions(child_branches).filter(is_promising))
            levels.append(
                extensions.selectExpr(
                    "array_append(prefix, item)", "support_count", "cents", "held_by"
                )
            )
            branches = _materialize_branches(
                _prune_branches(child_branches, extensions)
            )
        candidates = reduce(DataFrame.union, levels).filter(
            (F.col("cents") >= min_utility) | (F.col("held_by") != 0)
        )
        result = _with_bulk_revenue(candidates, item_totals).filter(
            F.col("cents") >= min_utility
        )
        return stage_result(
            result.withColumns(
                {
                    "itemset": F.sort_array("itemset"),
                    "revenue_share": F.col("cents") / total,
                }
            )
        )


def _build_basket_entries(lines: DataFrame, bulk_baskets: int) -> DataFrame:
    """Sum ``cents`` per basket and ``item``, adding the basket total (``whole``) and, for bulk baskets, ``rank``."""
    entries = lines.groupBy("order_id", "item").agg(F.sum("cents").alias("cents"))
    agg_exprs = (
        "collect_list(struct(item, cents)) AS entries",
        "sum(cents) AS whole",
        "count(*) AS size",
    )
    baskets = stage(entries.groupBy("order_id").agg(*map(F.expr, agg_exprs)))
    largest = top_n(
        baskets.selectExpr("order_id AS bulk_id", "size"),
        [F.desc("size"), "bulk_id"],
        bulk_baskets,
    )
    ranked = baskets.join(
        F.broadcast(largest.drop("size")), F.expr("order_id <=> bulk_id"), "left"
    )
    return ranked.select("order_id", "whole", "rank", F.inline("entries"))


def _aggregate_item_totals(entries: DataFrame) -> DataFrame:
    """Compute each item's totals across all baskets and its revenue in each bulk basket that contains it."""
    return entries.groupBy("item").agg(
        F.expr("count(*) AS support_count"),
        F.expr("sum(cents) AS cents"),
        F.expr("sum(whole) AS anywhere"),
        F.expr("coalesce(bit_or(shiftleft(1L, rank)), 0) AS holders"),
        F.expr("sum(if(rank IS NULL, 0, cents)) AS bulk_cents"),
        F.expr(
            "collect_list(struct(rank, cents)) FILTER (WHERE rank IS NOT NULL) AS bulk_sales"
        ),
    )


def _build_root_branches(entries: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Build one branch per basket. Sorting items by transaction-weighted utility keeps best sellers' tails short."""
    enriched = lookup_join(
        entries,
        item_totals.select("item", "anywhere", "holders", "bulk_cents"),
        ["item"],
    )
    entry = F.struct("item", "cents", "holders", "bulk_cents").alias("entry")
    tail = F.sort_array(F.collect_list(F.struct("anywhere", entry)))["entry"].alias(
        "tail"
    )
    empty_prefix = (
        "slice(tail.item, 1, 0) AS prefix",
        "0L AS earned",
        "-1L AS held_by",
        "0L AS bulk_earned",
    )
    return (
        enriched.groupBy("order_id")
        .agg(tail)
        .selectExpr(*empty_prefix, "tail", "1L AS weight")
    )


def _materialize_branches(branches: DataFrame) -> DataFrame:
    """Keep branches with at least two tail items, merge duplicates and materialize the result."""
    grouped = branches.filter("size(tail) > 1").groupBy(
        "prefix", "earned", "held_by", "bulk_earned", "tail"
    )
    return repartition_for_parsing(
        stage(grouped.agg(F.sum("weight").alias("weight"))), "prefix", "tail"
    )


def _descend(branches: DataFrame) -> DataFrame:
    """Create child branches by appending each tail item but the last to the prefix; later items form the new tail."""
    heads = branches.select(
        "*", F.expr("posexplode(slice(tail, 1, size(tail) - 1)) AS (place, head)")
    )
    return heads.selectExpr(
        "array_append(prefix, head.item) AS prefix",
        "earned + head.cents AS earned",
        "held_by & head.holders AS held_by",
        "bulk_earned + head.bulk_cents AS bulk_earned",
        "slice(tail, place + 2, size(tail)) AS tail",
        "weight",
    )


def _compute_extensions(branches: DataFrame) -> DataFrame:
    """Compute the support count, non-bulk revenue and utility upper bound for each prefix and tail item.

    Any itemset extending both is a subset of some branch, so its bulk revenue is bounded by the per-branch maximum.
    """
    totals = {
        "whole": _sum_array("tail.cents", "earned"),
        "bulk_whole": _sum_array("tail.bulk_cents", "bulk_earned"),
    }
    entries = branches.withColumns(totals).select("*", F.inline("tail"))
    return (
        entries.withColumn("held_by", F.expr("held_by & holders"))
        .groupBy("prefix", "item", "held_by")
        .agg(
            F.expr("sum(weight) + bit_count(held_by) AS support_count"),
            F.expr("sum(weight * (earned + cents)) AS cents"),
            F.expr(
                "sum(weight * whole) + if(held_by = 0, 0, max(bulk_whole)) AS anywhere"
            ),
        )
    )


def _prune_branches(branches: DataFrame, extensions: DataFrame) -> DataFrame:
    """Keep only the tail items listed in ``extensions`` for each branch's prefix."""
    candidates = (
        extensions.groupBy("prefix")
        .agg(F.collect_list("item").alias("options"))
        .filter("size(options) > 1")
    )
    promising = lookup_join(branches, stage(candidates, compressed=False), ["prefix"])
    return promising.withColumn(
        "tail", F.expr("filter(tail, entry -> array_contains(options, entry.item))")
    )


def _with_bulk_revenue(itemsets: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Add each itemset's revenue from the bulk baskets in its ``held_by`` bitmask to ``cents``."""
    exploded = itemsets.withColumn("item", F.explode("itemset"))
    sales = lookup_join(exploded, item_totals.select("item", "bulk_sales"), ["item"])
    amounts = F.expr("filter(bulk_sales, sale -> getbit(held_by, sale.rank) = 1).cents")
    totals = sales.groupBy("itemset", "support_count", "cents").agg(
        F.sum(_sum_array(amounts, F.expr("0L"))).alias("more")
    )
    return totals.selectExpr("itemset", "support_count", "cents + more AS cents")


def _sum_array(amounts: Column | str, start: Column | str) -> Column:
    return F.aggregate(amounts, start, lambda total, cents: total + cents)
