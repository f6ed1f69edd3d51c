"""Mine frequent itemsets of any size using joins and aggregations.

Tree-based algorithms send every basket containing an item to one task and hold them in memory. Here baskets are
counted within their partitions, and only partial counts are shuffled. Groups of baskets, such as customer
segments, are mined together in the same passes, regardless of their number and sizes.

At most (mean basket size / minimum support) items per group can be frequent, however long the history is. Only
frequent items are combined, which bounds both the largest basket's contribution and every array built here.

Itemsets are extended from their least to their most frequent item. After pair counting, each basket is reduced to
*branches*: a frequent ``prefix`` that it contains, and the ``tail`` of its items that are known to extend that
prefix. Identical branches are merged, so the cost of later passes soon becomes independent of the basket count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillroll.functions.exact import fraction_to_count
from tillroll.functions.sets import subset, subset_masks
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import cached, stage, temporary_stages

# Once no prefix has more extensions than this, all remaining itemset sizes are counted in a single pass.
SHORT_TAIL = 10

# Maximum number of frequent items to inline in the query plan, which prunes baskets without a join.
LISTED_ITEMS = 10_000

# Each group's basket count and minimum support count, propagated alongside the grouping columns.
_GROUP_STAT_COLUMNS = ("basket_count", "min_count")
_IS_FREQUENT = "support_count >= min_count"


@dataclass(frozen=True)
class MinSupport:
    """Minimum support threshold: a fraction (``share``) of the group's baskets, with a floor of ``at_least``."""

    share: float
    at_least: int = 1
    round_down: bool = False

    def __post_init__(self):
        if not 0 <= self.share <= 1:
            raise ValueError(
                f"A minimum support lies between 0 and 1, but {self.share} was given."
            )

    def min_count(self) -> Column:
        """Return the minimum support count for a group of ``basket_count`` baskets."""
        return F.greatest(
            fraction_to_count(F.col("basket_count"), self.share, self.round_down),
            F.lit(self.at_least),
        )

    def is_reached(self) -> Column:
        """Return whether a row's ``support_count`` meets the threshold."""
        return F.col("support_count") >= self.min_count()


def frequent_items(
    baskets: DataFrame, support: MinSupport, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``item`` that meets ``support``, with its ``support_count`` and its group's ``basket_count``."""
    counts = baskets.select(*by, F.explode("items").alias("item")).groupBy(*by, "item")
    counts = counts.agg(F.count("*").alias("support_count"))
    sizes = baskets.groupBy(*by).agg(F.count("*").alias("basket_count"))
    group_stats = sizes.select(
        *by,
        F.struct("basket_count", support.min_count().alias("min_count")).alias("group"),
    )
    with_stats = (
        counts.join(group_stats, list(by))
        if by
        else counts.withColumn("group", group_stats.scalar())
    )
    return with_stats.select(*counts.columns, "group.*").filter(_IS_FREQUENT)


def frequent_pairs(
    baskets: DataFrame, support: MinSupport, by: Sequence[str] = ()
) -> DataFrame:
    """Return each (``rare``, ``common``) item pair that meets ``support``, with pair and per-item support counts."""
    with cached(baskets.select(*by, "items")) as df:
        return stage(_count_pairs(*_prune_baskets(df, support, by), by))


def frequent_itemsets(
    baskets: DataFrame,
    support: MinSupport,
    by: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Return all itemsets that meet ``support``, counted exactly within each group of the non-null ``by`` columns.

    ``baskets`` must have an ``items`` array of distinct numbers or names. The result has the ``by`` columns,
    ``basket_count``, the sorted ``itemset`` and its ``support_count``.
    """
    with cached(baskets.select(*by, "items")) as df:
        df, singletons = _prune_baskets(df, support, by)
        levels = [singletons.withColumn("itemset", F.array("item"))]
        if max_size != 1:
            pairs = stage(_count_pairs(df, singletons, by)).withColumn(
                "itemset", F.array("rare", "common")
            )
            levels += [pairs, *_mine_larger_itemsets(df, pairs, by, max_size)]
    columns = [*by, "basket_count", "itemset", "support_count"]
    itemsets = reduce(DataFrame.union, (level.select(*columns) for level in levels))
    return itemsets.withColumn("itemset", F.sort_array("itemset"))


def _prune_baskets(
    baskets: DataFrame, support: MinSupport, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return sorted multi-item baskets, with infrequent items removed where possible, and the frequent items."""
    singletons = frequent_items(baskets, support, by)
    items_expr = "items"
    collected = singletons.limit(LISTED_ITEMS + 1).toArrow()
    if len(collected) > LISTED_ITEMS:
        singletons = stage(singletons)
    else:
        singletons = baskets.sparkSession.createDataFrame(collected, singletons.schema)
        if len(collected) and isinstance(
            singletons.schema["item"].dataType, IntegralType
        ):
            items_expr = f"filter(items, item -> item IN ({', '.join(map(str, collected['item'].unique()))}))"
    return (
        baskets.filter("size(items) > 1").withColumn(
            "items", F.expr(f"sort_array({items_expr})")
        ),
        singletons,
    )


def _count_pairs(
    baskets: DataFrame, singletons: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count frequent pairs in sorted baskets. Each is generated once and partially aggregated in a codegen loop."""

    def build_lookup(role: str, *extra_cols: str) -> DataFrame:
        renamed = singletons.selectExpr(
            *by, f"item AS {role}", f"support_count AS {role}_count", *extra_cols
        )
        return broadcast_if_small(renamed)

    role_exprs = (
        f"if(low_count <= high_count, {if_true}{suffix}, {if_false}{suffix}) AS {role}{suffix}"
        for suffix in ("", "_count")
        for role, if_true, if_false in (
            ("rare", "low", "high"),
            ("common", "high", "low"),
        )
    )
    return (
        baskets.select("*", F.posexplode_outer("items").alias("place", "low"))
        .join(build_lookup("low", *_GROUP_STAT_COLUMNS), [*by, "low"])
        .withColumn("high", F.expr("explode(slice(items, place + 2, size(items)))"))
        .join(build_lookup("high"), [*by, "high"])
        .groupBy(*by, *_GROUP_STAT_COLUMNS, "low", "high", "low_count", "high_count")
        .agg(F.count("*").alias("support_count"))
        .filter(_IS_FREQUENT)
        .selectExpr(*by, *_GROUP_STAT_COLUMNS, *role_exprs, "support_count")
    )


def _mine_larger_itemsets(
    baskets: DataFrame, pairs: DataFrame, by: Sequence[str], max_size: int | None
) -> list[DataFrame]:
    branches = baskets.filter("size(items) > 2")
    branches = branches.selectExpr(
        *by, "slice(items, 1, 0) AS prefix", "items AS tail", "1L AS weight"
    )
    levels, size = [pairs], 2
    with temporary_stages(baskets.sparkSession) as stage_result:
        while size != max_size:
            extensions = _get_prefix_extensions(levels[-1], size, by)
            longest = (
                extensions.select(F.size("options").alias("length"))
                .orderBy(F.desc("length"))
                .first()
            )
            if longest is None:
                break
            branches = _descend(branches, extensions, by)
            if longest.length <= SHORT_TAIL:
                levels.append(stage_result(_count_all_subsets(branches, by, max_size)))
                break
            branches, size = stage(branches), size + 1
            levels.append(stage_result(_count_next_size(branches, by)))
    return levels[1:]


def _get_prefix_extensions(
    itemsets: DataFrame, size: int, by: Sequence[str]
) -> DataFrame:
    """Return the frequent extension items of each prefix that has at least two, in ascending order of support."""
    options_expr = f"sort_array(collect_list(struct(support_count, itemset[{size - 1}] AS item))).item AS options"
    prefix = F.slice("itemset", 1, size - 1).alias("prefix")
    return (
        itemsets.groupBy(*by, *_GROUP_STAT_COLUMNS, prefix)
        .agg(F.expr(options_expr))
        .filter("size(options) > 1")
    )


def _descend(
    branches: DataFrame, extensions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Extend the prefix with each tail item in turn, and restrict the tail to extensions of the new prefix."""
    return (
        branches.withColumn("head", F.explode("tail"))
        .selectExpr(*by, "concat(prefix, array(head)) AS prefix", "tail", "weight")
        .join(broadcast_if_small(extensions), [*by, "prefix"])
        .withColumn("tail", F.array_intersect("options", "tail"))
        .filter("size(tail) > 1")
        .groupBy(*by, *_GROUP_STAT_COLUMNS, "prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
    )


def _count_next_size(branches: DataFrame, by: Sequence[str]) -> DataFrame:
    heads = branches.select("*", F.posexplode("tail").alias("place", "head"))
    candidates = heads.withColumn(
        "last", F.expr("explode(slice(tail, place + 2, size(tail)))")
    )
    return _filter_frequent(
        candidates.withColumn("itemset", F.expr("concat(prefix, array(head, last))")),
        by,
    )


def _count_all_subsets(
    branches: DataFrame, by: Sequence[str], max_size: int | None
) -> DataFrame:
    candidates = branches.withColumn("mask", F.explode(subset_masks("tail"))).filter(
        "bit_count(mask) > 1"
    )
    if max_size is not None:
        candidates = candidates.filter(
            F.size("prefix") + F.bit_count("mask") <= max_size
        )
    return _filter_frequent(
        candidates.withColumn("itemset", F.concat("prefix", subset("tail", "mask"))), by
    )


def _filter_frequent(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = candidates.groupBy(*by, *_GROUP_STAT_COLUMNS, "itemset").agg(
        F.sum("weight").alias("support_count")
    )
    return counts.filter(_IS_FREQUENT)
