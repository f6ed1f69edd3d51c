"""Aggregate order lines into baskets.

An item is a product *name*: products with the same name map to one item. Matching is sensitive to case, whitespace
and Unicode normalization form. Large tables use integer item ids; only the small results are decoded back to names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import to_cents, floor_div
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.operators.ranking import with_rank
from tillroll.sources.history import History
from tillroll.sources.scratch import stage

_BASKET_LINES_ESTIMATE = 20


@dataclass(frozen=True)
class Vocabulary:
    """A mapping between product names and item ids.

    ``products`` has one row per ordered product whose name is in the vocabulary: ``product_id``, ``product_name`` and
    the item id ``item``. A priced vocabulary also includes each name's ``price_count`` and ``unit_cents``.
    """

    products: DataFrame

    @property
    def names(self) -> DataFrame:
        """One row per product name. The item id is the smallest product id with that name."""
        return self.products.filter("product_id = item").drop("product_id")

    @property
    def is_priced(self) -> bool:
        """Whether decoding adds ``cents``, the total price of the decoded items. Missing prices count as 0."""
        return "unit_cents" in self.products.columns

    def decode_sets(self, df: DataFrame, *set_cols: str) -> DataFrame:
        """Decode the item id arrays in ``set_cols`` to sorted names. Rows must be distinct and arrays disjoint."""
        aggs = [
            F.expr(
                f"sort_array(collect_list(product_name) FILTER (WHERE array_contains({name}, item))) AS _{name}"
            )
            for name in set_cols
        ]
        if self.is_priced:
            aggs.append(F.expr("coalesce(sum(unit_cents), 0) AS cents"))
        exploded = df.withColumn("item", F.explode(F.concat(*set_cols))).join(
            broadcast_if_small(self.names), "item"
        )
        decoded = exploded.groupBy(*df.columns).agg(*aggs)
        return decoded.drop(*set_cols).withColumnsRenamed(
            {f"_{name}": name for name in set_cols}
        )

    def decode_items(self, df: DataFrame, *item_cols: str) -> DataFrame:
        """Decode the scalar item ids in ``item_cols`` to product names."""
        names = broadcast_if_small(self.names)
        df = df.withColumn("cents", F.lit(0)) if self.is_priced else df
        price_update = (
            {"cents": F.expr("cents + coalesce(unit_cents, 0)")}
            if self.is_priced
            else {}
        )
        for column in item_cols:
            joined = df.join(names.withColumnRenamed("item", column), column)
            df = joined.withColumns(
                {column: F.col("product_name"), **price_update}
            ).select(*df.columns)
        return df


def build_vocabulary(
    history: History, max_names: int | None = None, priced: bool = False
) -> Vocabulary:
    """Build a vocabulary of all product names, or the top ``max_names`` by order line count with ties broken by name.

    A name's price is the unweighted mean of the distinct prices of its ordered products, floored to whole cents.
    """
    if max_names is None and not priced:
        products = history.product_names()
    else:
        attributes = ["product_name", "price"] if priced else ["product_name"]
        products = history.per_product(attributes, F.count("*").alias("line_count"))
    products = products.filter("product_name IS NOT NULL")

    aggs = [F.min("product_id").alias("item")]
    if priced:
        price_count = F.count_distinct(to_cents("price"))
        mean_price = F.when(
            price_count > 0, floor_div(F.sum_distinct(to_cents("price")), price_count)
        )
        aggs += [
            price_count.cast("int").alias("price_count"),
            mean_price.alias("unit_cents"),
        ]
    if max_names is None:
        names = products.groupBy("product_name").agg(*aggs)
    else:
        names = products.groupBy("product_name").agg(
            *aggs, F.sum("line_count").alias("sales")
        )
        names = names.orderBy(F.desc("sales"), "product_name").limit(max_names)
    return Vocabulary(
        stage(products.join(names, "product_name")).drop("price", "line_count", "sales")
    )


def estimate_baskets(history: History) -> float:
    """Return a low estimate of the basket count. Only needs the line count, which Parquet stores as metadata."""
    return history.lines().count() / _BASKET_LINES_ESTIMATE


def basket_lines(
    history: History, vocabulary: Vocabulary, *extra_cols: str
) -> DataFrame:
    """Inner join order lines to the vocabulary, keeping the vocabulary's columns and any ``extra_cols``."""
    return lookup_join(
        history.lines("order_id", "product_id", *extra_cols),
        vocabulary.products,
        ["product_id"],
    )


def item_baskets(history: History, vocabulary: Vocabulary) -> DataFrame:
    """Return ``order_id`` and its distinct item ids (``items``) for every order with at least one item.

    Lines are partially aggregated into sets before the shuffle, and each set is bounded by the vocabulary size.
    """
    return (
        basket_lines(history, vocabulary)
        .groupBy("order_id")
        .agg(F.collect_set("item").alias("items"))
    )


def named_baskets(history: History, vocabulary: Vocabulary) -> DataFrame:
    """Return the same baskets as :func:`item_baskets`, with sorted ``item_names`` instead of ids."""
    names = F.sort_array(F.collect_set("product_name")).alias("item_names")
    return basket_lines(history, vocabulary).groupBy("order_id").agg(names)


def index_product_names(vocabulary: Vocabulary) -> DataFrame:
    """Assign each ``product_name`` a zero-based ``item_index`` in name order."""
    ranked = with_rank(
        vocabulary.names.select("product_name"), "place", ["product_name"]
    )
    return ranked.select(
        (F.col("place") - 1).cast("int").alias("item_index"), "product_name"
    )


def presence_baskets(
    history: History, vocabulary: Vocabulary, name_index: DataFrame
) -> DataFrame:
    """Build a sparse order-by-item presence matrix, stored as the ascending ``item_indexes`` of each basket."""
    indexed_vocab = Vocabulary(
        stage(vocabulary.products.join(name_index, "product_name"))
    )
    indexes = F.sort_array(F.collect_set("item_index")).alias("item_indexes")
    size = vocabulary.names.agg(F.count("*").cast("int")).scalar()
    return (
        basket_lines(history, indexed_vocab)
        .groupBy("order_id")
        .agg(indexes)
        .withColumn("vocabulary_size", size)
    )
