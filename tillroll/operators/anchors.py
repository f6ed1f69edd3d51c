"""Anchor product metrics: how often a product is added first, reordered, and co-purchased with others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import Vocabulary, basket_lines
from tillroll.operators.ranking import with_rank
from tillroll.sources.history import History
from tillroll.sources.scratch import stage


def anchor_statistics(history: History) -> DataFrame:
    """Compute basket count, first-in-cart count, reorder rate and exact distinct partner count per product name.

    Partners (co-purchased names) are counted without enumerating pairs. Names are ranked by descending sales, each
    basket is encoded as a sparse bitmap of 64-bit words, and bitmaps are merged per name before the shuffle. Each task
    therefore emits at most one word per name and block of 64 partners, regardless of how many baskets it reads.
    """
    aggs = (
        "count(*) AS sales",
        "sum(reordered) AS reorders",
        "count(reordered) AS flagged",
    )
    products = stage(
        history.per_product(["product_name"], *map(F.expr, aggs)).filter(
            "product_name IS NOT NULL"
        )
    )
    by_name = products.groupBy("product_name").agg(
        F.sum("sales").alias("sales"),
        F.try_divide(F.sum("reorders"), F.sum("flagged")).alias("reorder_rate"),
    )
    names = with_rank(by_name, "item", [F.desc("sales"), "product_name"])
    vocabulary = Vocabulary(
        stage(products.join(names, "product_name").select("product_id", "item"))
    )

    bit = "shiftleft(1L, int(item % 64))"
    bit_if_first = f"if(add_to_cart_order = 1, {bit}, 0)"
    words = basket_lines(history, vocabulary, "add_to_cart_order").groupBy(
        "order_id", F.expr("item DIV 64 AS word")
    )
    words = words.agg(
        F.expr(f"bit_or({bit}) AS bits"), F.expr(f"bit_or({bit_if_first}) AS firsts")
    )
    bitmaps = stage(
        words.groupBy("order_id").agg(
            F.collect_list(F.struct("word", "bits", "firsts")).alias("bitmap")
        )
    )
    items = (
        bitmaps.selectExpr("bitmap", "inline(bitmap)")
        .withColumn("place", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(bits, place) = 1")
        .selectExpr(
            "bitmap", "word * 64 + place AS item", "getbit(firsts, place) AS is_first"
        )
    )
    counts = items.groupBy("item").agg(
        F.count("*").alias("basket_count"), F.sum("is_first").alias("first_count")
    )
    merged = (
        items.selectExpr("item", "inline(bitmap)")
        .groupBy("item", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    partner_counts = merged.groupBy("item").agg(
        (F.sum(F.bit_count("bits")) - 1).alias("partner_count")
    )
    statistics = (
        names.join(counts, "item").join(partner_counts, "item").drop("item", "sales")
    )
    return statistics.withColumn(
        "first_share", F.col("first_count") / F.col("basket_count")
    )
