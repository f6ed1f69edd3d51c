"""Sequential pattern mining over customer order histories.

Customers are hash-partitioned into blocks once. Each pass extends the patterns by one item: every block counts
candidate support among its own customers using bitmaps with one bit per basket (Ayres et al., 2002), and only partial
counts are shuffled. The cost is therefore proportional to candidates times baskets, and no data is copied per pattern.

During mining, a pattern is encoded as a list of ``codes``: item IDs starting at 1, ascending within each itemset. A
positive code starts a new itemset, and a negative code adds its item to the current one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.itemsets import MinSupport
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import create_local_dataframe, stage, temporary_stages

# Target number of purchases per customer block, and approximate limit on the candidates evaluated against it at once.
LOCAL_ENTRIES = 500_000
LOCAL_CANDIDATES = 1_000_000

_BITMAP_BYTES = 64 * 2**20
_BLOCK_SCHEMA = "width bigint, items array<bigint>, starts array<bigint>, places binary"


def mine_frequent_sequences(purchases: DataFrame, support: MinSupport) -> DataFrame:
    """Return every frequent sequential ``pattern`` of itemsets with its ``customer_count`` and ``support``.

    ``purchases`` has ``user_id``, ``step`` and ``product_name`` columns; rows with a null in any of them are dropped. A
    customer supports a pattern if their purchases contain its itemsets at strictly increasing steps. Gaps are allowed.

    Infrequent products are pruned first. A customer's remaining purchases, deduplicated per step, must fit in one row.
    """
    spark = purchases.sparkSession
    with temporary_stages(spark) as stage_result:
        valid = stage(purchases.select("user_id", "step", "product_name").dropna())
        totals = valid.agg(F.count_distinct("user_id").alias("basket_count"))
        total_customers, min_count = totals.select(
            "basket_count", support.min_count()
        ).first()
        is_frequent = F.col("customer_count") >= min_count
        by_product = (
            valid.groupBy("product_name", "user_id").count().groupBy("product_name")
        )
        item_counts = by_product.agg(
            F.count("*").alias("customer_count"), F.sum("count").alias("entries")
        )
        items = stage(
            item_counts.filter(is_frequent).withColumn(
                "item", F.monotonically_increasing_id() + 1
            )
        )
        num_items, num_entries = items.agg(F.count("*"), F.sum("entries")).first()
        if not num_items:
            return create_local_dataframe(
                spark,
                [],
                "pattern array<array<string>>, customer_count bigint, support double",
            )
        encoded = (
            lookup_join(valid, items, ["product_name"])
            .select("user_id", "step", "item")
            .distinct()
        )
        blocks = stage(
            _build_customer_blocks(encoded, math.ceil(num_entries / LOCAL_ENTRIES))
        )

        levels = [items.select(F.array("item").alias("codes"), "customer_count")]
        while num_patterns := levels[-1].count():
            num_chunks = math.ceil(num_patterns * 2 * num_items / LOCAL_CANDIDATES)
            counts = _count_followers(
                blocks, _generate_candidates(levels[-1], len(levels)), num_chunks
            )
            levels.append(stage(counts.filter(is_frequent)))
        decoded = _decode_patterns(
            reduce(DataFrame.union, levels), items.select("item", "product_name")
        )
        return stage_result(
            decoded.withColumn("support", F.col("customer_count") / total_customers)
        )


def _build_customer_blocks(purchases: DataFrame, count: int) -> DataFrame:
    """Build one row per customer block, with an inverted index from ``items`` to basket positions (``places``).

    Each customer's baskets occupy consecutive positions, followed by one position reserved as a guard bit.
    """

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("user_id", "ascending"), ("step", "ascending")])
        users, steps, items = (
            block[name].to_numpy() for name in ("user_id", "step", "item")
        )
        positions = np.append(
            0, np.cumsum(np.where(users[1:] != users[:-1], 2, steps[1:] != steps[:-1]))
        )
        sort_order = np.argsort(items, kind="stable")
        items, starts = np.unique(items[sort_order], return_index=True)
        packed = positions[sort_order].astype("<u4").tobytes()
        return pa.table(
            {
                "width": [positions[-1] + 2],
                "items": [items],
                "starts": [starts],
                "places": [packed],
            }
        )

    bucketed = purchases.withColumn(
        "block", F.pmod(F.hash("user_id"), F.lit(count))
    ).repartitionById(count, "block")
    return bucketed.groupBy("block").applyInArrow(encode_block, _BLOCK_SCHEMA)


def _generate_candidates(frequent_patterns: DataFrame, length: int) -> DataFrame:
    """List each pattern's candidate next codes (``options``): the frequent extensions of all but its first item."""
    extensions = frequent_patterns.groupBy(
        F.slice("codes", 1, length - 1).alias("stem")
    )
    extensions = extensions.agg(
        F.collect_list(F.element_at("codes", -1)).alias("options")
    )
    suffix = F.expr(
        f"transform(slice(codes, 2, {length}), (code, place) -> if(place = 0, abs(code), code)) AS stem"
    )
    patterns = frequent_patterns.select("codes", suffix)
    if length > 1:
        return patterns.join(extensions, "stem")
    itemset_options = F.expr(
        "transform(filter(options, item -> item > codes[0]), item -> -item)"
    )
    return patterns.join(F.broadcast(extensions), "stem").withColumn(
        "options", F.concat("options", itemset_options)
    )


def _count_followers(
    blocks: DataFrame, candidates: DataFrame, chunks: int
) -> DataFrame:
    """Count the customers supporting each candidate. The UDFs are closures, so workers need not import this module."""

    def count_block_support(row: pa.RecordBatch) -> pa.RecordBatch:
        width, items, starts, packed = (
            row[name][0].as_py() for name in ("width", "items", "starts", "places")
        )
        positions = np.frombuffer(packed, "<u4")
        positions_by_item = dict(zip(items, np.split(positions, starts[1:])))

        def to_bitmap(indices: np.ndarray) -> int:
            bits = np.zeros(width, bool)
            bits[indices] = True
            return int.from_bytes(
                np.packbits(bits, bitorder="little").tobytes(), "little"
            )

        @lru_cache(8 * _BITMAP_BYTES // width)
        def get_bitmap(item: int) -> int:
            return (
                to_bitmap(positions_by_item[item]) if item in positions_by_item else 0
            )

        basket_mask, counts = to_bitmap(positions), []
        guard_mask = (1 << width) - 1 - basket_mask
        patterns, options = row["candidates"].flatten().flatten()
        # Adding basket_mask to a match bitmap starts a carry at each customer's first matching basket. It propagates
        # through their later baskets into their guard bit, so each set guard bit represents one supporting customer.
        for codes, next_codes in zip(patterns.to_pylist(), options):
            end_mask, later_mask = 0, basket_mask
            for code in codes:
                end_mask = (later_mask if code > 0 else end_mask) & get_bitmap(
                    abs(code)
                )
                later_mask = (end_mask + basket_mask) ^ end_mask ^ basket_mask
            extended = (
                (later_mask if code > 0 else end_mask) & get_bitmap(abs(code))
                for code in next_codes.as_py()
            )
            counts.append(
                [
                    ((bitmap + basket_mask) & guard_mask).bit_count()
                    for bitmap in extended
                ]
            )
        return pa.record_batch(
            {"codes": patterns, "options": options, "counts": counts}
        )

    def count_support(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_block_support(batch.slice(index, 1))
            for batch in batches
            for index in range(len(batch))
        )

    chunked = candidates.groupBy(F.pmod(F.hash("codes"), F.lit(chunks)))
    chunked = chunked.agg(
        F.collect_list(F.struct("codes", "options")).alias("candidates")
    ).select("candidates")
    return (
        blocks.crossJoin(
            F.broadcast(chunked)
            if chunks == 1
            else stage(chunked).hint("shuffle_replicate_nl")
        )
        .mapInArrow(
            count_support,
            "codes array<bigint>, options array<bigint>, counts array<bigint>",
        )
        .select("codes", F.inline(F.arrays_zip("options", "counts")))
        .groupBy(F.concat("codes", F.array("options")).alias("codes"))
        .agg(F.sum("counts").alias("customer_count"))
    )


def _decode_patterns(encoded: DataFrame, names: DataFrame) -> DataFrame:
    """Decode ``codes`` into a ``pattern``: a sequence of itemsets, each a sorted array of product names."""
    exploded = encoded.select(
        "*", F.posexplode("codes").alias("place", "code")
    ).withColumn("item", F.abs("code"))
    step = F.expr("size(filter(slice(codes, 1, place + 1), earlier -> earlier > 0))")
    itemsets = lookup_join(exploded.withColumn("step", step), names, ["item"]).groupBy(
        *encoded.columns, "step"
    )
    itemsets = itemsets.agg(F.sort_array(F.collect_list("product_name")).alias("names"))
    pattern = F.sort_array(F.collect_list(F.struct("step", "names")))["names"].alias(
        "pattern"
    )
    return (
        itemsets.groupBy(*encoded.columns)
        .agg(pattern)
        .select("pattern", "customer_count")
    )
