"""Backfill cart recommendations with department-level or catalog-wide best sellers.

A cart can exclude any number of names, so no fixed top-N cutoff is sufficient, although the first few entries satisfy
almost every cart. Each cart therefore scans the top pages of a ranked list first. For carts that still need more, an
exclusion bitmap of slots (list positions) is built once per distinct name. Each cart then merges the bitmaps of its
names, 64 slots at a time, and takes the first eligible slots. The result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.containment import join_substrings
from tillroll.operators.joins import lookup_join
from tillroll.operators.offers import OfferSelector, build_offer
from tillroll.operators.ranking import top_n_per_group, with_rank_per_group
from tillroll.parallel import get_shuffle_partitions
from tillroll.sources.scratch import stage

# The last slot (inclusive) of each top page.
TOP_PAGE_SIZES = (10, 250)
# For up to this many lookups, scanning the full lists is faster than building bitmaps.
SMALL_LOOKUP_THRESHOLD = 64
SLOTS_PER_WORD = 64

# The listing key is "/<department>" for a department list and the empty string for the catalog-wide list.
_EXPLODE_LISTINGS_EXPR = "explode(array_append(transform(departments, name -> concat('/', name)), '')) AS listing"
_LOOKUP_KEY = ("cart_id", "top_k", "listing")


@dataclass(frozen=True)
class BestSellers:
    """Ranked best-seller lists.

    ``names`` holds each product name's ``departments``, ``slots`` holds the ``offer`` at each list position, and
    ``pages`` holds the top pages of each list.
    """

    names: DataFrame
    slots: DataFrame
    pages: DataFrame

    @classmethod
    def of(cls, sales: DataFrame) -> BestSellers:
        """Rank names by order line count, given each product's ``product_name``, ``department`` and ``line_count``."""
        aggs = (
            F.sum("line_count").alias("popularity"),
            F.collect_set("department").alias("departments"),
        )
        names = stage(
            sales.filter("product_name IS NOT NULL").groupBy("product_name").agg(*aggs)
        )
        listings = names.selectExpr(
            "product_name", "popularity", _EXPLODE_LISTINGS_EXPR
        )
        ranked = with_rank_per_group(
            listings, "slot", ["listing"], [F.desc("popularity"), "product_name"]
        )
        source = F.when(F.col("listing") == "", "popular").otherwise("department")
        slots = ranked.select(
            "listing",
            "slot",
            build_offer(source, -F.col("popularity"), "product_name").alias("offer"),
        )

        page = sum(
            (F.col("slot") > end).cast("int") for end in (0, *TOP_PAGE_SIZES[:-1])
        ).alias("page")
        by_page = slots.filter(F.col("slot") <= TOP_PAGE_SIZES[-1]).groupBy(
            "listing", page
        )
        pages = by_page.agg(
            F.sort_array(F.collect_list("offer")).alias("offers"),
            F.max("slot").alias("last_slot"),
        )
        repartitioned = slots.repartition(
            sales.sparkSession.sparkContext.defaultParallelism, "slot"
        )
        return cls(names, stage(repartitioned), stage(pages, compressed=False))

    def fill_up(
        self, carts: DataFrame, selector: OfferSelector, top_k: int
    ) -> DataFrame:
        """Backfill each cart's ``picks`` from the merged lists of its ``departments``, then from the whole catalog.

        No cart may request more than ``top_k`` names. The picks are sorted, but not deduplicated or truncated.
        """
        lookups = carts.selectExpr(
            "cart_id", "top_k", "cart", "picks", _EXPLODE_LISTINGS_EXPR
        )
        needs_more = F.size("picks") < F.col("top_k")
        picks = F.coalesce(selector.top_up("picks", "offers"), "picks")
        for page, _ in enumerate(TOP_PAGE_SIZES, 1):
            pages = self.pages.filter(F.col("page") == page).withColumnRenamed(
                "listing", "wanted"
            )
            lookups = lookups.select(
                *_LOOKUP_KEY,
                "cart",
                "picks",
                F.when(needs_more, F.col("listing")).alias("wanted"),
            )
            lookups = lookup_join(lookups, pages, ["wanted"], "left").withColumn(
                "picks", picks
            )
        next_lookup = F.when(
            needs_more & (F.col("last_slot") == TOP_PAGE_SIZES[-1]),
            F.struct("listing", "cart"),
        )
        all_picks = F.sort_array(F.flatten(F.collect_list("picks"))).alias("picks")
        results = stage(
            lookups.groupBy("cart_id", "top_k").agg(
                all_picks, F.collect_list(next_lookup).alias("open")
            )
        )
        pending = results.select("cart_id", "top_k", F.inline("open"))
        pending_count = pending.count()
        if pending_count > SMALL_LOOKUP_THRESHOLD:
            offers = lookup_join(
                _first_eligible_slots(pending, self.slots, selector),
                self.slots,
                ["listing", "slot"],
            )
        elif pending_count:
            eligible = self.slots.join(F.broadcast(pending), "listing").filter(
                ~selector.clashes(F.col("offer"))
            )
            offers = top_n_per_group(eligible, _LOOKUP_KEY, ["slot"], top_k)
        else:
            return results.drop("open")
        backfill = (
            results.filter("size(open) > 0")
            .drop("open")
            .union(offers.select("cart_id", "top_k", F.array("offer")))
        )
        return (
            results.filter("size(open) = 0")
            .drop("open")
            .union(backfill.groupBy("cart_id", "top_k").agg(all_picks))
        )


def _first_eligible_slots(
    lookups: DataFrame, slots: DataFrame, selector: OfferSelector
) -> DataFrame:
    """Return the first ``top_k`` slots per cart and listing that no name in the ``cart`` excludes."""
    bitmaps = _build_exclusion_bitmaps(
        lookups.select(F.explode("cart").alias("name")).distinct(), slots, selector
    )
    cart_items = lookups.repartition(
        get_shuffle_partitions(lookups.sparkSession), "cart_id"
    ).select(*_LOOKUP_KEY, F.explode(F.array_append("cart", None)).alias("name"))
    words = lookup_join(
        cart_items.withColumn("name", F.struct("name")), bitmaps, ["listing", "name"]
    )
    listed, excluded = (
        f"bit_or(if(name.name IS {null_check}, bits, 0L))"
        for null_check in ("NULL", "NOT NULL")
    )
    eligible = (
        words.groupBy(*_LOOKUP_KEY, "word")
        .agg(F.expr(f"{listed} & ~{excluded} AS free"))
        .filter("free != 0")
    )

    preceding = (
        Window.partitionBy(*_LOOKUP_KEY)
        .orderBy("word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = F.col("top_k") - F.coalesce(
        F.sum(F.bit_count("free")).over(preceding), F.lit(0)
    )
    eligible_bits = (
        f"filter(sequence(0, {SLOTS_PER_WORD - 1}), bit -> getbit(free, bit) = 1)"
    )
    needed_words = eligible.withColumn("missing", remaining).filter("missing > 0")
    selected = needed_words.withColumn(
        "bit", F.expr(f"explode(slice({eligible_bits}, 1, int(missing)))")
    )
    return selected.select(
        *_LOOKUP_KEY, (F.col("word") * SLOTS_PER_WORD + F.col("bit")).alias("slot")
    )


def _build_exclusion_bitmaps(
    names: DataFrame, slots: DataFrame, selector: OfferSelector
) -> DataFrame:
    """Build a bitmap of the slots each ``name`` excludes, per listing and ``word``. The null name marks all slots."""
    slots = slots.select(
        "listing", "slot", selector.cart_name(F.col("offer.product_name")).alias("own")
    )
    if selector.avoid_similar:
        substring_matches = join_substrings(names, "name", slots, "own")
        excluded = substring_matches.unionByName(
            join_substrings(slots, "own", names, "name")
        )
    else:
        excluded = slots.join(names, F.col("name") == F.col("own"))
    entries = excluded.unionByName(slots, allowMissingColumns=True)
    words = entries.groupBy(
        "listing",
        F.struct("name").alias("name"),
        F.expr(f"slot DIV {SLOTS_PER_WORD} AS word"),
    )
    bits = F.expr(f"bit_or(shiftleft(1L, int(slot % {SLOTS_PER_WORD}))) AS bits")
    return stage(words.agg(bits), compressed=False)
