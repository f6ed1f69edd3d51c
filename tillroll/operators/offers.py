"""Select the top eligible products from ranked candidate lists for a DataFrame of carts.

Each list is an array of *offers*. A cart row holds its product names in ``cart``, its suggestion limit in ``top_k``
and its selected offers in ``picks``. Selection runs within each joined row, so only selected offers are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import either_contains

# Suggestion sources, highest priority first.
SOURCES = ("rule", "segment", "shop", "department", "popular", "fallback")

_OFFERS = (
    "array<struct<tier: int, place: bigint, product_name: string, folded: string>>"
)


def build_offer(source: Column | str, rank: Column, name_col: str) -> Column:
    """Build an offer struct. Offers sort by source priority, then by ``rank``, then by product name."""
    tier = F.array_position(F.lit(list(SOURCES)), source).cast("int")
    return F.struct(
        tier.alias("tier"),
        rank.alias("place"),
        F.col(name_col).alias("product_name"),
        F.lower(name_col).alias("folded"),
    )


@dataclass(frozen=True)
class OfferSelector:
    """Selects offers not in the cart. ``avoid_similar`` also excludes case-insensitive substring matches."""

    avoid_similar: bool = True

    def cart_name(self, name: Column) -> Column:
        """Normalize a product name to the form expected in the ``cart`` array."""
        return F.lower(name) if self.avoid_similar else name

    def can_serve(self) -> Column:
        """Return false if substring matching excludes every offer because the cart contains an empty string."""
        return ~F.array_contains("cart", "") if self.avoid_similar else F.lit(True)

    def first_of(self, offers: Column | str) -> Column:
        """Return the first ``top_k`` eligible offers, deduplicated by product name."""
        return self.top_up(F.array().cast(_OFFERS), offers)

    def top_up(self, selected: Column | str, offers: Column | str) -> Column:
        """Fill ``selected`` to ``top_k`` with the first eligible ``offers``. Later offers cost one size check each."""

        def append_if_eligible(acc: Column, candidate: Column) -> Column:
            is_duplicate = F.exists(
                acc, lambda offer: offer["product_name"] == candidate["product_name"]
            )
            should_skip = (
                (F.size(acc) >= F.col("top_k")) | self.clashes(candidate) | is_duplicate
            )
            return F.when(should_skip, acc).otherwise(F.array_append(acc, candidate))

        return F.aggregate(offers, selected, append_if_eligible)

    def clashes(self, candidate: Column) -> Column:
        """Return whether an offer matches a product in ``cart`` and must be excluded."""
        if self.avoid_similar:
            return F.exists(
                "cart", lambda name: either_contains(name, candidate["folded"])
            )
        return F.array_contains("cart", candidate["product_name"])


def explode_suggestions(
    carts: DataFrame, keys: Sequence[str] = ("cart_id",)
) -> DataFrame:
    """Explode each cart's first ``top_k`` distinct ``picks`` into rows with their ``rank`` and first ``source``."""
    explode_expr = "posexplode(slice(array_distinct(picks.product_name), 1, top_k)) AS (place, product_name)"
    tier = F.expr(
        "element_at(picks.tier, int(array_position(picks.product_name, product_name)))"
    )
    return carts.selectExpr(*keys, "picks", explode_expr).select(
        *keys,
        (F.col("place") + 1).alias("rank"),
        "product_name",
        F.element_at(F.lit(list(SOURCES)), tier).alias("source"),
    )
