"""Generate synthetic prices for a catalog without price data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED, uniform

# (department name keywords, min price, max price). The first matching entry is used.
PRICE_RANGES = (
    (("produce", "dairy"), 1.0, 4.0),
    (("meat", "seafood"), 4.0, 15.0),
    (("bakery",), 1.5, 6.0),
    (("beverages",), 1.0, 6.0),
    (("snacks",), 1.0, 5.0),
    (("canned", "dry goods", "pantry"), 1.0, 4.0),
    (("frozen",), 2.0, 8.0),
    (("personal care", "household"), 2.0, 10.0),
)
DEFAULT_PRICE_RANGE = (1.0, 5.0)
BEST_SELLER_DISCOUNT = 0.2


def price_range(department: str) -> Column:
    """Return the price range for a department name as a ``[min, max]`` array."""
    matches = (
        F.when(F.lower(department).rlike("|".join(words)), F.lit(bounds))
        for words, *bounds in PRICE_RANGES
    )
    return F.coalesce(*matches, F.lit(list(DEFAULT_PRICE_RANGE)))


def with_popularity(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each product's order line count (``frequency``) and its ratio to the catalog maximum (``freq_norm``)."""
    line_counts = lines.groupBy("product_id").agg(F.count("*").alias("frequency"))
    max_frequency = (
        line_counts.join(catalog, "product_id", "left_semi")
        .agg(F.max("frequency"))
        .scalar()
    )
    joined = catalog.join(line_counts, "product_id", "left").withColumn(
        "freq_norm", F.col("frequency") / max_frequency
    )
    return joined.fillna(0, ["frequency", "freq_norm"])


def with_random_prices(catalog: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``price`` sampled from each product's ``department`` range, discounted in proportion to ``freq_norm``."""
    with_bounds = catalog.withColumn("limits", price_range("department"))
    with_bounds = with_bounds.selectExpr(
        *catalog.columns, "limits[0] AS min_price", "limits[1] AS max_price"
    )
    base_price = F.col("min_price") + uniform("product_id", seed) * F.expr(
        "max_price - min_price"
    )
    return with_bounds.withColumn(
        "price",
        F.round(base_price * (1 - BEST_SELLER_DISCOUNT * F.col("freq_norm")), 2),
    )
