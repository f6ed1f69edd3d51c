"""Jobs that build, encode, split and sample basket tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.draws import SEED
from tillroll.operators import baskets, validation
from tillroll.operators.itemsets import MinSupport, frequent_items
from tillroll.operators.sampling import sample_exactly
from tillroll.sources.history import load_history
from tillroll.sources.outputs import OutputWriter

# Default number of best-selling product names to mine. Pass None to a job to include all names.
TOP_NAMES = 500


def build_baskets(
    spark: SparkSession, data_dir: str, top_names: int | None = TOP_NAMES
) -> DataFrame:
    """Build the baskets used for mining from each order's best-selling product names.

    Baskets are limited to the ``top_names`` best sellers, deduplicated and sorted. Orders without any are omitted.
    """
    history = load_history(spark, data_dir)
    return baskets.named_baskets(history, baskets.build_vocabulary(history, top_names))


def encode_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
) -> DataFrame:
    """Encode baskets as sparse one-hot rows for downstream models.

    Each basket lists the indexes of its product names in the sorted vocabulary, which is written to
    ``basket_vocabulary``.
    """
    history = load_history(spark, data_dir)
    vocabulary = baskets.build_vocabulary(history, top_names)
    name_index = OutputWriter(spark, output_dir).table(
        "basket_vocabulary", baskets.index_product_names(vocabulary)
    )
    return baskets.presence_baskets(history, vocabulary, name_index)


def holdout_baskets(
    spark: SparkSession, data_dir: str, train_share: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Split baskets into training and holdout sets for rule validation.

    The split is based on a hash of the order id, so it is stable as new orders are added. Names absent from the
    training set are dropped from holdout baskets, but baskets that end up empty are kept.
    """
    lines = load_history(spark, data_dir).lines("order_id", "product_name")
    return validation.split_baskets(lines, validation.split_label(train_share, seed))


def sample_baskets(
    spark: SparkSession,
    data_dir: str,
    top_names: int | None = TOP_NAMES,
    sample_size: int = 5000,
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample exactly ``sample_size`` baskets, or return all if there are fewer.

    Sampling is uniform and is deterministic for a given seed, regardless of input row order.
    """
    estimate = baskets.estimate_baskets(load_history(spark, data_dir))
    return sample_exactly(
        build_baskets(spark, data_dir, top_names),
        "order_id",
        sample_size,
        seed,
        estimate=estimate,
    )


def item_support_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support and price of each ordered product name, as used in rule metrics.

    If ordered products with the same name have different prices, the unweighted mean is used, floored to whole
    cents. ``price_count`` identifies these cases.
    """
    history = load_history(spark, data_dir)
    vocabulary = baskets.build_vocabulary(history, priced=True)
    counts = frequent_items(baskets.item_baskets(history, vocabulary), MinSupport(0))
    return counts.join(vocabulary.names, "item").selectExpr(
        "product_name",
        "support_count AS basket_count",
        "support_count / basket_count AS support",
        "price_count",
        "unit_cents / 100 AS price",
    )
