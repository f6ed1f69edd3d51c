"""Per-customer features and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.operators.segments import FeatureSpace
from tillroll.sources.history import load_history
from tillroll.sources.tables import Tables


def customer_features(
    spark: SparkSession, data_dir: str, use_prices: bool = True
) -> DataFrame:
    """Aggregate each customer's order lines into the six segmentation features.

    The features are order count, product count, mean basket size, standard deviation of days between orders,
    distinct product count and total spend. Orders without lines are excluded, and missing prices count as zero.
    """
    return customers.line_features(load_history(spark, data_dir), use_prices)


def standardized_features(
    spark: SparkSession, data_dir: str, use_prices: bool = True
) -> DataFrame:
    """Standardize customer features as z-scores so that spend does not dominate the other features.

    Scaling uses the population standard deviation. Features with zero variance are set to 0.
    """
    feature_space = FeatureSpace.of(customer_features(spark, data_dir, use_prices))
    return feature_space.standardized().select("user_id", *feature_space.z_columns)


def order_grain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features with every order weighted equally.

    Unlike :func:`customer_features`, this includes orders without lines and computes the standard deviation of
    days between orders at order grain instead of line grain.
    """
    return customers.header_features(
        Tables(spark, data_dir)["grocery_orders"], load_history(spark, data_dir)
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer lifetime value without price data.

    Returns one row per customer with order count, product count, and the mean and standard deviation of basket size.
    """
    return customers.lifetime_value(load_history(spark, data_dir))


def customer_order_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order frequency.

    Returns one row per customer with order count, minimum order number and mean days between orders. Only order
    headers are read.
    """
    return customers.order_cadence(Tables(spark, data_dir)["grocery_orders"])


def customer_promo_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers on promotion sensitivity and the risk that they would buy without a promotion.

    ``promo_waste_risk`` is the number of products purchased, and ``promo_sensitivity`` is the fraction of lines
    that were not reorders.
    """
    return customers.promo_scores(load_history(spark, data_dir))


def buyer_types(spark: SparkSession, data_dir: str, min_orders: int = 50) -> DataFrame:
    """Compute the count and share of frequent and irregular buyers.

    A frequent buyer has at least ``min_orders`` non-empty orders.
    """
    return customers.label_shares(
        customers.label_buyers(load_history(spark, data_dir), min_orders), "buyer_type"
    )
