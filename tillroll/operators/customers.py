"""Per-customer features derived from order history.

Order lines without an order header or a user are ignored throughout. Lines are aggregated per order before the join
with the headers, and then per customer. Each aggregation buffer holds a few sums and at most one set of products,
bounded by the catalog size, so neither a very large order nor a very active customer overloads a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.sources.history import History

BEHAVIOUR_FEATURES = (
    "total_orders",
    "total_products",
    "avg_basket_size",
    "order_gap_std",
    "unique_products",
)
FEATURES = (*BEHAVIOUR_FEATURES, "total_spent")

FREQUENT_BUYER = "Frequent Buyer"
IRREGULAR_BUYER = "Irregular Buyer"

_LARGE_GAP_DAYS = 365
_UNIQUE_PRODUCTS = "bigint(size(collect_set(product_id))) AS unique_products"


def line_features(history: History, use_prices: bool = True) -> DataFrame:
    """Compute segmentation features for customers with order lines, including ``total_spent`` if ``use_prices``.

    ``order_gap_std`` is weighted by line count, so the gap before a large basket contributes more.
    """
    price_cols = ["price"] if use_prices else []
    order_aggs = [
        F.count("*").alias("lines"),
        *(F.sum(name).alias("spent") for name in price_cols),
    ]
    features = [
        F.expr("count(lines) AS total_orders"),
        F.expr("sum(products) AS total_products"),
        F.expr("sum(products) / count(lines) AS avg_basket_size"),
        _weighted_std("(days_since_prior_order - coalesce(origin, 0))", "lines").alias(
            "order_gap_std"
        ),
    ]
    if use_prices:
        features.append(F.expr("coalesce(sum(spent), 0) AS total_spent"))

    def aggregate(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
        return _group_by_customer(
            orders.join(_gap_centring_offsets(history), "user_id", "left")
        ).agg(*features, *extra_aggs)

    if history.has_headers:
        # With no header join to pre-aggregate for, collect_set has no benefit and makes Spark sort all rows.
        product_count = F.count("product_id").alias("products")
        orders = history.per_order(
            ["user_id", "days_since_prior_order"],
            product_count,
            *order_aggs,
            using=price_cols,
        )
        n_unique = F.count_distinct("product_id").alias("unique_products")
        result = aggregate(orders).join(
            _group_by_customer(history.lines("user_id", "product_id")).agg(n_unique),
            "user_id",
        )
    else:
        orders = _orders_and_products(
            history, ["days_since_prior_order"], order_aggs, price_cols
        )
        result = aggregate(orders, F.expr(_UNIQUE_PRODUCTS))
    return result.select("user_id", *(FEATURES if use_prices else BEHAVIOUR_FEATURES))


def header_features(orders: DataFrame, history: History) -> DataFrame:
    """Compute customer features that count each order header once, whether or not it has lines."""
    header_stats = _group_by_customer(orders).agg(
        F.expr("count(*) AS total_orders"),
        F.expr(
            "coalesce(stddev_samp(days_since_prior_order), 0) AS std_days_between_orders"
        ),
    )
    aggs = (F.sum("products").alias("products"), F.expr(_UNIQUE_PRODUCTS))
    return header_stats.join(
        _group_by_customer(_orders_and_products(history)).agg(*aggs), "user_id", "left"
    ).selectExpr(
        "user_id",
        "total_orders",
        "products / total_orders AS avg_basket_size",
        "double(products) AS value_proxy",
        "std_days_between_orders",
        "coalesce(unique_products, 0) AS unique_products",
    )


def lifetime_value(history: History) -> DataFrame:
    """Compute price-free lifetime value proxies: order and product counts, and basket size mean and stddev."""
    orders = history.per_order(
        ["user_id"],
        F.expr("count(*) AS lines"),
        F.expr("count(product_id) AS products"),
    )
    return _group_by_customer(orders).agg(
        F.expr("count(*) AS total_orders"),
        F.expr("sum(products) AS total_products"),
        F.expr("sum(lines) / count(*) AS avg_basket_size"),
        F.expr("stddev_samp(products) AS basket_size_std"),
    )


def order_cadence(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, first order number and mean days between orders."""
    return _group_by_customer(orders).agg(
        F.expr("count(*) AS order_count"),
        F.expr("min(order_number) AS first_order_number"),
        F.expr("avg(days_since_prior_order) AS avg_gap_days"),
    )


def promo_scores(history: History) -> DataFrame:
    """Score each customer's promotion waste risk and promotion sensitivity.

    Heavy buyers would have bought anyway, so the risk is order count times mean basket size. Habitual buyers respond
    less to promotions, so the sensitivity is the fraction of their lines that are not reorders.
    """
    agg_exprs = (
        "count(product_id) AS products",
        "sum(reordered) AS reorders",
        "count(reordered) AS flagged",
    )
    scores = _group_by_customer(
        history.per_order(["user_id"], *map(F.expr, agg_exprs))
    ).agg(
        F.expr("double(sum(products)) AS promo_waste_risk"),
        F.expr("try_divide(sum(reorders), sum(flagged)) AS reorder_rate"),
    )
    return scores.withColumn("promo_sensitivity", 1 - F.col("reorder_rate"))


def label_buyers(history: History, min_orders: int = 50) -> DataFrame:
    """Assign each customer a ``buyer_type``: frequent with at least ``min_orders`` non-empty orders, else irregular."""
    label = F.when(F.count("*") >= min_orders, FREQUENT_BUYER).otherwise(
        IRREGULAR_BUYER
    )
    return _group_by_customer(history.per_order(["user_id"], F.count("*"))).agg(
        label.alias("buyer_type")
    )


def latest_baskets(history: History) -> DataFrame:
    """Return ``cart_items`` from each customer's latest order with product names, by order number and then ID."""
    names = F.collect_set("product_name").alias("names")
    orders = history.per_order(
        ["user_id", "order_number"], names, using=["product_name"]
    ).filter("size(names) > 0")
    return _group_by_customer(orders).agg(
        F.max_by("names", F.struct("order_number", "order_id")).alias("cart_items")
    )


def label_shares(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the ``customer_count`` and ``share`` for each value of a low-cardinality label column."""
    counts = labels.groupBy(label_col).agg(F.count("*").alias("customer_count"))
    return counts.selectExpr(
        "*", "customer_count / sum(customer_count) OVER () AS share"
    )


def _group_by_customer(df: DataFrame) -> GroupedData:
    return df.filter("user_id IS NOT NULL").groupBy("user_id")


def _orders_and_products(
    history: History,
    header_cols: Sequence[str] = (),
    aggs: Sequence[Column] = (),
    using: Sequence[str] = (),
) -> DataFrame:
    """Return one row of metrics per order, including its ``products`` count, plus one per distinct ``product_id``."""
    product_aggs = (
        F.count("product_id").alias("products"),
        F.collect_set("product_id").alias("ids"),
    )
    orders = history.per_order(
        ["user_id", *header_cols], *product_aggs, *aggs, using=using
    )
    metric_cols = orders.drop("order_id", "user_id", "ids").columns
    exploded = orders.withColumn(
        "product_id", F.expr("explode(array_append(ids, NULL))")
    )
    return exploded.withColumns(
        {name: F.when(F.isnull("product_id"), F.col(name)) for name in metric_cols}
    )


def _gap_centring_offsets(history: History) -> DataFrame:
    """For the few customers with very large order gaps, return the minimum such gap as the offset ``origin``.

    Sums of squares lose precision when large values have a small variance. Shifting the values preserves the variance.
    """
    outliers = history.order_users("days_since_prior_order").filter(
        F.abs("days_since_prior_order") > _LARGE_GAP_DAYS
    )
    return _group_by_customer(outliers).agg(
        F.min("days_since_prior_order").alias("origin")
    )


def _weighted_std(value: str, weight: str) -> Column:
    """Return the frequency-weighted sample standard deviation, or 0 with fewer than two distinct values."""
    count = f"double(sum({weight}) FILTER (WHERE {value} IS NOT NULL))"
    numerator = (
        f"{count} * sum({weight} * {value} * {value}) - pow(sum({weight} * {value}), 2)"
    )
    return F.expr(
        f"if(min({value}) < max({value}), sqrt(greatest({numerator}, 0) / ({count} * ({count} - 1))), 0)"
    )
