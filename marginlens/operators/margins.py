"""Product cost and margin for order lines and orders, and high-margin outlier detection.

There are two margins. Reports use `true_margin`, which is based on the gross amount, because net
amounts are sometimes encoded incorrectly. `contribution_margin` is based on the net amount.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx

from marginlens.functions.numbers import to_indicator, to_money, sum_money
from marginlens.operators.quantiles import exact_quantiles
from marginlens.sources import scratch

# Margins more than this many interquartile ranges (IQRs) above the third quartile are outliers.
FENCE_IQR_MULTIPLIER = 3

SKETCH_ACCURACY = 10_000


def join_product_costs(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Join product cost and category to each order line and compute line cost and revenue."""
    return order_items.join(products, "product_id", "left").select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "cost",
        "category",
        to_money(col("quantity") * col("cost")).alias("product_cost"),
        line_revenue().alias("product_revenue"),
    )


def line_revenue() -> Column:
    return to_money(col("quantity") * col("unit_price"))


def with_margins(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add total product cost and both margins to each order.

    Lines with an unknown cost contribute no cost. Orders without lines get null cost and margins.
    """
    cost = col("total_product_cost")
    order_costs = lines.groupBy("order_id").agg(
        sum_money("product_cost").alias("total_product_cost")
    )
    return orders.join(order_costs, "order_id", "left").withColumns(
        {
            "true_margin": to_money(col("gross_amount") - cost),
            "contribution_margin": to_money(col("net_amount") - cost),
        }
    )


def compute_margin_fence(
    orders: DataFrame, iqr_multiplier: float = FENCE_IQR_MULTIPLIER
) -> Decimal | None:
    """Return the upper Tukey fence for `true_margin`: `Q3 + iqr_multiplier * IQR`."""
    q1, q3 = exact_quantiles(orders, ["true_margin"], [0.25, 0.75])["true_margin"]
    return None if q1 is None else q3 + Decimal(str(iqr_multiplier)) * (q3 - q1)


def flag_margin_outliers(
    orders: DataFrame, iqr_multiplier: float = FENCE_IQR_MULTIPLIER
) -> tuple[DataFrame, Decimal | None]:
    """Return the orders with `margin_outlier_flag`, and the fence above which it is set.

    `compute_margin_fence` takes several passes, so `orders` is materialized first.
    """
    orders = scratch.stage(orders)
    fence = compute_margin_fence(orders, iqr_multiplier)
    is_outlier = to_indicator(col("true_margin") > lit(fence))
    return orders.withColumn("margin_outlier_flag", is_outlier), fence


def approximate_fence(
    orders: DataFrame,
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return approximate margin quartiles, their upper fence, and the exact count above it.

    The quartiles come from a mergeable sketch with a relative rank error of at most `1 / accuracy`.
    """
    margins = scratch.stage(orders.select("true_margin"))
    approx_quartiles = margins.agg(
        percentile_approx("true_margin", [0.25, 0.5, 0.75], accuracy)
    )
    q1, q2, q3 = [
        to_money(lit(quartile))
        for quartile in approx_quartiles.first()[0] or [None] * 3
    ]
    fence = to_money(q3 + lit(Decimal(str(iqr_multiplier))) * (q3 - q1))
    return margins.agg(
        count("true_margin").alias("value_count"),
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        fence.alias("fence"),
        count_if(col("true_margin") > fence).alias("outlier_count"),
    )
