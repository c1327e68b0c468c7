"""Market basket analysis to identify candidates for bundle offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from marginlens.functions.numbers import to_double, sum_money, safe_divide
from marginlens.operators.facts import drop_null_channels
from marginlens.sources import scratch

MIN_PAIR_ORDERS = 2


def find_frequent_product_pairs(
    order_lines: DataFrame,
    orders: DataFrame,
    sessions: DataFrame,
    min_orders: int = MIN_PAIR_ORDERS,
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders within a channel.

    `lift` is the ratio of observed co-occurrence to that expected under independence.
    `bundle_revenue` and `bundle_margin` are the pair's averages per order containing both.
    Lines with negative (returned) or zero quantities are excluded, and products in fewer than
    `min_orders` orders are pruned before the self-join.
    """
    session_channels = scratch.stage(
        drop_null_channels(sessions).select("session_id", "channel")
    )
    order_channels = (
        orders.select("order_id", "session_id")
        .join(session_channels, "session_id")
        .drop("session_id")
    )
    items = scratch.stage(
        order_lines.filter("product_id IS NOT NULL AND quantity > 0")
        .groupBy("order_id", col("product_id").alias("product"))
        .agg(
            *[sum_money(f"product_{name}").alias(name) for name in ("revenue", "cost")]
        )
        .join(order_channels, "order_id")
    )
    channel_order_counts = items.groupBy("channel").agg(
        count_distinct("order_id").alias("all_orders")
    )
    product_order_counts = items.groupBy("channel", "product").agg(
        count("*").alias("orders")
    )
    frequent_products = product_order_counts.filter(col("orders") >= min_orders).join(
        channel_order_counts, "channel"
    )
    candidates = items.join(scratch.stage(frequent_products), ["channel", "product"])

    def select_with_suffix(suffix: str) -> DataFrame:
        suffixed_cols = [
            col(name).alias(f"{name}_{suffix}")
            for name in ("product", "orders", "revenue", "cost")
        ]
        return candidates.select("order_id", "channel", "all_orders", *suffixed_cols)

    pair_revenue = col("revenue_a") + col("revenue_b")
    pair_count = count("*")
    pair_margin = pair_revenue - col("cost_a") - col("cost_b")
    lift_denominator = to_double("orders_a") * col("orders_b")
    return (
        select_with_suffix("a")
        .join(select_with_suffix("b"), ["order_id", "channel", "all_orders"])
        .filter("product_a < product_b")
        .groupBy(
            "channel", "product_a", "product_b", "orders_a", "orders_b", "all_orders"
        )
        .agg(
            pair_count.alias("pair_orders"),
            safe_divide(
                to_double(pair_count) * col("all_orders"), lift_denominator
            ).alias("lift"),
            safe_divide(F.sum(pair_revenue), pair_count).alias("bundle_revenue"),
            safe_divide(F.sum(pair_margin), pair_count).alias("bundle_margin"),
        )
        .filter(col("pair_orders") >= min_orders)
        .select(
            *(
                "channel",
                "product_a",
                "product_b",
                "pair_orders",
                "orders_a",
                "orders_b",
            ),
            *("lift", "bundle_revenue", "bundle_margin"),
        )
    )
