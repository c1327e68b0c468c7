"""Sales reports by product category, and spot checks of individual orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, desc_nulls_last, lit

from marginlens.functions import kpis
from marginlens.functions.numbers import (
    to_money,
    sum_money,
    global_row_number,
    safe_divide,
    round_half_even,
    share_pct,
    sum_columns,
)
from marginlens.operators import ranking
from marginlens.operators.facts import drop_null_channels
from marginlens.sources.schemas import COUNT, MONEY

_MEASURES = {"order_count": COUNT, "total_revenue": MONEY, "total_cost": MONEY}


def _aggregate_by_order_category(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order and category so that distinct orders can be counted with a sum."""
    return (
        lines.filter(col("category").isNotNull())
        .groupBy("order_id", "category")
        .agg(
            lit(1).alias("order_count"),
            sum_money("product_revenue").alias("total_revenue"),
            sum_money("product_cost").alias("total_cost"),
        )
    )


def _margin() -> Column:
    return to_money(col("total_revenue") - col("total_cost"))


def category_performance(lines: DataFrame) -> DataFrame:
    """Compute revenue and margin per product category, ranked by revenue and by margin rate."""
    category_totals = (
        _aggregate_by_order_category(lines)
        .groupBy("category")
        .agg(*sum_columns(_MEASURES))
    )
    return category_totals.select(
        "category",
        "total_revenue",
        "total_cost",
        _margin().alias("margin"),
        "order_count",
        safe_divide(_margin(), "total_revenue").alias("margin_fraction"),
        round_half_even(kpis.margin_pct(_margin()), 1).alias("margin_pct"),
        round_half_even(share_pct("total_revenue"), 1).alias("revenue_share_pct"),
    ).withColumns(
        {
            "revenue_place": global_row_number(desc("total_revenue"), "category"),
            "margin_place": global_row_number(
                desc_nulls_last("margin_fraction"), "category"
            ),
        }
    )


def channel_category_margin(
    lines: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute revenue and margin by product category and the channel of the order's session."""
    per_session = (
        _aggregate_by_order_category(lines)
        .join(orders.select("order_id", "session_id"), "order_id")
        .groupBy("session_id", "category")
        .agg(*sum_columns(_MEASURES))
    )
    return (
        per_session.join(drop_null_channels(sessions), "session_id")
        .groupBy("channel", "category")
        .agg(*sum_columns(_MEASURES))
        .select(
            "*",
            _margin().alias("margin"),
            kpis.margin_pct(_margin()),
            share_pct("total_revenue", "channel").alias("channel_share_pct"),
        )
    )


def top_margin_orders(orders: DataFrame, size: int = 5) -> DataFrame:
    """Return the top `size` orders by contribution margin (margin after discounts)."""
    order_summaries = orders.select(
        "order_id",
        "user_id",
        "order_ts",
        "gross_amount",
        "net_amount",
        "total_product_cost",
        "contribution_margin",
    )
    return ranking.top_n(
        order_summaries, size, desc_nulls_last("contribution_margin"), "order_id"
    )


def top_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the line items, with costs, of the order with the highest contribution margin."""
    top_order = top_margin_orders(orders, size=1).select("order_id")
    return lines.join(broadcast(top_order), "order_id", "left_semi")


def order_lookup(orders: DataFrame, lines: DataFrame, order_id: str) -> DataFrame:
    """Join one order's header to its lines. The `order_id` filter is pushed down to both scans."""
    header = orders.filter(col("order_id") == order_id)
    return header.join(lines, "order_id", "left").select(
        "order_id",
        "session_id",
        "user_id",
        "order_ts",
        "gross_amount",
        "net_amount",
        "product_id",
        "quantity",
        "unit_price",
        "category",
        "product_cost",
    )
