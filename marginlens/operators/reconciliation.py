"""Reconcile amounts within orders, against line items and across pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    when,
)

from marginlens.functions.numbers import (
    to_money,
    sum_money,
    coalesce_zero,
    sum_columns,
    total,
)
from marginlens.operators.assembly import cross_join_aggregates
from marginlens.operators.cleaning import CAMPAIGN_DAY_KEYS
from marginlens.operators.facts import aggregate_orders_by_session
from marginlens.operators.margins import line_revenue
from marginlens.sources.schemas import COUNT, MONEY


def compute_amount_differences(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return signed differences per order: gross - discount - net, and gross - line revenue."""
    line_totals = order_items.groupBy("order_id").agg(
        sum_money(line_revenue()).alias("true_revenue")
    )
    gross = col("gross_amount")
    return orders.join(line_totals, "order_id", "left").select(
        "order_id",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "true_revenue",
        to_money(gross - col("discount_amount") - col("net_amount")).alias("net_gap"),
        to_money(gross - col("true_revenue")).alias("line_gap"),
    )


def find_amount_mismatches(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders whose amounts do not reconcile. No tolerance is applied."""
    return compute_amount_differences(orders, order_items).filter(
        "net_gap != 0 OR line_gap != 0"
    )


def summarize_order_checks(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Summarize mismatches, missing line items and costs, and max orders per session in one row."""
    amount_checks = compute_amount_differences(orders, order_items).agg(
        count("*").alias("order_count"),
        count_if(col("true_revenue").isNull()).alias("orders_without_lines"),
        sum_money(F.abs("net_gap")).alias("net_amount_gap"),
        sum_money(F.abs("line_gap")).alias("line_revenue_gap"),
    )
    missing_costs = order_items.agg(
        count_if(col("cost").isNull()).alias("lines_missing_cost")
    )
    order_counts = orders.dropna(subset=["session_id"]).groupBy("session_id").count()
    max_orders = order_counts.agg(
        coalesce_zero(F.max("count")).alias("max_orders_per_session")
    )
    return cross_join_aggregates(amount_checks, missing_costs, max_orders).select(
        "order_count",
        "orders_without_lines",
        "lines_missing_cost",
        "net_amount_gap",
        "line_revenue_gap",
        "max_orders_per_session",
    )


def compute_control_totals(
    orders: DataFrame,
    outcomes: DataFrame,
    campaign_days: DataFrame,
    channel_days: DataFrame,
) -> DataFrame:
    """Return one row with the total margin and flag counts for each pipeline stage.

    Margins differ by the amount a stage cannot attribute. `orders` must include
    `margin_outlier_flag`, and `outcomes` must include `is_new_user`.
    """
    is_new = col("is_new_user") == 1
    stage_totals = [
        orders.agg(
            sum_money("true_margin").alias("order_margin"),
            total("net_gt_gross_flag").alias("net_gt_gross_orders"),
            total("margin_outlier_flag").alias("outlier_orders"),
        ),
        outcomes.agg(
            sum_money("margin").alias("session_margin"),
            total("order_count").alias("purchase_rows"),
            total(when(is_new, col("session_count"))).alias("new_user_rows"),
            total(when(~is_new, col("session_count"))).alias("returning_rows"),
        ),
        campaign_days.agg(sum_money("attributed_margin").alias("campaign_margin")),
        channel_days.agg(
            sum_money("attributed_margin").alias("channel_margin"),
            count_distinct(when(col("promo_flag") == 1, col("date"))).alias(
                "promo_day_count"
            ),
        ),
    ]
    margin_cols = [stage.columns[0] for stage in stage_totals]
    count_cols = [name for stage in stage_totals for name in stage.columns[1:]]
    return cross_join_aggregates(*stage_totals).select(*margin_cols, *count_cols)


def compute_attribution_leakage(
    orders: DataFrame, sessions: DataFrame, spend: DataFrame
) -> DataFrame:
    """Aggregate orders, revenue and margin by attribution outcome.

    The outcome is `attributed` or the first reason an order is excluded from the channel reports.
    """
    exclusion_reason = (
        when(col("session_id").isNull(), "no_session_id")
        .when(col("line_no").isNull(), "unknown_session")
        .when(col("campaign_id").isNull(), "no_campaign")
        .when(col("channel").isNull(), "no_session_channel")
        .when(col("session_ts").isNull(), "no_session_time")
    )
    sum_exprs = sum_columns(
        {"order_count": COUNT, "total_revenue": MONEY, "total_margin": MONEY}
    )
    order_totals = (
        aggregate_orders_by_session(orders)
        .withColumnsRenamed({"revenue": "total_revenue", "margin": "total_margin"})
        .join(sessions, "session_id", "left")
        .groupBy(
            exclusion_reason.alias("fault"),
            to_date("session_ts").alias("date"),
            "campaign_id",
        )
        .agg(*sum_exprs)
    )
    spend_outcome = when(col("channel").isNull(), "no_spend_channel").otherwise(
        "attributed"
    )
    return (
        order_totals.join(
            spend.withColumn("spend_outcome", spend_outcome), CAMPAIGN_DAY_KEYS, "left"
        )
        .groupBy(
            coalesce("fault", "spend_outcome", lit("no_spend_row")).alias("outcome")
        )
        .agg(*sum_exprs)
    )
