"""Shared definitions of the marketing KPIs.

Every KPI is a ratio of sums at the grain of its report, never an average of row ratios. The
default arguments are the output columns of `operators.facts.aggregate_campaign_days`.
"""

from pyspark.sql import Column

from marginlens.functions.numbers import (
    ColumnOrName,
    coalesce_zero,
    percent,
    positive_or_null,
    safe_divide,
)


def roas(
    revenue: ColumnOrName = "total_revenue", spend: ColumnOrName = "total_spend"
) -> Column:
    """Return on ad spend: gross revenue per unit spent."""
    return safe_divide(revenue, spend).alias("roas")


def margin_roas(
    margin: ColumnOrName = "total_margin", spend: ColumnOrName = "total_spend"
) -> Column:
    """Margin per unit spent. Values above 1 mean the advertising is profitable."""
    return safe_divide(margin, spend).alias("margin_roas")


def cpc(
    spend: ColumnOrName = "total_spend", clicks: ColumnOrName = "total_clicks"
) -> Column:
    """Cost per click."""
    return safe_divide(spend, clicks).alias("cpc")


def ctr(
    clicks: ColumnOrName = "total_clicks",
    impressions: ColumnOrName = "total_impressions",
) -> Column:
    """Click-through rate."""
    return safe_divide(clicks, impressions).alias("ctr")


def cvr(
    orders: ColumnOrName = "total_orders", sessions: ColumnOrName = "total_sessions"
) -> Column:
    """Conversion rate: orders per session, not per click."""
    return safe_divide(orders, sessions).alias("cvr")


def cac_proxy(
    spend: ColumnOrName = "total_spend", orders: ColumnOrName = "total_orders"
) -> Column:
    """Spend per order. Understates acquisition cost because it includes repeat buyers."""
    return safe_divide(spend, orders).alias("cac_proxy")


def true_cac(
    spend: ColumnOrName = "total_spend", new_users: ColumnOrName = "new_users"
) -> Column:
    """Spend per new user, whether or not they made a purchase."""
    return safe_divide(spend, new_users).alias("true_cac")


def aov(
    revenue: ColumnOrName = "total_revenue", orders: ColumnOrName = "total_orders"
) -> Column:
    """Average order value."""
    return safe_divide(revenue, orders).alias("aov")


def revenue_per_session(
    revenue: ColumnOrName = "total_revenue", sessions: ColumnOrName = "total_sessions"
) -> Column:
    return safe_divide(revenue, sessions).alias("revenue_per_session")


def margin_pct(
    margin: ColumnOrName = "total_margin", revenue: ColumnOrName = "total_revenue"
) -> Column:
    return percent(margin, revenue).alias("margin_pct")


def discount_rate(
    discount: ColumnOrName = "total_discount", revenue: ColumnOrName = "total_revenue"
) -> Column:
    """Discount as a fraction of gross revenue; 0 if revenue is null or not positive."""
    return coalesce_zero(safe_divide(discount, positive_or_null(revenue))).alias(
        "discount_rate"
    )
