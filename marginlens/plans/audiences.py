"""Queries that analyse visitor and customer segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import audiences, customers
from marginlens.shop import Shop


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first and returning visits by conversion rate, revenue and share of orders."""
    return audiences.new_vs_returning(Shop.open(spark, data_dir).visitor_outcomes())


def city_tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue, margin and basket size by the buyer's city tier."""
    shop = Shop.open(spark, data_dir)
    return audiences.compute_buyer_performance(
        shop.costed_orders, shop.raw("shop_users"), "city_tier"
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue, margin and basket size by the buyer's segment."""
    shop = Shop.open(spark, data_dir)
    return audiences.compute_buyer_performance(
        shop.costed_orders, shop.raw("shop_users"), "segment"
    )


def device_channel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, orders, revenue and conversion rate by device and channel."""
    return audiences.device_channel_matrix(
        Shop.open(spark, data_dir).outcomes("device", "channel")
    )


def audience_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of session performance by channel, device, city tier and segment."""
    shop = Shop.open(spark, data_dir)
    outcomes = shop.outcomes("user_id", "device", "channel")
    return audiences.build_audience_cube(outcomes, shop.raw("shop_users"))


def city_tier_holdout_lift(
    spark: SparkSession,
    data_dir: str,
    tier: str = "3",
    start: date = date(2026, 2, 2),
    end: date = date(2026, 3, 1),
) -> DataFrame:
    """Estimate the effect of pausing a channel in one city tier, with the others as the control."""
    shop = Shop.open(spark, data_dir)
    sessions = shop.sessions("user_id", "session_ts")
    return audiences.compute_holdout_lift(
        sessions, shop.orders, shop.raw("shop_users"), tier, start, end
    )


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acquisition cost payback period, in months, for each channel's user cohorts."""
    shop = Shop.open(spark, data_dir)
    sessions = shop.sessions("user_id", "session_ts", "channel")
    users = shop.raw("shop_users")
    return audiences.cohort_payback(sessions, shop.costed_orders, shop.spend, users)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer by recency, frequency and margin, and add their top category."""
    shop = Shop.open(spark, data_dir)
    return customers.compute_value_scores(
        shop.costed_orders, shop.lines, shop.raw("shop_users")
    )
