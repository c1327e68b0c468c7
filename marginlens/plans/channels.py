"""Queries that compare channels."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import channels, cleaning, facts, margins
from marginlens.shop import Shop


def channel_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels earn back their spend in margin."""
    return channels.compute_profitability(Shop.open(spark, data_dir).campaign_sales)


def channel_true_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's acquisition cost (CAC) per first-time user."""
    shop = Shop.open(spark, data_dir)
    return channels.compute_true_cac(
        shop.spend, shop.sessions("user_id", "session_ts", "channel")
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's spend share, revenue share, ROAS and conversion rate."""
    return channels.compute_channel_mix(Shop.open(spark, data_dir).campaign_days)


def channel_roas_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's ROAS, conversion and spend ratios to every weaker channel."""
    return channels.compute_roas_gaps(channel_mix(spark, data_dir))


def blended_vs_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blended ROAS, last-touch attributed ROAS and the gap between them."""
    shop = Shop.open(spark, data_dir)
    return channels.blended_vs_attributed(shop.campaign_sales, shop.orders)


def outlier_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each channel's margin ROAS is to outlier or misencoded orders."""
    shop = Shop.open(spark, data_dir)
    orders, _ = margins.flag_margin_outliers(
        shop.costed_orders.select("session_id", "true_margin", "net_gt_gross_flag")
    )
    sessions = shop.buying_sessions(*facts.ATTRIBUTION_COLUMNS)
    return channels.compute_outlier_sensitivity(shop.spend, sessions, orders)


def channel_discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's discount rate and its margin ROAS net of discounts."""
    shop = Shop.open(spark, data_dir)
    sessions = shop.buying_sessions(*facts.ATTRIBUTION_COLUMNS)
    return channels.compute_discount_cost(shop.spend, sessions, shop.costed_orders)


def channel_margin_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each channel's margin ROAS is significantly above or below break-even."""
    shop = Shop.open(spark, data_dir)
    sessions = shop.buying_sessions(*facts.ATTRIBUTION_COLUMNS)
    return channels.compute_margin_confidence_intervals(
        shop.spend, sessions, shop.costed_orders
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of pending spend restatements on each channel's spend and margin ROAS."""
    shop = Shop.open(spark, data_dir)
    restated_spend = cleaning.restated_spend(shop.spend, shop.raw("spend_restatements"))
    return channels.restatement_impact(shop.spend, restated_spend, shop.sales_credits)
