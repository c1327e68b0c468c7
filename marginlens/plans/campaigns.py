"""Queries that analyse campaign performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import campaigns, facts
from marginlens.shop import Shop


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each campaign's funnel: spend, clicks, sessions, orders and revenue."""
    return campaigns.build_funnel(
        campaigns.aggregate_campaigns(Shop.open(spark, data_dir).campaign_days)
    )


def campaign_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns with the highest spend, the highest revenue and the lowest ROAS."""
    return campaigns.build_leaderboards(_get_campaign_roas(Shop.open(spark, data_dir)))


def best_campaign_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign-day with the highest ROAS."""
    return campaigns.get_top_roas_day(Shop.open(spark, data_dir).campaign_days)


def wasteful_campaigns(
    spark: SparkSession,
    data_dir: str,
    spend_quantile: float = campaigns.WASTE_SPEND_QUANTILE,
) -> DataFrame:
    """Return high-spend campaigns (by default the top quartile) with revenue below their spend."""
    funnel = campaign_funnel(spark, data_dir)
    return campaigns.filter_wasteful_campaigns(
        campaigns.flag_waste(funnel, spend_quantile)
    )


def wasted_spend_share(
    spark: SparkSession,
    data_dir: str,
    spend_quantile: float = campaigns.WASTE_SPEND_QUANTILE,
) -> DataFrame:
    """Compute wasteful campaigns' shares of total spend and revenue."""
    campaign_roas = _get_campaign_roas(Shop.open(spark, data_dir))
    return campaigns.compute_wasted_share(
        campaigns.flag_waste(campaign_roas, spend_quantile)
    )


def campaign_rank_in_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by ROAS within their channel, with their shares of the channel totals."""
    shop = Shop.open(spark, data_dir)
    return campaigns.rank_in_channel(_get_campaign_roas(shop), shop.raw("campaigns"))


def campaign_channel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign-days whose sessions and spend are tagged with different channels."""
    shop = Shop.open(spark, data_dir)
    return campaigns.find_channel_conflicts(
        shop.spend, shop.sessions(*facts.ATTRIBUTION_COLUMNS)
    )


def campaign_fatigue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-campaign trends to detect a declining click-through rate or rising cost per click."""
    return campaigns.fit_fatigue_trends(Shop.open(spark, data_dir).spend)


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 3, 31),
) -> DataFrame:
    """Compute headline KPIs for a date range: overall, per channel and per campaign."""
    return campaigns.executive_kpis(
        Shop.open(spark, data_dir).campaign_days, start, end
    )


def _get_campaign_roas(shop: Shop) -> DataFrame:
    totals = campaigns.aggregate_campaigns(shop.campaign_sales)
    return totals.select(
        "campaign_id", "channel", "total_spend", "total_revenue", "roas"
    )
