"""Campaign reports. Campaign count grows with the data, so no step moves them all to one task."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    lit,
    map_from_arrays,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from marginlens.functions import kpis
from marginlens.functions.numbers import (
    sum_money,
    percent,
    safe_divide,
    round_half_even,
    total,
)
from marginlens.operators import ranking
from marginlens.operators.assembly import union_by_name
from marginlens.operators.cleaning import CAMPAIGN_DAY_KEYS
from marginlens.operators.facts import (
    filter_attributable_sessions,
    aggregate_campaign_days,
    drop_null_channels,
)
from marginlens.operators.quantiles import exact_quantiles
from marginlens.sources import scratch
from marginlens.sources.tables import literal_table

# A campaign is wasteful if it is in the top spend quartile and its revenue is below its spend.
WASTE_SPEND_QUANTILE = 0.75
WASTE_MAX_ROAS = 1.0


def aggregate_campaigns(campaign_days: DataFrame) -> DataFrame:
    """Compute totals and ROAS per campaign, assigning each its earliest non-null channel."""
    first_channel = min_by("channel", when(col("channel").isNotNull(), col("date")))
    return aggregate_campaign_days(
        campaign_days, "campaign_id", channel=first_channel
    ).select("*", kpis.roas())


def build_funnel(campaigns: DataFrame) -> DataFrame:
    """Build each campaign's spend-to-revenue funnel from `aggregate_campaigns` output."""
    return campaigns.select(
        "campaign_id",
        "channel",
        "total_spend",
        "total_clicks",
        "total_sessions",
        "total_orders",
        "total_revenue",
        "roas",
        kpis.cpc(),
        kpis.cvr(),
        kpis.aov(),
    )


def build_leaderboards(
    campaigns: DataFrame,
    top_spend: int = 10,
    top_revenue: int = 5,
    worst_roas: int = 10,
) -> DataFrame:
    """Build top-spend, top-revenue and worst-ROAS rankings from `aggregate_campaigns` output."""
    campaign_metrics = campaigns.select(
        "campaign_id", "channel", "total_spend", "total_revenue", "roas"
    )
    leaderboard_specs = {
        "top_spend": (top_spend, desc("total_spend")),
        "top_revenue": (top_revenue, desc("total_revenue")),
        "worst_roas": (worst_roas, asc_nulls_last("roas")),
    }
    return union_by_name(
        ranking.top_n(campaign_metrics, limit, sort_order, "campaign_id").select(
            lit(name).alias("board"), "*"
        )
        for name, (limit, sort_order) in leaderboard_specs.items()
    )


def get_top_roas_day(campaign_days: DataFrame) -> DataFrame:
    """Return the campaign-day with the highest ROAS, with no minimum spend threshold."""
    daily_metrics = campaign_days.select(
        *CAMPAIGN_DAY_KEYS,
        "channel",
        "spend",
        "attributed_sessions",
        "attributed_orders",
        "attributed_revenue",
        "roas",
    )
    return daily_metrics.orderBy(desc_nulls_last("roas"), *CAMPAIGN_DAY_KEYS).limit(1)


def flag_waste(
    campaigns: DataFrame,
    spend_quantile: float = WASTE_SPEND_QUANTILE,
    max_roas: float = WASTE_MAX_ROAS,
) -> DataFrame:
    """Add an `is_wasteful` flag to `aggregate_campaigns` output.

    A campaign is flagged if its spend is above the given quantile and its ROAS is below `max_roas`.
    """
    campaigns = scratch.checkpoint(campaigns)
    [spend_threshold] = exact_quantiles(campaigns, ["total_spend"], [spend_quantile])[
        "total_spend"
    ]
    is_wasteful = (col("total_spend") > lit(spend_threshold)) & (col("roas") < max_roas)
    return campaigns.withColumn("is_wasteful", coalesce(is_wasteful, lit(False)))


def filter_wasteful_campaigns(flagged_campaigns: DataFrame) -> DataFrame:
    """Return campaigns flagged by `flag_waste`, with their shares of overall spend and revenue."""
    overall_spend, overall_revenue = flagged_campaigns.agg(
        total("total_spend"), total("total_revenue")
    ).first()
    return flagged_campaigns.filter("is_wasteful").select(
        "campaign_id",
        "channel",
        "total_spend",
        "total_revenue",
        "roas",
        kpis.cvr(),
        kpis.cpc(),
        kpis.cac_proxy(),
        round_half_even(percent("total_spend", lit(overall_spend)), 2).alias(
            "spend_share_pct"
        ),
        round_half_even(percent("total_revenue", lit(overall_revenue)), 2).alias(
            "revenue_share_pct"
        ),
    )


def compute_wasted_share(flagged_campaigns: DataFrame) -> DataFrame:
    """Compute the share of overall spend and revenue from campaigns flagged by `flag_waste`."""
    wasted_spend = sum_money(when(col("is_wasteful"), col("total_spend")))
    wasteful_campaign_revenue = total(when(col("is_wasteful"), col("total_revenue")))
    return flagged_campaigns.agg(
        count("*").alias("campaign_count"),
        count_if("is_wasteful").alias("wasteful_count"),
        sum_money("total_spend").alias("all_spend"),
        wasted_spend.alias("wasted_spend"),
        safe_divide(wasted_spend, total("total_spend")).alias("spend_share"),
        safe_divide(wasteful_campaign_revenue, total("total_revenue")).alias(
            "revenue_share"
        ),
    )


def rank_in_channel(campaigns: DataFrame, campaign_metadata: DataFrame) -> DataFrame:
    """Rank `aggregate_campaigns` output by ROAS within each channel, adding name and type."""
    campaign_metrics = drop_null_channels(campaigns).select(
        "campaign_id", "channel", "total_spend", "total_revenue", "roas"
    )
    sort_order = [desc_nulls_last("roas"), asc("campaign_id")]
    ranked = ranking.with_group_row_number(
        campaign_metrics, ["channel"], sort_order, "place"
    )
    channel_totals = ranked.groupBy("channel").agg(
        F.sum("total_spend").alias("channel_spend"),
        F.sum("total_revenue").alias("channel_revenue"),
    )
    # Materialize the totals so Spark knows they are small enough to broadcast, instead of
    # shuffling campaigns by channel.
    return (
        ranked.join(scratch.stage(channel_totals), "channel")
        .join(campaign_metadata.drop("channel"), "campaign_id", "left")
        .select(
            "campaign_id",
            "channel",
            "campaign_name",
            "campaign_type",
            "total_spend",
            "total_revenue",
            "roas",
            col("place").cast("int"),
            percent("total_spend", "channel_spend").alias("spend_share_pct"),
            percent("total_revenue", "channel_revenue").alias("revenue_share_pct"),
        )
    )


def find_channel_conflicts(spend: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find campaign-days where any session's channel differs from the spend record's channel."""
    session_counts = (
        filter_attributable_sessions(sessions)
        .groupBy(*CAMPAIGN_DAY_KEYS, "channel")
        .count()
    )
    spend_with_channel = drop_null_channels(spend).withColumnRenamed(
        "channel", "spend_channel"
    )
    is_conflict = col("channel") != col("spend_channel")
    conflict_sort_key = when(is_conflict, struct(-col("count"), "channel"))
    return (
        spend_with_channel.join(session_counts, CAMPAIGN_DAY_KEYS)
        .groupBy(*CAMPAIGN_DAY_KEYS, "spend_channel", "spend")
        .agg(
            total("count").alias("session_count"),
            total(when(is_conflict, col("count"))).alias("conflicting_sessions"),
            count("*").alias("channel_count"),
            min_by("channel", conflict_sort_key).alias("top_other_channel"),
        )
        .filter(col("conflicting_sessions") > 0)
    )


def fit_fatigue_trends(spend: DataFrame) -> DataFrame:
    """Fit least-squares linear trends of CTR and CPC over time for each campaign."""
    # Each campaign has one row per day, so the date range bounds the window partition size.
    first_date = F.min("date").over(Window.partitionBy("campaign_id"))
    daily_metrics = spend.filter("spend > 0 AND impressions > 0 AND clicks > 0").select(
        "campaign_id",
        first_date.alias("first_date"),
        datediff("date", first_date).alias("age"),
        kpis.ctr("clicks", "impressions"),
        kpis.cpc("spend", "clicks"),
    )
    regression_aggs = [
        regr_fn(metric, "age").alias(f"{metric}_{suffix}")
        for metric in ("ctr", "cpc")
        for suffix, regr_fn in (("start", regr_intercept), ("slope", regr_slope))
    ]
    return (
        daily_metrics.groupBy("campaign_id")
        .agg(
            count("*").alias("day_count"),
            F.min("first_date").alias("first_date"),
            *regression_aggs,
        )
        .filter(col("day_count") >= 2)
    )


def executive_kpis(campaign_days: DataFrame, start: date, end: date) -> DataFrame:
    """Compute KPIs at total, channel and campaign grain from `start` to `end`, inclusive."""
    labels_by_grain = {
        "total": lit("all"),
        "channel": col("channel"),
        "campaign": col("campaign_id"),
    }
    grain_map = map_from_arrays(
        lit(list(labels_by_grain)), array(*labels_by_grain.values())
    )
    period_rows = drop_null_channels(campaign_days).filter(
        col("date").between(start, end)
    )
    # A placeholder ensures the total row is present even when the period has no spend.
    placeholder_row = literal_table(
        period_rows.sparkSession,
        [{"grain": "total", "label": "all"}],
        "grain string, label string",
    )
    exploded_rows = union_by_name(
        [
            period_rows.select("*", explode(grain_map).alias("grain", "label")),
            placeholder_row,
        ]
    )
    return aggregate_campaign_days(exploded_rows, "grain", "label").select(
        "grain",
        "label",
        "total_spend",
        "total_sessions",
        "total_orders",
        "total_revenue",
        "total_margin",
        kpis.roas(),
        kpis.margin_roas(),
        kpis.cac_proxy(),
        kpis.cvr(),
        kpis.aov(),
    )
