"""Reports with one row per advertising channel."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    rank,
    sequence,
    sqrt,
    struct,
    when,
)

from marginlens.functions import kpis
from marginlens.functions.numbers import (
    to_double,
    to_money,
    sum_money,
    percent_change,
    global_row_number,
    safe_divide,
    share_pct,
    total,
)
from marginlens.operators.assembly import union_with_labels, cross_join_aggregates
from marginlens.operators.cleaning import CAMPAIGN_DAY_KEYS
from marginlens.operators.facts import (
    filter_attributable_sessions,
    aggregate_campaign_days,
    drop_null_channels,
)


def compute_profitability(campaign_days: DataFrame) -> DataFrame:
    """Compute totals and KPIs per channel, ranked by margin ROAS."""
    totals = aggregate_campaign_days(
        drop_null_channels(campaign_days), "channel"
    ).select(
        "channel",
        "total_spend",
        "total_orders",
        "total_revenue",
        "total_margin",
        kpis.roas(),
        kpis.margin_roas(),
        kpis.cac_proxy(),
        share_pct("total_spend").alias("spend_share_pct"),
        share_pct("total_margin").alias("margin_share_pct"),
    )
    return totals.withColumn(
        "place", global_row_number(desc_nulls_last("margin_roas"), "channel")
    )


def compute_channel_mix(campaign_days: DataFrame) -> DataFrame:
    """Compute each channel's spend share, revenue share, ROAS and conversion rate."""
    return aggregate_campaign_days(drop_null_channels(campaign_days), "channel").select(
        "channel",
        col("total_spend").alias("spend"),
        col("total_sessions").alias("attributed_sessions"),
        col("total_orders").alias("attributed_orders"),
        col("total_revenue").alias("attributed_revenue"),
        kpis.roas(),
        kpis.cvr(),
        kpis.revenue_per_session(),
        share_pct("total_spend").alias("spend_share_pct"),
        share_pct("total_revenue").alias("revenue_share_pct"),
    )


def compute_roas_gaps(channel_mix: DataFrame) -> DataFrame:
    """Compare each channel in `channel_mix` with every channel that has a strictly lower ROAS.

    Pairs are generated from each channel's rank, which avoids a filtered cross join.
    """
    ranked = channel_mix.filter(col("roas").isNotNull()).select(
        struct("channel", "roas", "cvr", "spend").alias("figures"),
        global_row_number("roas", "channel").alias("position"),
        (rank().over(Window.orderBy("roas")) - 1).alias("channels_below"),
    )
    better = ranked.filter(col("channels_below") > 0).select(
        col("figures").alias("better"),
        explode(sequence(lit(1), "channels_below")).alias("position"),
    )
    worse = ranked.select("position", col("figures").alias("worse"))
    return better.join(worse, "position").select(
        col("better.channel").alias("better_channel"),
        col("worse.channel").alias("worse_channel"),
        col("better.roas").alias("better_roas"),
        col("worse.roas").alias("worse_roas"),
        *[
            safe_divide(f"better.{name}", f"worse.{name}").alias(f"{name}_ratio")
            for name in ("roas", "cvr", "spend")
        ],
    )


def new_users(sessions: DataFrame) -> DataFrame:
    """Count users by first-session channel. On a timestamp tie, the user counts in each channel."""
    first_sessions = sessions.groupBy("user_id", "channel").agg(
        F.min("session_ts").alias("session_ts")
    )
    return (
        first_sessions.withColumn(
            "first_ts", F.min("session_ts").over(Window.partitionBy("user_id"))
        )
        .filter(col("session_ts") == col("first_ts"))
        .groupBy("channel")
        .agg(count("*").alias("new_users"))
    )


def compute_true_cac(spend: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each channel's acquisition cost per new user, ranked from lowest to highest."""
    return (
        aggregate_campaign_days(drop_null_channels(spend), "channel")
        .join(new_users(sessions), "channel", "left")
        .select("channel", "total_spend", "new_users", kpis.true_cac())
        .withColumn("place", global_row_number(asc_nulls_last("true_cac"), "channel"))
    )


def blended_vs_attributed(campaign_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare blended ROAS (all revenue) with attributed ROAS (revenue attributed to channels)."""
    has_channel = col("channel").isNotNull()
    ad_totals = campaign_days.agg(
        sum_money("spend").alias("all_spend"),
        sum_money(when(has_channel, col("attributed_revenue"))).alias(
            "attributed_revenue"
        ),
        sum_money(when(has_channel, col("spend"))).alias("channel_spend"),
    )
    sales_totals = orders.agg(sum_money("gross_amount").alias("gross_revenue"))
    return cross_join_aggregates(sales_totals, ad_totals).withColumns(
        {
            "blended_roas": kpis.roas("gross_revenue", "all_spend"),
            "attributed_roas": kpis.roas("attributed_revenue", "channel_spend"),
            "unattributed_gap": to_money(
                col("gross_revenue") - col("attributed_revenue")
            ),
        }
    )


def _aggregate_attributed_totals(
    spend: DataFrame, sessions: DataFrame, orders: DataFrame, **measures: Column
) -> DataFrame:
    """Sum each channel's spend, and the margin and extra `measures` of its attributed orders."""
    agg_exprs = [sum_money("total_margin").alias("total_margin")]
    agg_exprs += [total(name).alias(name) for name in measures]
    order_measures = orders.withColumns(
        {"total_margin": col("true_margin"), **measures}
    )
    by_session = order_measures.groupBy("session_id").agg(*agg_exprs)
    attribution = (
        filter_attributable_sessions(sessions)
        .join(by_session, "session_id")
        .groupBy(*CAMPAIGN_DAY_KEYS)
        .agg(*agg_exprs)
    )
    return (
        drop_null_channels(spend)
        .join(attribution, CAMPAIGN_DAY_KEYS, "left")
        .groupBy("channel")
        .agg(sum_money("spend").alias("total_spend"), *agg_exprs)
    )


def compute_outlier_sensitivity(
    spend: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute margin ROAS with all orders, without margin outliers, and without flagged orders."""
    is_inlier = col("margin_outlier_flag") == 0
    is_unflagged = is_inlier & (col("net_gt_gross_flag") == 0)
    return _aggregate_attributed_totals(
        spend,
        sessions,
        orders,
        usual_margin=when(is_inlier, col("true_margin")),
        unflagged_margin=when(is_unflagged, col("true_margin")),
        outlier_orders=col("margin_outlier_flag"),
        net_gt_gross_orders=col("net_gt_gross_flag"),
    ).select(
        "channel",
        "total_spend",
        "total_margin",
        kpis.margin_roas(),
        "outlier_orders",
        "net_gt_gross_orders",
        kpis.margin_roas("usual_margin").alias("margin_roas_no_outliers"),
        kpis.margin_roas("unflagged_margin").alias("margin_roas_no_flags"),
    )


def compute_discount_cost(
    spend: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each channel's margin ROAS on gross revenue and net of discounts."""
    return _aggregate_attributed_totals(
        spend,
        sessions,
        orders,
        revenue=col("gross_amount"),
        discount=col("discount_amount"),
    ).select(
        "channel",
        "total_spend",
        to_money("revenue").alias("total_revenue"),
        to_money("discount").alias("total_discount"),
        kpis.discount_rate("discount", "revenue"),
        kpis.margin_roas(),
        kpis.margin_roas(col("total_margin") - col("discount")).alias(
            "net_margin_roas"
        ),
    )


def compute_margin_confidence_intervals(
    spend: DataFrame, sessions: DataFrame, orders: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute a confidence interval for each channel's margin ROAS and compare it to break-even.

    Orders are assumed to arrive independently, so the variance of the total margin is the sum
    of the squared margins. A channel dominated by a few large orders gets a wide interval.
    """
    totals = _aggregate_attributed_totals(
        spend, sessions, orders, variance=to_double("true_margin") ** 2
    )
    std_error = safe_divide(sqrt("variance"), F.abs("total_spend"))
    half_width = std_error * NormalDist().inv_cdf((1 + confidence) / 2)
    ci_low = kpis.margin_roas() - half_width
    ci_high = kpis.margin_roas() + half_width
    verdict = (
        when(ci_low > 1, "profitable")
        .when(ci_high < 1, "unprofitable")
        .otherwise("undecided")
    )
    return totals.select(
        "channel",
        kpis.margin_roas(),
        std_error.alias("std_error"),
        ci_low.alias("ci_low"),
        ci_high.alias("ci_high"),
        verdict.alias("verdict"),
    )


def restatement_impact(
    reported: DataFrame, restated: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Compare each channel's spend and margin ROAS before and after restatements.

    Margin can change too: voiding, adding or relabelling a campaign-day affects its attributed
    orders.
    """
    versions = {"reported": reported, "restated": restated}
    campaign_days = drop_null_channels(union_with_labels("version", versions)).join(
        attribution, CAMPAIGN_DAY_KEYS, "left"
    )
    agg_exprs = []
    for version in versions:
        spend, margin = [
            sum_money(when(col("version") == version, col(measure)))
            for measure in ("spend", "attributed_margin")
        ]
        agg_exprs += [
            spend.alias(f"{version}_spend"),
            kpis.margin_roas(margin, spend).alias(f"{version}_margin_roas"),
        ]
    spend_change = percent_change("restated_spend", "reported_spend")
    return (
        campaign_days.groupBy("channel")
        .agg(*agg_exprs)
        .withColumn("spend_change_pct", spend_change)
    )
