"""Budget optimization to maximize margin across channels and across campaigns."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    when,
)

from marginlens.functions.dates import month_start
from marginlens.functions.numbers import coalesce_zero, safe_divide, total
from marginlens.operators.budget import (
    MARGIN_FACTOR,
    MAX_SPEND_FACTOR,
    MIN_SPEND_FACTOR,
    filter_planned_channels,
)
from marginlens.operators.facts import aggregate_campaign_days
from marginlens.sources import scratch

_TOLERANCE = 1e-13


def optimize_channel_shares(
    projection: DataFrame, margin_factor: float = MARGIN_FACTOR
) -> DataFrame:
    """Optimize channel shares within the plan's bounds, given `budget.build_projection` output.

    Margin is modeled as linear in spend, so allocation is greedy: each channel gets its minimum,
    and the remainder is assigned in order of margin ROAS, up to each channel's maximum. Ties are
    broken by channel name.
    """
    min_share = coalesce_zero("min_share_pct")
    headroom = coalesce("max_share_pct", lit(100.0)) - min_share
    # The sign matters only when credits exceed spend, making the budget negative.
    priority_window = Window.orderBy(
        desc(signum("budget") * col("margin_roas")), "channel"
    )
    preceding_headroom = F.sum(headroom).over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_share = (
        100
        - F.sum(min_share).over(Window.partitionBy())
        - coalesce_zero(preceding_headroom)
    )
    spend = col("best_share_pct") / 100 * col("budget")
    return (
        filter_planned_channels(projection)
        .filter(col("margin_roas").isNotNull())
        .withColumn(
            "best_share_pct",
            min_share + least(headroom, greatest(remaining_share, lit(0.0))),
        )
        .select(
            "channel",
            "margin_roas",
            "best_share_pct",
            spend.alias("best_spend"),
            (spend * col("margin_roas") * margin_factor).alias("proj_margin"),
        )
    )


def optimize_campaign_spend(
    campaign_days: DataFrame,
    min_factor: float = MIN_SPEND_FACTOR,
    max_factor: float = MAX_SPEND_FACTOR,
) -> DataFrame:
    """Optimize monthly spend per campaign, assuming margin scales with the square root of spend.

    At the optimum, all campaigns strictly within their bounds have the same marginal return. Each
    one's spend factor is a shared multiplier times its squared margin ROAS (the `pull` column),
    so the problem reduces to solving for that multiplier.
    """
    if not 0 < min_factor <= 1 <= max_factor:
        raise ValueError("the bounds must be positive and allow today's spend")
    month_count = campaign_days.select(month_start("date")).distinct().count()
    campaigns = scratch.checkpoint(
        aggregate_campaign_days(campaign_days, "campaign_id")
        .filter(col("total_spend") > 0)
        .select(
            "campaign_id",
            safe_divide("total_spend", lit(month_count)).alias("current_spend"),
            safe_divide("total_margin", lit(month_count)).alias("current_margin"),
            (safe_divide(greatest("total_margin", lit(0)), "total_spend") ** 2).alias(
                "pull"
            ),
        )
    )
    spend_factor = _clamped_spend_factor(
        _solve_spend_level(campaigns, min_factor, max_factor), min_factor, max_factor
    )
    return campaigns.select(
        "campaign_id",
        "current_spend",
        "current_margin",
        (col("current_spend") * spend_factor).alias("best_spend"),
        (col("current_margin") * sqrt(spend_factor)).alias("proj_margin"),
    )


def _clamped_spend_factor(
    multiplier: float, min_factor: float, max_factor: float
) -> Column:
    return least(greatest(col("pull") * multiplier, lit(min_factor)), lit(max_factor))


def _solve_spend_level(
    campaigns: DataFrame, min_factor: float, max_factor: float
) -> float:
    """Find the multiplier that exhausts the budget or caps every positive-margin campaign.

    Total spend is piecewise linear in the multiplier, so Newton's method is exact once it reaches
    the correct segment. A step that leaves the current bracket falls back to bisection.
    """
    spend = col("current_spend")
    weight = col("pull")
    budget, max_total_spend, min_positive_weight, max_weight, slope = campaigns.agg(
        total(spend),
        total(spend * when(weight > 0, max_factor).otherwise(min_factor)),
        F.min(when(weight > 0, weight)),
        F.max(weight),
        total(spend * weight),
    ).first()
    if min_positive_weight is None:
        return 0.0
    low = min_factor / max_weight
    high = max_factor / min_positive_weight
    if max_total_spend <= budget:
        return 2 * high

    multiplier = budget / slope
    while high - low > _TOLERANCE * high:
        if not low < multiplier < high:
            multiplier = math.sqrt(low * high)
        is_within_bounds = (weight * multiplier).between(min_factor, max_factor)
        allocated_spend, slope = campaigns.agg(
            total(spend * _clamped_spend_factor(multiplier, min_factor, max_factor)),
            total(when(is_within_bounds, spend * weight)),
        ).first()
        if abs(allocated_spend - budget) <= _TOLERANCE * budget:
            return multiplier
        low, high = (
            (multiplier, high) if allocated_spend < budget else (low, multiplier)
        )
        multiplier += (budget - allocated_spend) / slope if slope else 0.0
    return low
