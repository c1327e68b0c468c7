"""Projections for next month's channel budget allocation, based on historical performance."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    lit,
    size,
    struct,
    when,
)

from marginlens.functions import kpis
from marginlens.functions.dates import month_start
from marginlens.functions.numbers import (
    ColumnOrName,
    exceeds,
    to_indicator,
    coalesce_zero,
    percent_change,
    safe_divide,
    share_pct,
    sum_columns,
    total,
)
from marginlens.operators.facts import aggregate_campaign_days, drop_null_channels
from marginlens.sources.schemas import MONEY
from marginlens.sources.tables import literal_table


@dataclass(frozen=True)
class ChannelPlan:
    """A channel's proposed budget share, with optional lower and upper bounds.

    `haircut` is the fraction of historical ROAS expected to be lost at the proposed spend.
    """

    share_pct: float
    haircut: float = 0.0
    min_share_pct: float | None = None
    max_share_pct: float | None = None

    def __post_init__(self):
        shares = (self.share_pct, self.min_share_pct, self.max_share_pct)
        if not all(0 <= share <= 100 for share in shares if share is not None):
            raise ValueError(f"shares are percentages from 0 to 100: {self}")
        if not self.haircut <= 1:
            raise ValueError(f"a haircut is a fraction of at most 1: {self}")


Plan = Mapping[str, ChannelPlan]

# By default, shift spend to email and organic, with haircuts for their diminishing returns.
DEFAULT_PLAN: Plan = {
    "email": ChannelPlan(20, haircut=0.3, max_share_pct=25),
    "organic": ChannelPlan(8, haircut=0.5, max_share_pct=10),
    "paid_social": ChannelPlan(20, min_share_pct=20),
    "referral": ChannelPlan(12),
    "search": ChannelPlan(40, min_share_pct=35),
}

# Rounding tolerance when checking that shares sum to 100 (e.g. 3 x 33.3).
SHARE_TOLERANCE_PCT = 0.5

# Spend bounds, as multiples of current spend.
MIN_SPEND_FACTOR = 0.5
MAX_SPEND_FACTOR = 3.0

# Fraction of historical margin ROAS assumed in projections.
MARGIN_FACTOR = 0.75

# Multiplier applied to the plan's projection in each scenario.
SCENARIO_FACTORS = {"base": 1.0, "best": 1.2, "worst": 0.8}

# Relative changes in (conversion rate, cost per click).
SHOCKS = {"cvr_down": (-0.1, 0.0), "cpc_up": (0.0, 0.1)}


def validate_plan(plan: Plan) -> Plan:
    """Return the plan, or raise ValueError if its shares do not sum to 100 within tolerance."""
    total_pct = sum(channel_plan.share_pct for channel_plan in plan.values())
    if abs(total_pct - 100) > SHARE_TOLERANCE_PCT:
        raise ValueError(f"the shares of a plan must add up to 100, not {total_pct:g}")
    return plan


def _build_plan_table(spark: SparkSession, plan: Plan) -> DataFrame:
    return literal_table(
        spark,
        [
            {"channel": channel, **asdict(channel_plan)}
            for channel, channel_plan in validate_plan(plan).items()
        ],
        "channel string, share_pct double, haircut double, min_share_pct double,"
        " max_share_pct double",
    ).withColumnRenamed("share_pct", "proposed_share_pct")


def build_projection(campaign_days: DataFrame, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Build the budget reports' input: per-channel history, plus projections for planned channels.

    The budget is the average monthly spend over calendar months with spend records.
    """
    global_window = Window.partitionBy()
    history = (
        aggregate_campaign_days(
            drop_null_channels(campaign_days),
            "channel",
            month_start("date").alias("month"),
        )
        .withColumn("months", size(collect_set("month").over(global_window)))
        .groupBy("channel", "months")
        .agg(
            *sum_columns(
                {"total_spend": MONEY, "total_revenue": MONEY, "total_margin": MONEY}
            )
        )
        .withColumns(
            {
                "budget": safe_divide(
                    F.sum("total_spend").over(global_window), "months"
                ),
                "current_share_pct": share_pct("total_spend"),
            }
        )
    )
    current_spend = col("current_share_pct") / 100 * col("budget")
    proposed_spend = col("proposed_share_pct") / 100 * col("budget")
    assumed_roas = kpis.roas() * (1 - col("haircut"))
    return history.join(
        _build_plan_table(history.sparkSession, plan), "channel", "left"
    ).withColumns(
        {
            "current_spend": current_spend,
            "proposed_spend": proposed_spend,
            "min_spend": current_spend * MIN_SPEND_FACTOR,
            "max_spend": current_spend * MAX_SPEND_FACTOR,
            "margin_roas": kpis.margin_roas(),
            "assumed_roas": assumed_roas,
            "proj_revenue": proposed_spend * assumed_roas,
        }
    )


def filter_planned_channels(projection: DataFrame) -> DataFrame:
    return projection.filter(col("proposed_share_pct").isNotNull())


def compute_reallocation(projection: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Compare current and proposed spend per channel. Spend bounds are reported, not enforced."""
    return filter_planned_channels(projection).select(
        "channel",
        "current_share_pct",
        "proposed_share_pct",
        "current_spend",
        "proposed_spend",
        "min_spend",
        "max_spend",
        "margin_roas",
        "assumed_roas",
        "proj_revenue",
        *extra_cols,
    )


def project_scenarios(
    projection: DataFrame,
    scenario_factors: Mapping[str, float] = SCENARIO_FACTORS,
    margin_factor: float = MARGIN_FACTOR,
) -> DataFrame:
    """Project revenue and margin per scenario, compared with the historical monthly average.

    Channel haircuts apply to revenue only; margin is scaled uniformly by `margin_factor`.
    """
    totals = projection.agg(
        safe_divide(total("total_revenue"), F.max("months")).alias("usual_revenue"),
        safe_divide(total("total_margin"), F.max("months")).alias("usual_margin"),
        total("proj_revenue").alias("plan_revenue"),
        total(col("proposed_spend") * col("margin_roas") * margin_factor).alias(
            "plan_margin"
        ),
    )
    scenarios = [
        ("baseline", "usual", 1.0),
        *[(name, "plan", f) for name, f in scenario_factors.items()],
    ]
    scenario_structs = [
        struct(
            lit(name).alias("scenario"),
            (col(f"{prefix}_revenue") * factor).alias("revenue"),
            (col(f"{prefix}_margin") * factor).alias("margin"),
        )
        for name, prefix, factor in scenarios
    ]
    changes = {
        "revenue_change": col("revenue") - col("usual_revenue"),
        "revenue_change_pct": percent_change("revenue", "usual_revenue"),
        "margin_change_pct": percent_change("margin", "usual_margin"),
    }
    is_projected = col("scenario") != "baseline"
    return totals.select("*", inline(array(*scenario_structs))).select(
        "scenario",
        "revenue",
        "margin",
        *[when(is_projected, change).alias(name) for name, change in changes.items()],
    )


def check_constraints(projection: DataFrame) -> DataFrame:
    """Flag planned channels that violate their share or spend bounds. Bounds are inclusive."""
    share = col("proposed_share_pct")
    is_out_of_bounds = (share < col("min_share_pct")) | (share > col("max_share_pct"))
    return filter_planned_channels(projection).select(
        "channel",
        "proposed_share_pct",
        "min_share_pct",
        "max_share_pct",
        "proposed_spend",
        "min_spend",
        "max_spend",
        to_indicator(is_out_of_bounds).alias("share_breach"),
        to_indicator(exceeds("min_spend", "proposed_spend")).alias("below_min_spend"),
        to_indicator(exceeds("proposed_spend", "max_spend")).alias("above_max_spend"),
    )


def compute_sensitivity(
    projection: DataFrame, shocks: Mapping[str, tuple[float, float]] = SHOCKS
) -> DataFrame:
    """Compute plan revenue with each shock applied to one channel at a time, at constant spend."""
    shock_structs = [
        struct(
            lit(name).alias("shock"),
            lit(float(cvr_change)).alias("cvr_change"),
            lit(float(cpc_change)).alias("cpc_change"),
        )
        for name, (cvr_change, cpc_change) in shocks.items()
    ]
    revenue_change = col("proj_revenue") * (
        safe_divide(1 + col("cvr_change"), 1 + col("cpc_change")) - 1
    )
    return (
        filter_planned_channels(projection)
        .withColumn(
            "unshocked_revenue", F.sum("proj_revenue").over(Window.partitionBy())
        )
        .select("*", inline(array(*shock_structs)))
        .select(
            "channel",
            "shock",
            "cvr_change",
            "cpc_change",
            revenue_change.alias("revenue_change"),
            (col("unshocked_revenue") + revenue_change).alias("plan_revenue"),
        )
    )


def recommend_channel_actions(
    reallocation: DataFrame,
    true_cac: DataFrame,
    marginal_effects: DataFrame,
    wasteful_campaigns: DataFrame,
) -> DataFrame:
    """Return a recommendation and supporting metrics per channel from `compute_reallocation`."""
    recommendation = (
        when(exceeds("proposed_share_pct", "current_share_pct"), "increase")
        .when(exceeds("current_share_pct", "proposed_share_pct"), "decrease")
        .otherwise("hold")
    )
    return (
        reallocation.join(true_cac.select("channel", "true_cac"), "channel", "left")
        .join(marginal_effects, "channel", "left")
        .join(wasteful_campaigns.groupBy("channel").count(), "channel", "left")
        .select(
            "channel",
            "margin_roas",
            "true_cac",
            col("coefficient").alias("marginal_revenue"),
            coalesce_zero("count").alias("wasteful_count"),
            to_indicator(col("margin_roas") > 1).alias("is_profitable"),
            "current_share_pct",
            "proposed_share_pct",
            "proj_revenue",
            recommendation.alias("advice"),
        )
    )
