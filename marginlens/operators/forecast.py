"""Daily revenue forecasts under current and planned spend, with a prediction interval."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    weekday,
)

from marginlens.functions.numbers import to_double, sum_money
from marginlens.operators.budget import DEFAULT_PLAN, Plan, validate_plan
from marginlens.operators.facts import drop_null_channels
from marginlens.operators.regression import (
    SPEND_PREFIX,
    SpendModel,
    build_daily_features,
)
from marginlens.sources import scratch

log = logging.getLogger(__name__)

HORIZON_DAYS = 30

_FORECAST_COLUMNS = (
    "current_revenue",
    "planned_revenue",
    "planned_low",
    "planned_high",
)


def revenue_forecast(
    spend: DataFrame,
    orders: DataFrame,
    plan: Plan = DEFAULT_PLAN,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily revenue for `horizon_days` after the last spend date, assuming no promotions.

    The spend model is fitted on all days, with a feature for every channel in the data.
    `current_revenue` assumes each channel spends its daily mean. `planned_revenue` reallocates the
    combined mean spend of the plan's channels by their planned shares. A degenerate fit produces
    null forecasts.
    """
    daily_spend = scratch.stage(
        drop_null_channels(spend)
        .groupBy("date", "channel")
        .agg(sum_money("spend").alias("spend"))
    )
    period = daily_spend.agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        count_distinct("date").alias("days"),
        count_distinct("channel").cast("int").alias("channel_count"),
    )
    period = scratch.checkpoint(period)
    forecast_dates = sequence(
        date_add("last_day", 1), date_add("last_day", horizon_days)
    )
    future_df = period.withColumn("date", explode(forecast_dates))
    forecast_exprs = _build_forecast_columns(
        spend, orders, daily_spend, period.first().days, validate_plan(plan)
    )
    columns = [
        forecast_exprs.get(name, to_double(lit(None))).alias(name)
        for name in _FORECAST_COLUMNS
    ]
    return future_df.select("date", "channel_count", *columns)


def _build_forecast_columns(
    spend: DataFrame,
    orders: DataFrame,
    daily_spend: DataFrame,
    num_days: int,
    plan: Plan,
) -> dict[str, Column]:
    has_spend_gaps = (count("*") < num_days) & (F.max("spend") != 0)
    channel_stats = daily_spend.groupBy("channel").agg(
        (to_double(F.sum("spend")) / num_days).alias("mean"),
        ((F.min("spend") < F.max("spend")) | has_spend_gaps).alias("varies"),
    )
    # The fit is underdetermined with as many varying channels as days. This also caps model size.
    if channel_stats.filter("varies").count() >= num_days:
        return {}
    model_channels = channel_stats.filter(
        col("varies") | col("channel").isin(*plan)
    ).orderBy("channel")
    mean_spend = {row.channel: row.mean for row in model_channels.collect()}
    # Name features by index, since a channel label may not be a valid column name.
    channel_indices = {
        channel: str(index) for index, channel in enumerate(mean_spend, start=1)
    }
    index_col = array_position(lit([*mean_spend]).cast("array<string>"), col("channel"))
    indexed_spend = spend.withColumn("channel", index_col.cast("string"))
    model = SpendModel(
        build_daily_features(
            indexed_spend, orders, [*channel_indices.values()], train_fraction=1
        )
    )
    terms = {
        channel: SPEND_PREFIX + index for channel, index in channel_indices.items()
    }
    coefficients = {
        channel: model.fit.coefficients.get(term) for channel, term in terms.items()
    }
    log.info(
        "revenue per unit of spend, for each channel whose spend varies: %s",
        coefficients,
    )
    if not model.supports_inference:
        return {}

    def build_features(spend_by_channel: Mapping[str, float]) -> dict[str, Column]:
        calendar_features = {
            "day_of_week": weekday("date"),
            "trend": datediff("date", "first_day"),
        }
        spend_features = {
            terms[channel]: lit(amount) for channel, amount in spend_by_channel.items()
        }
        return {**calendar_features, **spend_features, "promo_flag": lit(0)}

    budget = sum(mean for channel, mean in mean_spend.items() if channel in plan)
    planned_spend = {
        name: plan[name].share_pct / 100 * budget for name in mean_spend if name in plan
    }
    planned_features = build_features(mean_spend | planned_spend)
    planned_revenue = model.fit.prediction(planned_features)
    half_width = model.prediction_reach(planned_features)
    current_revenue = model.fit.prediction(build_features(mean_spend))
    return dict(
        zip(
            _FORECAST_COLUMNS,
            [
                current_revenue,
                planned_revenue,
                planned_revenue - half_width,
                planned_revenue + half_width,
            ],
        )
    )
