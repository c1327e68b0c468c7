"""Multi-touch attribution of orders to recent sessions, without a range join.

Time is bucketed into periods of the lookback length. Each order's lookback window therefore opens
in one period and closes in the next, and is represented by two boundary events on the user's
timeline:

    |     earlier period     |      later period      |
       v   v   [opens  v  v     v   v  closes]   v         v is a visit

The first pass computes the total visit weight in each order's window, which gives the order's
credit per unit of weight. The second pass sums those rates over all windows that contain each
visit. Both passes use running sums, so the cost scales with visits plus orders rather than their
product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from marginlens.functions.dates import MICROS_PER_DAY, period_start
from marginlens.functions.numbers import to_double, coalesce_zero
from marginlens.operators.assembly import union_by_name
from marginlens.operators.attribution import LOOKBACK_DAYS, to_timeline_events
from marginlens.operators.facts import drop_null_channels
from marginlens.operators.timeline import NO_SKEW, SkewProfile, Timeline
from marginlens.sources import scratch

HALF_LIFE_DAYS = 7

# Weights in a period differ by up to 2 ** half-lives. Cap the ratio to limit loss of precision.
MAX_HALF_LIVES = 20

_MODELS = ("linear", "time_decay")
_CREDIT_METRICS = ("orders", "revenue", "margin")


def attribute_orders(
    sessions: DataFrame,
    orders: DataFrame,
    skew_profile: SkewProfile = NO_SKEW,
    lookback_days: int = LOOKBACK_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Attribute orders, revenue and margin to channels across each buyer's recent visits.

    The `linear` model weights visits equally; `time_decay` halves a visit's weight every
    `half_life_days`.
    """
    if not 0 < lookback_days / half_life_days <= MAX_HALF_LIVES:
        raise ValueError(
            f"the lookback must span between 0 and {MAX_HALF_LIVES} half-lives"
        )
    lookback_us = lookback_days * MICROS_PER_DAY
    half_life_us = half_life_days * MICROS_PER_DAY
    timeline = Timeline(
        skew_profile, tie_breaks=["is_visit", "line_no"], keys=["user_id", "period"]
    )
    period = period_start(col("at"), lookback_us)
    # Weights grow from the period start instead of decaying from each order's timestamp. The two
    # forms differ by a factor that cancels when the weights are normalized per order.
    visits = to_timeline_events(drop_null_channels(sessions), "session_ts").select(
        "user_id",
        period.alias("period"),
        "at",
        lit(True).alias("is_visit"),
        "line_no",
        "channel",
        lit(1.0).alias("linear"),
        F.pow(2, (col("at") - period) / half_life_us).alias("time_decay"),
    )
    weighted_events = scratch.stage(
        _add_boundary_weights(
            union_by_name([visits, _build_window_boundaries(orders, lookback_us)]),
            timeline,
        )
    )
    boundary_rates = _add_credit_rates(
        weighted_events.filter("NOT is_visit"), 2 ** -(lookback_us / half_life_us)
    )
    touchpoints = weighted_events.filter("is_visit").select(*visits.columns)
    return _aggregate_channel_credit(
        union_by_name([touchpoints, boundary_rates]), timeline
    )


def _build_window_boundaries(orders: DataFrame, lookback_us: int) -> DataFrame:
    """Return an opening and a closing event per order, both with the order's `line_no`.

    Boundary events sort before visits with the same timestamp.
    """
    event_time = col("at")
    period = period_start(col("at"), lookback_us)
    open_event = struct(period - lookback_us, event_time - lookback_us, lit(True))
    close_event = struct(period, event_time + 1, lit(False))
    return to_timeline_events(orders, "order_ts").select(
        "user_id",
        inline(array(open_event, close_event)).alias("period", "at", "opens"),
        lit(False).alias("is_visit"),
        "line_no",
        lit(1.0).alias("orders"),
        to_double(coalesce_zero("gross_amount")).alias("revenue"),
        to_double(coalesce_zero("true_margin")).alias("margin"),
    )


def _sum_over_open_windows(prefix: str, value: Column) -> tuple[dict, dict, Column]:
    """Build the expressions that sum `value` over the windows open at each event.

    Returns the `before` and `overall` arguments for `Timeline.with_sums`, and a column that adds
    the two sums. Windows that close in a period were open at its start, so they form the initial
    value.
    """
    is_opening = col("opens")
    delta = {f"{prefix}_change": when(is_opening, value).when(~is_opening, -value)}
    initial = {f"{prefix}_initial": when(~is_opening, value)}
    return delta, initial, col(f"{prefix}_initial") + col(f"{prefix}_change")


def _add_boundary_weights(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Add its period's in-window visit weight to each boundary. Drop visits outside all windows."""
    delta, initial, open_window_count = _sum_over_open_windows("windows", lit(1))
    events_with_sums = timeline.with_sums(
        events,
        before={**delta, **{f"{model}_before": col(model) for model in _MODELS}},
        overall={**initial, **{f"{model}_overall": col(model) for model in _MODELS}},
    )
    weights = {
        model: when(col("is_visit"), col(model))
        .when(col("opens"), col(f"{model}_overall") - col(f"{model}_before"))
        .otherwise(col(f"{model}_before"))
        for model in _MODELS
    }
    filtered_events = events_with_sums.filter(
        ~col("is_visit") | (open_window_count > 0)
    )
    return filtered_events.withColumns(weights).select(*events.columns)


def _add_credit_rates(boundaries: DataFrame, period_decay: float) -> DataFrame:
    """Add the credit per unit of visit weight to each boundary. Drop orders with no touchpoints."""
    # Rescale time-decay weights from the opening period to the closing period's scale.
    scales = {
        "linear": lit(1.0),
        "time_decay": when(col("opens"), period_decay).otherwise(1),
    }
    order_window = Window.partitionBy("line_no")
    totals = {
        model: F.sum(col(model) * scales[model]).over(order_window) for model in _MODELS
    }
    rates = [
        (col(metric) * scales[model] / col(model)).alias(f"{model}_{metric}")
        for model in _MODELS
        for metric in _CREDIT_METRICS
    ]
    attributable = boundaries.withColumns(totals).filter(col("linear") > 0)
    return attributable.select(
        "user_id", "period", "at", "is_visit", "line_no", "opens", *rates
    )


def _aggregate_channel_credit(events: DataFrame, timeline: Timeline) -> DataFrame:
    deltas, initial_values, model_structs = {}, {}, []
    for model in _MODELS:
        credit_aggs = []
        for metric in _CREDIT_METRICS:
            delta, initial, rate = _sum_over_open_windows(
                f"{model}_{metric}", col(f"{model}_{metric}")
            )
            deltas |= delta
            initial_values |= initial
            credit_aggs.append(F.sum(col(model) * rate).alias(f"credited_{metric}"))
        model_structs.append(struct(lit(model).alias("model"), "channel", *credit_aggs))
    return (
        timeline.with_sums(events, deltas, initial_values)
        .filter("is_visit")
        .groupBy("channel")
        .agg(array(*model_structs).alias("models"))
        .select(inline("models"))
    )
