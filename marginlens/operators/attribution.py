"""Time-based attribution, as an alternative to the session ID recorded on an order.

Each model matches a user's orders to that user's sessions. Both use a timeline or pre-aggregation
instead of a direct join, which would produce sessions x orders rows for a high-volume user.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct

from marginlens.functions.dates import MICROS_PER_DAY, clock_micros, period_start
from marginlens.functions.numbers import to_indicator, sum_money, total
from marginlens.operators import skew
from marginlens.operators.assembly import union_by_name
from marginlens.operators.cleaning import UNKNOWN_USER
from marginlens.operators.facts import aggregate_orders_by_session, drop_null_channels
from marginlens.operators.timeline import NO_SKEW, SkewProfile, Timeline

# Attribution window: how long a session remains eligible for credit for an order.
LOOKBACK_DAYS = 30


def _has_user_and_time(timestamp_col: str) -> Column:
    return (col("user_id") != UNKNOWN_USER) & col(timestamp_col).isNotNull()


def to_timeline_events(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Keep rows with a known user and a timestamp, adding the `at` column used by `Timeline`."""
    return df.filter(_has_user_and_time(timestamp_col)).withColumn(
        "at", clock_micros(timestamp_col)
    )


def attach_last_session(
    sessions: DataFrame, orders: DataFrame, skew_profile: SkewProfile = NO_SKEW
) -> DataFrame:
    """Return every order with its buyer's latest session at or before it (no lookback limit)."""
    session_events = to_timeline_events(sessions, "session_ts").select(
        "user_id",
        "at",
        lit(False).alias("is_order"),
        "line_no",
        struct("session_id", "session_ts", "channel", "campaign_id").alias("visit"),
    )
    order_events = orders.select(
        "user_id", "order_ts", "line_no", "order_id", "session_id", "gross_amount"
    ).withColumn("is_order", lit(True))
    events = union_by_name(
        [session_events, to_timeline_events(order_events, "order_ts")]
    )
    enriched_events = Timeline(
        skew_profile, tie_breaks=["is_order", "line_no"]
    ).with_previous(events, "visit")
    last_session = col("previous_visit")
    return union_by_name(
        [
            enriched_events.filter("is_order"),
            order_events.filter(~_has_user_and_time("order_ts")),
        ]
    ).select(
        "order_id",
        col("session_id").alias("recorded_session_id"),
        last_session["session_id"].alias("last_session_id"),
        last_session["session_ts"].alias("last_session_ts"),
        last_session["channel"].alias("channel"),
        last_session["campaign_id"].alias("campaign_id"),
        "gross_amount",
        to_indicator(last_session["session_id"] == col("session_id")).alias(
            "same_session"
        ),
    )


def assisted_conversions(
    sessions: DataFrame,
    orders: DataFrame,
    hot_users: Sequence[str] = (),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Aggregate assisted orders and revenue by assisting channel and closing channel.

    Sessions are bucketed into periods as long as the lookback, so the window before a converting
    session spans the end of one period and the start of the next. A channel assisted if its last
    session in the earlier period, or its first in the later one, falls within the window.
    """
    lookback_micros = lookback_days * MICROS_PER_DAY
    session_events = to_timeline_events(drop_null_channels(sessions), "session_ts")
    period = period_start(col("at"), lookback_micros)
    touchpoint_bounds = session_events.groupBy(
        "user_id", period.alias("period"), col("channel").alias("assist_channel")
    ).agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    conversions = session_events.join(
        aggregate_orders_by_session(orders), "session_id"
    ).withColumn("period", explode(array(period - lookback_micros, period)))

    def in_lookback_window(timestamp_col: str) -> Column:
        return col(timestamp_col).between(col("at") - lookback_micros, col("at") - 1)

    return (
        skew.salted_lookup_join(
            conversions,
            touchpoint_bounds,
            ["user_id", "period"],
            hot_users,
            ["session_id"],
            "inner",
        )
        .filter(in_lookback_window("first_at") | in_lookback_window("last_at"))
        .select("session_id", "assist_channel", "channel", "order_count", "revenue")
        .distinct()
        .groupBy("assist_channel", col("channel").alias("closing_channel"))
        .agg(
            total("order_count").alias("assisted_orders"),
            sum_money("revenue").alias("assisted_revenue"),
        )
    )
