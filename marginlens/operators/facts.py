"""The session, campaign-day and channel-day fact tables.

Attribution is last touch: an order is attributed to the session it was placed in, and therefore
to that session's campaign and date.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import chain, zip_longest
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    floor,
    least,
    lit,
    shiftrightunsigned,
    to_date,
    weekday,
    xxhash64,
)

from marginlens.functions import kpis
from marginlens.functions.dates import days_since_first
from marginlens.functions.numbers import (
    ColumnOrName,
    to_indicator,
    coalesce_zero,
    positive_or_null,
    safe_divide,
    sum_columns,
    sum_as,
)
from marginlens.operators import skew
from marginlens.operators.assembly import union_by_name
from marginlens.operators.cleaning import CAMPAIGN_DAY_KEYS
from marginlens.operators.ranking import top_n
from marginlens.operators.sieve import BitmapFilter
from marginlens.sources import schemas, scratch
from marginlens.sources.schemas import COUNT, MONEY

# A promotion is inferred when revenue exceeds this multiple of its mean over the lookback window.
PROMO_MULTIPLIER = 1.5
PROMO_LOOKBACK_DAYS = 7

# Columns required to attribute a session to a campaign-day.
ATTRIBUTION_COLUMNS = ("session_ts", "channel", "campaign_id")

# Maps each campaign-day measure to its column name after aggregation.
TOTAL_NAMES = {
    "spend": "total_spend",
    "impressions": "total_impressions",
    "clicks": "total_clicks",
    "attributed_sessions": "total_sessions",
    "attributed_orders": "total_orders",
    "attributed_revenue": "total_revenue",
    "attributed_margin": "total_margin",
}
ATTRIBUTED_NAMES = {TOTAL_NAMES[name]: name for name in schemas.ATTRIBUTED_METRICS}


def first_visits(sessions: DataFrame) -> DataFrame:
    """Return each user's first session time as `first_ts`. Anonymous sessions count as one user."""
    return sessions.groupBy("user_id").agg(F.min("session_ts").alias("first_ts"))


def split_passthrough_sessions(
    session_records: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into those that may have duplicates or orders, and passthroughs with neither.

    Most sessions pass through: they are already unique and need no shuffle by session. Only a
    short hash of each ID is shuffled to identify them.
    """
    id_hash = shiftrightunsigned(xxhash64("session_id"), 24).alias("digest")
    duplicate_hashes = (
        session_records.groupBy(id_hash).count().filter("count > 1").select("digest")
    )
    bitmap_filter = BitmapFilter(duplicate_hashes.union(orders.select(id_hash)))
    candidates, passthrough = bitmap_filter.split(session_records.select("*", id_hash))
    return candidates.drop("digest"), passthrough.drop("digest")


def attach_orders(
    sessions: DataFrame, orders: DataFrame, hot_sessions: Sequence[str] = ()
) -> DataFrame:
    """Left join orders to sessions. A session without orders gets one row with zero amounts."""
    order_amounts = orders.select("session_id", "order_id", *schemas.ORDER_AMOUNTS)
    joined = skew.salted_child_join(
        sessions, order_amounts, "session_id", hot_sessions, ["order_id"]
    )
    filled_amounts = {name: coalesce_zero(name) for name in schemas.ORDER_AMOUNTS}
    return joined.withColumns(
        {**filled_amounts, "purchase_flag": to_indicator(col("order_id").isNotNull())}
    )


def attach_visitors(
    df: DataFrame,
    visitors: DataFrame,
    hot_users: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add `is_new_user` and any `visitors` columns other than `user_id` and `first_ts`.

    Every session at the user's earliest timestamp counts as new; the sign-up date is ignored.
    """
    row_key = [name for name in ("session_id", "order_id") if name in df.columns]
    return (
        skew.salted_lookup_join(
            df, visitors, ["user_id"], hot_users, row_key, tasks=tasks
        )
        .withColumn("is_new_user", to_indicator(col("session_ts") == col("first_ts")))
        .drop("first_ts")
    )


def get_skewed_users(
    sessions: DataFrame, hot_users: Sequence[str], hot_sessions: Sequence[str]
) -> Sequence[str]:
    """Return the user IDs that skew the session fact: hot users and the users of hot sessions."""
    if not hot_sessions:
        return hot_users
    hot_sessions_df = sessions.filter(col("session_id").isin(*hot_sessions))
    hot_session_users = map(
        dict(hot_sessions_df.select("session_id", "user_id").collect()).get,
        hot_sessions,
    )
    users_by_skew = chain.from_iterable(zip_longest(hot_users, hot_session_users))
    return [user for user in dict.fromkeys(users_by_skew) if user is not None]


def build_session_fact(
    sessions: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    hot_users: Sequence[str] = (),
    hot_sessions: Sequence[str] = (),
    first_visits_df: DataFrame | None = None,
    lone: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Enrich clean sessions with orders, margins, user profiles and a new-user flag.

    `first_visits_df` supplies the users' `first_visits` when `sessions` is a partial history.
    `lone` holds additional passthrough sessions known to have no orders. `tasks` sets the
    parallelism of the user profile join, and therefore the number of output partitions.
    """
    session_orders = attach_orders(sessions, orders, hot_sessions)
    if lone is not None:
        session_orders = union_by_name(
            [session_orders, attach_orders(lone, orders.limit(0))]
        )
        sessions = union_by_name([sessions, lone])
    visitors = (
        first_visits(sessions) if first_visits_df is None else first_visits_df
    ).join(users, "user_id", "left")
    return (
        attach_visitors(session_orders, visitors, hot_users, tasks)
        .withColumn("session_date", to_date("session_ts"))
        .withColumn(
            "discount_rate", kpis.discount_rate("discount_amount", "gross_amount")
        )
        .select(*schemas.FACTS["fact_sessions"])
    )


def preview_session_fact(
    sessions: DataFrame, orders: DataFrame, size: int = 5
) -> DataFrame:
    """Return the first `size` session fact rows in export order without building the full table."""
    preview_sessions = sessions.orderBy("line_no").limit(size)
    preview_sessions = scratch.checkpoint(
        attach_visitors(preview_sessions, first_visits(sessions))
    )
    positions = broadcast(
        preview_sessions.select("session_id", col("line_no").alias("position"))
    )
    preview_orders = orders.join(positions, "session_id").orderBy(
        "position", "order_id"
    )
    return top_n(
        attach_orders(preview_sessions, preview_orders.limit(size)),
        size,
        "line_no",
        "order_id",
    )


def aggregate_orders_by_session(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders by session to avoid skew in downstream joins."""
    return orders.groupBy("session_id").agg(
        count("*").alias("order_count"),
        sum_as("gross_amount", "revenue", MONEY),
        sum_as("discount_amount", "discount", MONEY),
        sum_as("true_margin", "margin", MONEY),
    )


def compute_session_outcomes(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the additive measures of the session fact, with one row per session.

    `session_count` is the session's row count in the fact table, which repeats the session for
    each order. The other measures are null for a session without orders.
    """
    sessions = sessions.join(aggregate_orders_by_session(orders), "session_id", "left")
    return sessions.withColumn("session_count", coalesce("order_count", lit(1)))


def fact_to_outcomes(fact_sessions: DataFrame) -> DataFrame:
    """Add the measure columns of `compute_session_outcomes` to an existing session fact."""
    return fact_sessions.withColumns(
        {
            "session_count": lit(1),
            "order_count": col("purchase_flag"),
            "revenue": col("gross_amount"),
            "discount": col("discount_amount"),
            "margin": col("true_margin"),
        }
    )


def aggregate_outcomes_by_session(fact_outcomes: DataFrame) -> DataFrame:
    """Aggregate `fact_to_outcomes` output by session. Only rows with an order are shuffled."""
    candidate_cols = [*schemas.SESSIONS, *schemas.USER_PROFILE, "is_new_user"]
    group_cols = [name for name in candidate_cols if name in fact_outcomes.columns]
    count_types = dict.fromkeys(("session_count", "order_count"), COUNT)
    measure_types = count_types | dict.fromkeys(
        ("revenue", "discount", "margin"), MONEY
    )
    converted = (
        fact_outcomes.filter("purchase_flag = 1")
        .groupBy(*group_cols)
        .agg(*sum_columns(measure_types))
    )
    return (
        fact_outcomes.filter("purchase_flag = 0")
        .select(*converted.columns)
        .union(converted)
    )


def filter_attributable_sessions(sessions: DataFrame) -> DataFrame:
    """Keep the sessions that can be attributed to a campaign-day and add their `date`."""
    return sessions.dropna(subset=list(ATTRIBUTION_COLUMNS)).withColumn(
        "date", to_date("session_ts")
    )


def aggregate_campaign_attribution(outcomes: DataFrame) -> DataFrame:
    """Aggregate attributed measures by date and campaign.

    The session's channel is excluded from the grain. Otherwise, a campaign-day that appears under
    two channels would have its spend double-counted.
    """
    return (
        filter_attributable_sessions(outcomes)
        .groupBy(*CAMPAIGN_DAY_KEYS)
        .agg(
            sum_as("session_count", "attributed_sessions", COUNT),
            sum_as("order_count", "attributed_orders", COUNT),
            sum_as("revenue", "attributed_revenue", MONEY),
            sum_as("margin", "attributed_margin", MONEY),
        )
    )


def join_spend_with_attribution(spend: DataFrame, attribution: DataFrame) -> DataFrame:
    """Left join attribution to clean spend, defaulting to 0. Unmatched attribution is dropped."""
    campaign_days = spend.join(attribution, CAMPAIGN_DAY_KEYS, "left").fillna(
        0, list(schemas.ATTRIBUTED_METRICS)
    )
    return campaign_days.selectExpr(*schemas.AD_SPEND, *schemas.ATTRIBUTED_METRICS)


def build_campaign_daily(spend: DataFrame, attribution: DataFrame) -> DataFrame:
    """Join spend with attribution and add KPIs, each null unless its denominator is positive."""
    return join_spend_with_attribution(spend, attribution).select(
        "*",
        kpis.roas("attributed_revenue", positive_or_null("spend")),
        kpis.cpc("spend", positive_or_null("clicks")),
        kpis.ctr("clicks", positive_or_null("impressions")),
        kpis.cvr("attributed_orders", positive_or_null("attributed_sessions")),
        kpis.cac_proxy("spend", positive_or_null("attributed_orders")),
    )


def aggregate_campaign_days(
    campaign_days: DataFrame, *keys: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Aggregate campaign-days by `keys` into the `total_` columns used by the KPIs."""
    column_types = schemas.FACTS["fact_campaign_daily"]
    measure_cols = [name for name in TOTAL_NAMES if name in campaign_days.columns]
    return campaign_days.groupBy(*keys).agg(
        *[sum_as(name, TOTAL_NAMES[name], column_types[name]) for name in measure_cols],
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
    )


def drop_null_channels(df: DataFrame) -> DataFrame:
    """Drop rows with a null channel, excluding them from channel reports and share denominators."""
    return df.filter(col("channel").isNotNull())


def flag_revenue_spikes(
    df: DataFrame,
    revenue_col: str,
    multiplier: float = PROMO_MULTIPLIER,
    lookback: int = PROMO_LOOKBACK_DAYS,
) -> DataFrame:
    """Add `trailing_mean` and `spike_flag` to data aggregated by date, or by date and channel.

    A date is a spike when its revenue exceeds `multiplier` times the mean of the previous
    `lookback` dates in the data. The comparison uses decimals, so a tie is never a spike.
    """
    day_window = Window.orderBy("day_no")
    daily_revenue = F.sum(revenue_col).over(day_window.rangeBetween(0, 0))
    trailing_revenue = F.sum(revenue_col).over(day_window.rangeBetween(-lookback, -1))
    trailing_days = least(col("day_no") - 1, lit(lookback))
    is_spike = daily_revenue * trailing_days > trailing_revenue * lit(
        Decimal(str(multiplier))
    )
    return (
        df.withColumn("day_no", dense_rank().over(Window.orderBy("date")))
        .withColumns(
            {
                "trailing_mean": safe_divide(trailing_revenue, trailing_days),
                "spike_flag": to_indicator(is_spike),
            }
        )
        .drop("day_no")
    )


def build_channel_daily(
    campaign_days: DataFrame,
    promo: Literal["derived", "declared"] = "derived",
    multiplier: float = PROMO_MULTIPLIER,
) -> DataFrame:
    """Aggregate by date and channel, adding weekday, week index and a promotion flag.

    A `derived` flag marks dates on which revenue spikes, so no promotion calendar is needed. A
    `declared` flag comes from the channel's spend rows.
    """
    channel_days = aggregate_campaign_days(
        drop_null_channels(campaign_days),
        "date",
        "channel",
        promo_flag=F.max("promo_flag"),
    )
    if promo == "derived":
        channel_days = flag_revenue_spikes(channel_days, "total_revenue", multiplier)
        channel_days = channel_days.withColumn("promo_flag", col("spike_flag"))
    elif promo != "declared":
        raise ValueError(f"promo must be 'derived' or 'declared', not {promo!r}")
    return (
        channel_days.withColumns(
            {
                "day_of_week": weekday("date"),
                "week_index": floor(days_since_first("date") / 7).cast("int"),
                "roas": kpis.roas(spend=positive_or_null("total_spend")),
            }
        )
        .withColumnsRenamed(ATTRIBUTED_NAMES)
        .select(*schemas.FACTS["fact_channel_daily"])
    )
