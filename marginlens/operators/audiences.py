"""Audience reports by user type, device, city tier and segment.

Rows are pre-aggregated per user before joining to profiles, to avoid skew from high-volume users.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    isnull,
    lit,
    months_between,
    row_number,
    struct,
    to_date,
    when,
)

from marginlens.functions import kpis
from marginlens.functions.dates import month_start
from marginlens.functions.numbers import (
    to_double,
    to_money,
    sum_money,
    coalesce_zero,
    percent_change,
    positive_or_null,
    safe_divide,
    round_half_even,
    share_pct,
    sum_columns,
    total,
)
from marginlens.operators.assembly import union_by_name
from marginlens.operators.cleaning import UNKNOWN_LABEL, UNKNOWN_USER
from marginlens.operators.facts import aggregate_campaign_days, drop_null_channels
from marginlens.sources.schemas import COUNT, MONEY
from marginlens.sources.tables import literal_table, estimate_task_count


def _session_aggregates() -> list[Column]:
    return [
        total("session_count").alias("session_count"),
        total("order_count").alias("order_count"),
        sum_money("revenue").alias("total_revenue"),
    ]


def _cvr() -> Column:
    return kpis.cvr("order_count", "session_count")


def new_vs_returning(session_outcomes: DataFrame) -> DataFrame:
    """Return one row each for new and returning users. Requires an `is_new_user` column."""
    placeholder_rows = literal_table(
        session_outcomes.sparkSession,
        [{"is_new_user": 1}, {"is_new_user": 0}],
        "is_new_user int",
    )
    user_type = when(col("is_new_user") == 1, "New Users").otherwise("Returning Users")
    return (
        union_by_name([session_outcomes, placeholder_rows])
        .groupBy("is_new_user")
        .agg(*_session_aggregates())
        .select(
            user_type.alias("user_type"),
            "session_count",
            "order_count",
            round_half_even(_cvr() * 100, 2).alias("cvr_pct"),
            round_half_even("total_revenue").alias("total_revenue"),
            round_half_even(kpis.aov(orders=greatest("order_count", lit(1)))).alias(
                "aov"
            ),
            share_pct("order_count").alias("order_share_pct"),
        )
    )


def device_channel_matrix(session_outcomes: DataFrame) -> DataFrame:
    """Compute sessions, orders, revenue and conversion rate per observed device-channel pair."""
    totals = (
        drop_null_channels(session_outcomes)
        .groupBy("device", "channel")
        .agg(*_session_aggregates())
    )
    return totals.select("*", _cvr())


def _expand_grouping_sets(rows: DataFrame, first: str, second: str) -> DataFrame:
    """Expand each row into the four grouping sets of two columns, where null means all values."""
    grouping_sets = [
        struct(a.alias(first), b.alias(second))
        for a, b in product([col(first), lit(None)], [col(second), lit(None)])
    ]
    other_cols = [name for name in rows.columns if name not in (first, second)]
    return rows.select(*other_cols, inline(array(*grouping_sets)))


def _is_first_in_group(partition_cols: list[str], order_cols: list[str]) -> Column:
    """Flag the first row in each window partition of `user_id` and `partition_cols`."""
    return (
        row_number().over(
            Window.partitionBy("user_id", *partition_cols).orderBy(*order_cols)
        )
        == 1
    )


def build_audience_cube(session_outcomes: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube over channel, device, city tier and segment with exact distinct user counts.

    Each user has one tier and one segment, so user counts are additive across those dimensions.
    Flagging one row per user in each group makes them additive across channels and devices too.
    Only the aggregate is therefore expanded into subtotals, never session- or user-level rows.
    """
    measures = sum_columns(
        {
            "session_count": COUNT,
            "order_count": COUNT,
            "total_revenue": MONEY,
            "total_margin": MONEY,
            "total_discount": MONEY,
        }
    )
    repartition_args = (
        (num_partitions, "user_id")
        if (num_partitions := estimate_task_count(session_outcomes))
        else ("user_id",)
    )
    user_totals = (
        session_outcomes.fillna(UNKNOWN_LABEL, ["channel"])
        .withColumnsRenamed(
            {name: f"total_{name}" for name in ("revenue", "margin", "discount")}
        )
        .groupBy("user_id", "channel", "device")
        .agg(*measures)
        # The windows and profile join below reuse this partitioning, avoiding further shuffles.
        .repartition(*repartition_args)
        .withColumn("users_of_cell", lit(True))
        .withColumn("users_of_channel", _is_first_in_group(["channel"], ["device"]))
        .withColumn("users_of_all", _is_first_in_group([], ["channel", "device"]))
        .withColumn("users_of_device", _is_first_in_group(["device"], ["channel"]))
    )
    is_known_user = col("user_id") != UNKNOWN_USER
    user_count_cols = [
        f"users_of_{level}" for level in ("cell", "channel", "device", "all")
    ]
    user_count = (
        when(isnull("channel") & isnull("device"), col("users_of_all"))
        .when(isnull("device"), col("users_of_channel"))
        .when(isnull("channel"), col("users_of_device"))
        .otherwise(col("users_of_cell"))
    )
    dimensions = ["channel", "device", "city_tier", "segment"]
    return (
        user_totals.join(users, "user_id", "left")
        .fillna(UNKNOWN_LABEL, ["city_tier", "segment"])
        .groupBy(*dimensions)
        .agg(
            *measures,
            *[
                count_if(is_known_user & col(name)).alias(name)
                for name in user_count_cols
            ],
        )
        .transform(_expand_grouping_sets, "channel", "device")
        .withColumn("user_count", user_count)
        .transform(_expand_grouping_sets, "city_tier", "segment")
        .groupBy(*dimensions)
        .agg(*measures, total("user_count").alias("user_count"))
        .select(
            *dimensions,
            "session_count",
            "user_count",
            "order_count",
            "total_revenue",
            "total_margin",
            _cvr(),
            kpis.discount_rate(),
        )
    )


def compute_buyer_performance(
    orders: DataFrame, users: DataFrame, attribute: str
) -> DataFrame:
    """Aggregate sales by a buyer profile `attribute`, excluding buyers for whom it is missing."""
    buyer_totals = orders.groupBy("user_id").agg(
        count("*").alias("order_count"),
        count("gross_amount").alias("priced_orders"),
        F.sum("gross_amount").alias("total_revenue"),
        F.sum("true_margin").alias("total_margin"),
    )
    count_types = {"order_count": COUNT, "priced_orders": COUNT}
    return (
        buyer_totals.join(users.dropna(subset=[attribute]), "user_id")
        .groupBy(attribute)
        .agg(
            *sum_columns({**count_types, "total_revenue": MONEY, "total_margin": MONEY})
        )
        .select(
            attribute,
            "order_count",
            "total_revenue",
            "total_margin",
            kpis.aov(orders="priced_orders"),
            round_half_even(share_pct("total_revenue"), 1).alias("revenue_share_pct"),
            round_half_even(kpis.margin_pct(), 1).alias("margin_pct"),
        )
    )


def compute_holdout_lift(
    sessions: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    treated_tier: str,
    start: date,
    end: date,
) -> DataFrame:
    """Estimate the lift of a treatment applied to one city tier from `start` to `end`, inclusive.

    The counterfactual assumes that the treated tier would have grown at the same rate as the
    other (control) tiers, relative to a pre-period of equal length.
    """
    period_days = (end - start).days + 1
    session_events = sessions.select(
        "user_id", col("session_ts").alias("ts"), lit(1).alias("sessions")
    )
    order_events = orders.select(
        "user_id",
        col("order_ts").alias("ts"),
        lit(1).alias("orders"),
        col("gross_amount").alias("revenue"),
    )
    metrics = ["sessions", "orders", "revenue"]
    day_offset = datediff(to_date("ts"), lit(start))
    user_totals = (
        union_by_name([session_events, order_events])
        .filter(day_offset.between(-period_days, period_days - 1))
        .groupBy("user_id", (day_offset >= 0).alias("is_during"))
        .agg(*[F.sum(metric).alias(metric) for metric in metrics])
        .join(users, "user_id")
    )
    is_treated = col("city_tier") == treated_tier
    in_test_period = col("is_during")
    group_conditions = {
        "treated_before": is_treated & ~in_test_period,
        "treated_during": is_treated & in_test_period,
        "control_before": ~is_treated & ~in_test_period,
        "control_during": ~is_treated & in_test_period,
    }

    def aggregate_metric(metric: str) -> Column:
        sums = [
            to_double(total(when(condition, col(metric)))).alias(name)
            for name, condition in group_conditions.items()
        ]
        return struct(lit(metric).alias("metric"), *sums)

    counterfactual = safe_divide(
        col("treated_before") * col("control_during"), "control_before"
    )
    return (
        user_totals.agg(array(*map(aggregate_metric, metrics)).alias("metrics"))
        .select(inline("metrics"))
        .withColumn("expected_during", counterfactual)
        .withColumn("lift_pct", percent_change("treated_during", "expected_during"))
    )


def cohort_payback(
    sessions: DataFrame, orders: DataFrame, spend: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute cumulative payback of acquisition spend for each channel's monthly cohorts.

    Known users are assigned to the channel and month of their first session. All their
    timestamped orders count toward that cohort, regardless of channel. Each cohort has a row for
    its acquisition month (age 0) and for each later month with an order. `payback` reaches 1 when
    cumulative margin covers the channel's spend in the acquisition month.

    Users who signed up before the earliest session date were already acquired and are excluded.
    """
    cohort_keys = ["channel", "cohort_month"]
    min_session_date = sessions.agg(to_date(F.min("session_ts"))).scalar()
    cohort_users = drop_null_channels(
        sessions.filter(
            (col("user_id") != UNKNOWN_USER) & col("session_ts").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.min(struct("session_ts", "line_no", "channel")).alias("first"))
        .select(
            "user_id",
            "first.channel",
            _truncate_to_month("first.session_ts").alias("cohort_month"),
        )
        .join(
            users.filter(col("signup_date") < min_session_date), "user_id", "left_anti"
        )
    )
    monthly_orders = (
        orders.dropna(subset=["order_ts"])
        .groupBy("user_id", _truncate_to_month("order_ts").alias("month"))
        .agg(count("*").alias("order_count"), F.sum("true_margin").alias("margin"))
    )
    age_months = greatest(months_between("month", "cohort_month").cast("int"), lit(0))
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("age_months")
    cumulative_margin = to_money(F.sum("margin").over(cohort_window))
    return (
        union_by_name(
            [
                cohort_users.withColumn("joined", lit(1)),
                cohort_users.join(monthly_orders, "user_id"),
            ]
        )
        .groupBy(*cohort_keys, age_months.alias("age_months"))
        .agg(*sum_columns({"joined": COUNT, "order_count": COUNT, "margin": MONEY}))
        .join(
            aggregate_campaign_days(
                spend, "channel", _truncate_to_month("date").alias("cohort_month")
            ),
            cohort_keys,
            "left",
        )
        .select(
            *cohort_keys,
            "age_months",
            F.sum("joined").over(cohort_window).alias("new_users"),
            coalesce_zero("total_spend").alias("cohort_spend"),
            "order_count",
            "margin",
            cumulative_margin.alias("cumulative_margin"),
            safe_divide(cumulative_margin, positive_or_null("total_spend")).alias(
                "payback"
            ),
        )
    )


def _truncate_to_month(timestamp_col: str) -> Column:
    return month_start(to_date(timestamp_col))
