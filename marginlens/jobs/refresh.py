"""Incrementally refresh the fact tables from new, late and duplicate sessions and orders."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_date, when

from marginlens.functions.dates import week_start
from marginlens.functions.numbers import to_money
from marginlens.operators import facts, margins, skew
from marginlens.operators.assembly import union_by_name
from marginlens.operators.cleaning import (
    CAMPAIGN_DAY_KEYS,
    deduplicate_by_key,
    normalize_sessions,
)
from marginlens.operators.sieve import BitmapFilter
from marginlens.session import concurrently
from marginlens.shop import Shop
from marginlens.sources import schemas, scratch
from marginlens.sources.partitioned import (
    AppendOnlyTable,
    PartitionOverwriteTable,
    bucket_count,
    hash_bucket,
)
from marginlens.sources.schemas import COUNT, FACTS, TEXT, TIME
from marginlens.sources.tables import filter_by_batch_keys, estimate_task_count

_SESSION_FACT_KEY = {"session_id": TEXT, "order_id": TEXT}


class FactStore:
    """Store for ingested sessions and orders and their derived fact tables, under one location.

    Batches are appended to logs bucketed by id, and the fact tables are partitioned by week.
    A merge reads the buckets for the ids in its batch and rebuilds the affected week partitions.
    Unchanged rows are rewritten without a shuffle.
    Order costs are computed at ingestion, and user profiles are joined when a fact row is built.
    """

    def __init__(self, spark: SparkSession, location: str):
        num_buckets = bucket_count(spark, location)

        def open_log(
            name: str, columns: schemas.Columns, bucket_key: str
        ) -> AppendOnlyTable:
            return AppendOnlyTable(
                spark,
                f"{location}/{name}",
                columns,
                hash_bucket(bucket_key, num_buckets),
            )

        def open_table(
            name: str, columns: schemas.Columns, partition_expr: Column
        ) -> PartitionOverwriteTable:
            return PartitionOverwriteTable(
                spark, f"{location}/{name}", columns, partition_expr
            )

        order_schema = {**_SESSION_FACT_KEY, "line_no": COUNT, **schemas.ORDER_AMOUNTS}
        first_visit_schema = {"user_id": TEXT, "first_ts": TIME}
        session_week = week_start(to_date("session_ts"))
        spend_week = week_start("date")
        self.spark = spark
        self.sessions = open_log(
            "sessions", {**schemas.SESSIONS, "line_no": COUNT}, "session_id"
        )
        self.orders = open_log("orders", order_schema, "order_id")
        self.orders_by_session = open_log(
            "orders_by_session", _SESSION_FACT_KEY, "session_id"
        )
        self.first_visits = open_table(
            "first_visits", first_visit_schema, hash_bucket("user_id", num_buckets)
        )
        self.fact_sessions = open_table(
            "fact_sessions", FACTS["fact_sessions"], session_week
        )
        self.fact_campaign_daily = open_table(
            "fact_campaign_daily", FACTS["fact_campaign_daily"], spend_week
        )

    @scratch.scope()
    def merge(self, batch: Shop, new_spend: DataFrame | None = None) -> set[str]:
        """Upsert sessions, orders and cleaned spend rows, and return the rebuilt weeks.

        For duplicate ids, the row with the smallest `line_no` is kept. The merge is idempotent,
        and an interrupted merge can be completed by rerunning it.
        """
        if self.sessions.folders() or self.orders.folders():
            rebuilt_weeks, session_weeks = self._refresh_session_fact(batch)
        else:
            rebuilt_weeks = session_weeks = self._start_session_fact(batch)
        self._refresh_campaign_fact(session_weeks, new_spend)
        return rebuilt_weeks

    def unseen_spend(self, spend: DataFrame) -> DataFrame:
        """Return cleaned spend rows that are new or changed relative to the campaign fact table."""
        fact_table = self.fact_campaign_daily
        columns = list(schemas.AD_SPEND)
        return spend.select(columns).subtract(
            fact_table.read(fact_table.parts_of(spend)).select(columns)
        )

    def sessions_named_by(self, batch: Shop) -> DataFrame:
        """Return a logged batch's session ids, plus any that its orders have ever referenced."""
        orders = self.orders.matching(batch.raw("shop_orders").select("order_id"))
        order_session_ids = scratch.stage(orders.select("session_id").dropna())
        return union_by_name(
            [batch.raw("web_sessions").select("session_id"), order_session_ids]
        )

    def _receive(self, batch: Shop) -> DataFrame:
        """Append a batch to the logs, and return its orders with margins."""

        def append_sessions() -> None:
            self.sessions.append(
                normalize_sessions(batch.raw("web_sessions")), gather=False
            )

        def append_orders() -> DataFrame:
            order_lines = filter_by_batch_keys(
                batch.lines, batch.raw("shop_orders"), "order_id"
            )
            costed_orders = scratch.stage(
                margins.with_margins(batch.orders, order_lines).select(
                    *self.orders.columns
                )
            )
            self.orders.append(costed_orders, gather=False)
            self.orders_by_session.append(
                costed_orders.dropna(subset="session_id"), gather=False
            )
            return costed_orders

        return concurrently(
            self.spark, {"sessions": append_sessions, "orders": append_orders}
        )["orders"]

    def _start_session_fact(self, batch: Shop) -> set[str]:
        """Run the initial load. The first batch is the full history, so no lookups are needed."""
        orders = self._receive(batch).dropna(subset="session_id")
        history = normalize_sessions(batch.raw("web_sessions"))
        candidate_sessions, passthrough_sessions = facts.split_passthrough_sessions(
            history, orders
        )
        sessions = scratch.stage(deduplicate_by_key(candidate_sessions, ["session_id"]))
        first_visits = scratch.stage(
            facts.first_visits(union_by_name([sessions, passthrough_sessions]))
        )
        fact_df = _build_fact_rows(
            history,
            sessions,
            passthrough_sessions,
            orders,
            batch.raw("shop_users"),
            first_visits,
        )
        weeks = self.fact_sessions.parts_of(history)
        self.fact_sessions.replace(weeks, fact_df, gather=False)
        self.first_visits.replace(
            self.first_visits.parts_of(first_visits), first_visits.dropna()
        )
        return weeks

    def _refresh_session_fact(self, batch: Shop) -> tuple[set[str], set[str]]:
        """Merge an incremental batch. Return all rebuilt weeks and those with affected sessions.

        In the other rebuilt weeks only `is_new_user` changed, which does not affect attribution.
        """
        read_snapshot = self.sessions.snapshot()
        self._receive(batch)
        affected_filter = BitmapFilter(
            scratch.stage(self.sessions_named_by(batch).distinct())
        )
        session_buckets = self.sessions.parts_of(affected_filter.keys)
        lookups = {
            "earlier": lambda: scratch.stage(
                affected_filter.matching(read_snapshot(session_buckets))
            ),
            "orders": partial(self._orders_placed_in, affected_filter, session_buckets),
        }
        existing_sessions, orders = concurrently(self.spark, lookups).values()
        history = union_by_name(
            [existing_sessions, normalize_sessions(batch.raw("web_sessions"))]
        )
        candidate_sessions, passthrough_sessions = facts.split_passthrough_sessions(
            history, orders
        )
        sessions = scratch.stage(deduplicate_by_key(candidate_sessions, ["session_id"]))
        superseded_sessions = candidate_sessions.join(
            sessions, ["session_id", "user_id", "session_ts"], "left_anti"
        )
        first_visits = scratch.stage(
            self._first_visits_after(
                superseded_sessions,
                union_by_name([sessions, passthrough_sessions]),
                affected_filter.keys,
            )
        )
        changed_visits = first_visits.filter("first_ts IS DISTINCT FROM stored_ts")
        # A user without a stored first visit has no other row whose flag could change.
        flag_updates = changed_visits.dropna(subset="stored_ts").selectExpr(
            "user_id", "stack(2, stored_ts, 0, first_ts, 1) AS (session_ts, flag)"
        )

        fact_table = self.fact_sessions
        session_weeks = fact_table.parts_of(history)
        rebuilt_weeks = session_weeks | fact_table.parts_of(flag_updates.dropna())
        unaffected_df = _get_unaffected_rows(
            fact_table.read(rebuilt_weeks), affected_filter, flag_updates
        )
        profiles = filter_by_batch_keys(
            batch.raw("shop_users"), first_visits, "user_id"
        )
        rebuilt_df = _build_fact_rows(
            history, sessions, passthrough_sessions, orders, profiles, first_visits
        )
        fact_table.replace(
            rebuilt_weeks, union_by_name([unaffected_df, rebuilt_df]), gather=False
        )

        # Update first visits last, so a retried merge still detects which ones changed.
        user_buckets = self.first_visits.parts_of(changed_visits)
        unchanged_visits = self.first_visits.read(user_buckets).join(
            changed_visits, "user_id", "left_anti"
        )
        self.first_visits.replace(
            user_buckets, union_by_name([unchanged_visits, changed_visits])
        )
        return rebuilt_weeks, session_weeks

    def _orders_placed_in(
        self, session_filter: BitmapFilter, buckets: set[str]
    ) -> DataFrame:
        session_orders = session_filter.matching(self.orders_by_session.read(buckets))
        order_ids = scratch.stage(session_orders.select("order_id").distinct())
        deduplicated_orders = deduplicate_by_key(
            self.orders.matching(order_ids), ["order_id"]
        )
        return scratch.stage(deduplicated_orders.dropna(subset="session_id"))

    def _first_visits_after(
        self,
        superseded_sessions: DataFrame,
        sessions: DataFrame,
        affected_ids: DataFrame,
    ) -> DataFrame:
        """Return `user_id, first_ts, stored_ts` for users in any version of the affected sessions.

        A user's other visits are needed only if their stored first visit was superseded, which
        requires scanning three columns of the fact table.
        """
        first_visits = scratch.stage(facts.first_visits(sessions))
        superseded_visits = scratch.stage(
            superseded_sessions.selectExpr(
                "user_id", "session_ts AS first_ts"
            ).distinct()
        )
        stored_visits = scratch.stage(
            self.first_visits.matching(
                union_by_name([first_visits, superseded_visits]).select("user_id")
            )
        )
        stale_users = scratch.stage(
            stored_visits.join(
                superseded_visits, stored_visits.columns, "left_semi"
            ).select("user_id")
        )
        candidates = [
            first_visits,
            stored_visits.join(stale_users, "user_id", "left_anti"),
        ]
        if not stale_users.isEmpty():
            user_sessions = BitmapFilter(stale_users).matching(
                self.fact_sessions.read()
            )
            candidates.append(
                facts.first_visits(
                    user_sessions.join(affected_ids, "session_id", "left_anti")
                )
            )
        return (
            union_by_name(
                [*candidates, stored_visits.withColumnRenamed("first_ts", "stored_ts")]
            )
            .groupBy("user_id")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.min("stored_ts").alias("stored_ts"),
            )
        )

    def _refresh_campaign_fact(
        self, weeks: set[str], new_spend: DataFrame | None
    ) -> None:
        fact_table = self.fact_campaign_daily
        weeks = weeks & fact_table.folders().keys()
        if new_spend is None:
            spend = fact_table.read(weeks)
        else:
            new_spend = scratch.stage(new_spend)
            weeks |= fact_table.parts_of(new_spend)
            spend = union_by_name(
                [
                    fact_table.read(weeks).join(
                        new_spend, CAMPAIGN_DAY_KEYS, "left_anti"
                    ),
                    new_spend,
                ]
            )
        attribution = facts.aggregate_campaign_attribution(
            facts.fact_to_outcomes(self.fact_sessions.read(weeks))
        )
        campaign_days = facts.build_campaign_daily(
            spend.select(*schemas.AD_SPEND), attribution
        )
        fact_table.replace(weeks, campaign_days, gather=False)


def _build_fact_rows(
    history: DataFrame,
    sessions: DataFrame,
    passthrough_sessions: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    first_visits: DataFrame,
) -> DataFrame:
    """Build session fact rows from `history`, cleaned into `sessions` and `passthrough_sessions`."""
    hot_sessions = skew.find_hot_keys(orders, "session_id")
    hot_users = facts.get_skewed_users(
        sessions, skew.find_hot_keys(history, "user_id"), hot_sessions
    )
    return facts.build_session_fact(
        sessions,
        orders,
        users,
        hot_users,
        hot_sessions,
        first_visits,
        passthrough_sessions,
        estimate_task_count(history),
    )


def _get_unaffected_rows(
    stored_df: DataFrame, affected_filter: BitmapFilter, flag_updates: DataFrame
) -> DataFrame:
    """Return stored rows of unaffected sessions, with `flag_updates` applied to `is_new_user`."""
    join_keys = ["user_id", "session_ts"]
    marked_df = BitmapFilter(flag_updates.select(join_keys)).mark(
        affected_filter.mark(stored_df, "named"), "flagged"
    )
    needs_join = col("named") | col("flagged")
    joined_df = (
        marked_df.filter(needs_join)
        .join(affected_filter.keys, "session_id", "left_anti")
        .join(flag_updates, join_keys, "left")
        .withColumn("is_new_user", coalesce("flag", "is_new_user"))
    )
    return union_by_name([marked_df.filter(~needs_join), joined_df])


def classify_session_fact_changes(
    before_df: DataFrame, after_df: DataFrame, affected_ids: DataFrame | None = None
) -> DataFrame:
    """Classify each post-merge fact row as `inserted`, `updated` or `unchanged`.

    `affected_ids` is the result of `sessions_named_by` for the merged batch. In other sessions
    only `is_new_user` can have changed, so most rows can skip the join.
    """
    output_columns = [
        "user_id",
        "session_date",
        "gross_amount",
        "true_margin",
        "is_new_user",
        "row_status",
    ]
    if affected_ids is None:
        return _with_row_status(before_df, after_df).select(
            *_SESSION_FACT_KEY, *output_columns
        )
    first_sessions_before, first_sessions_after = [
        df.filter("is_new_user = 1").select("session_id")
        for df in (before_df, after_df)
    ]
    affected_filter = BitmapFilter(
        union_by_name(
            [
                affected_ids,
                first_sessions_before.subtract(first_sessions_after),
                first_sessions_after.subtract(first_sessions_before),
            ]
        )
    )
    previous_df = scratch.stage(affected_filter.split(before_df)[0])
    marked_df = BitmapFilter(previous_df.select("session_id")).mark(
        affected_filter.mark(after_df, "touched"), "known"
    )
    needs_join = col("touched") & col("known")
    status = when(col("touched"), "inserted").otherwise("unchanged")
    passthrough_df = marked_df.filter(~needs_join).withColumn("row_status", status)
    compared_df = _with_row_status(previous_df, marked_df.filter(needs_join))
    return union_by_name([passthrough_df, compared_df]).select(
        *_SESSION_FACT_KEY, *output_columns
    )


def _with_row_status(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    row_struct = struct(*FACTS["fact_sessions"])
    join_conditions = [
        col(key).eqNullSafe(col(f"earlier.{key}")) for key in _SESSION_FACT_KEY
    ]
    status = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(
        before_df.select(row_struct.alias("earlier")), join_conditions, "left"
    )
    return joined_df.withColumn("row_status", status).drop("earlier")


def compute_campaign_day_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the campaign-days whose attributed measures changed in a merge, with their deltas."""
    previous_df = before_df.select(
        *CAMPAIGN_DAY_KEYS, struct(*schemas.ATTRIBUTED_METRICS).alias("earlier")
    )

    def compute_delta(measure: str) -> Column:
        return col(f"attributed_{measure}") - col(f"earlier.attributed_{measure}")

    return (
        after_df.join(previous_df, CAMPAIGN_DAY_KEYS)
        .filter(col("earlier") != struct(*schemas.ATTRIBUTED_METRICS))
        .select(
            *CAMPAIGN_DAY_KEYS,
            *schemas.ATTRIBUTED_METRICS,
            compute_delta("sessions").alias("sessions_change"),
            compute_delta("orders").alias("orders_change"),
            to_money(compute_delta("revenue")).alias("revenue_change"),
            to_money(compute_delta("margin")).alias("margin_change"),
        )
    )
