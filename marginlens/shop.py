"""Lazy data model connecting the shop's raw, cleaned and fact tables."""

from collections.abc import Callable, Mapping
from functools import cache, cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from marginlens.operators import cleaning, facts, margins, skew, timeline
from marginlens.sources import filesystem, schemas
from marginlens.sources.stored import read_manifest, read_published
from marginlens.sources.tables import read_table, table_path, estimate_task_count

_RAW_EVENT_TABLES = ("web_sessions", "shop_orders")


class Shop:
    """Base tables for the reports.

    The tables are lazy DataFrames, so the optimizer prunes whatever a report does not use. For
    example, a report without margin columns reads neither order lines nor products.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        """Initialize with a function that loads an input table by its name in `schemas.TABLES`."""
        self.raw = cache(load_table)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Open a directory's `<name>.parquet` input tables, falling back to its published facts."""
        has_inputs = filesystem.exists(spark, table_path(data_dir, "web_sessions"))
        if not has_inputs and "fact_campaign_daily" in read_manifest(spark, data_dir):
            return PublishedShop(spark, data_dir)
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Create a shop that uses the given DataFrames as its input tables."""
        return cls(tables.__getitem__)

    def delivered(self, condition: Column) -> "Shop":
        """Return a shop with its raw session and order records filtered by `condition`."""

        def load_filtered(name: str) -> DataFrame:
            df = self.raw(name)
            return df.filter(condition) if name in _RAW_EVENT_TABLES else df

        return Shop(load_filtered)

    def with_orders(self, costed_orders: DataFrame) -> "Shop":
        """Return a shop that reuses already materialized costed orders across multiple actions."""
        shop = Shop(self.raw)
        shop.costed_orders = costed_orders
        return shop

    def sessions(self, *columns: str) -> DataFrame:
        """Return clean sessions with the given detail columns, or all of them by default."""
        return cleaning.clean_sessions(
            self._visits, columns or cleaning.SESSION_DETAIL_COLUMNS
        )

    @cached_property
    def _visits(self) -> DataFrame:
        return skew.repartition_for_grouping(
            self.raw("web_sessions").dropna(subset="session_id"), "session_id"
        )

    def buying_sessions(self, *columns: str) -> DataFrame:
        """Return clean sessions referenced by any raw order record, for joining to orders."""
        order_session_ids = self.raw("shop_orders").select("session_id")
        raw_sessions = self.raw("web_sessions").join(
            order_session_ids, "session_id", "left_semi"
        )
        return cleaning.clean_sessions(raw_sessions, columns)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def spend(self) -> DataFrame:
        return cleaning.clean_ad_spend(self.raw("ad_spend"))

    @cached_property
    def lines(self) -> DataFrame:
        return margins.join_product_costs(self.raw("order_items"), self.raw("products"))

    @cached_property
    def costed_orders(self) -> DataFrame:
        return margins.with_margins(self.orders, self.lines)

    def outcomes(self, *columns: str) -> DataFrame:
        """Return clean sessions with the given columns and their order totals."""
        return facts.compute_session_outcomes(
            self.sessions(*columns), self.costed_orders
        )

    def visitor_outcomes(self, *columns: str, with_profiles: bool = False) -> DataFrame:
        """Return `outcomes` with user ID, timestamp, `is_new_user` and optional user profile."""
        outcomes = self.outcomes("user_id", "session_ts", *columns)
        visitors = facts.first_visits(outcomes)
        if with_profiles:
            visitors = visitors.join(self.raw("shop_users"), "user_id", "left")
        return facts.attach_visitors(outcomes, visitors, self.hot_users)

    @cached_property
    def activity(self) -> DataFrame:
        """The `user_id` and `ts` of every raw session and order."""
        session_events = self.raw("web_sessions").selectExpr(
            "user_id", "session_ts AS ts"
        )
        order_events = self.raw("shop_orders").selectExpr("user_id", "order_ts AS ts")
        return session_events.union(order_events).fillna(cleaning.UNKNOWN_USER)

    @cached_property
    def hot_users(self) -> list[str]:
        """IDs of users with enough sessions or orders to need skew handling."""
        return skew.find_hot_keys(self.activity, "user_id")

    @cached_property
    def crowding(self) -> timeline.SkewProfile:
        return timeline.detect_skew(self.activity, self.hot_users)

    @cached_property
    def hot_sessions(self) -> list[str]:
        """IDs of sessions with enough orders to need skew handling."""
        return skew.find_hot_keys(self.raw("shop_orders"), "session_id")

    @cached_property
    def fact_sessions(self) -> DataFrame:
        hot_sessions = self.hot_sessions
        hot_users = facts.get_skewed_users(
            self.sessions("user_id"), self.hot_users, hot_sessions
        )
        normalized_df = cleaning.normalize_sessions(self.raw("web_sessions"))
        to_dedup_df, passthrough_df = facts.split_passthrough_sessions(
            normalized_df, self.raw("shop_orders")
        )
        return facts.build_session_fact(
            cleaning.deduplicate_by_key(to_dedup_df, ["session_id"]),
            self.costed_orders,
            self.raw("shop_users"),
            hot_users,
            hot_sessions,
            lone=passthrough_df,
            tasks=estimate_task_count(normalized_df),
        )

    @cached_property
    def campaign_days(self) -> DataFrame:
        """The campaign-day fact table."""
        attribution = facts.aggregate_campaign_attribution(
            self.outcomes(*facts.ATTRIBUTION_COLUMNS)
        )
        return facts.build_campaign_daily(self.spend, attribution)

    @cached_property
    def sales_credits(self) -> DataFrame:
        """Campaign-day attribution for converting sessions only, so session counts are unusable."""
        sessions = self.buying_sessions(*facts.ATTRIBUTION_COLUMNS)
        outcomes = facts.compute_session_outcomes(sessions, self.costed_orders)
        return facts.aggregate_campaign_attribution(outcomes.filter("order_count > 0"))

    @cached_property
    def campaign_sales(self) -> DataFrame:
        """Spend and sales per campaign-day; cheaper than the full fact, enough for most reports."""
        return facts.join_spend_with_attribution(self.spend, self.sales_credits).drop(
            "attributed_sessions"
        )


class PublishedShop(Shop):
    """A shop backed by published fact tables. Reports on those facts read no raw tables."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(partial(read_table, spark, location))
        self._published = partial(read_published, spark, location)

    @cached_property
    def fact_sessions(self) -> DataFrame:
        return self._published("fact_sessions").select(*schemas.FACTS["fact_sessions"])

    @cached_property
    def campaign_days(self) -> DataFrame:
        return self._published("fact_campaign_daily").select(
            *schemas.FACTS["fact_campaign_daily"]
        )

    @cached_property
    def campaign_sales(self) -> DataFrame:
        return self.campaign_days.select(*schemas.AD_SPEND, *schemas.ATTRIBUTED_SALES)

    @cached_property
    def spend(self) -> DataFrame:
        return self.campaign_days.select(*schemas.AD_SPEND)

    def sessions(self, *columns: str) -> DataFrame:
        """Return the same as `Shop.sessions` minus `line_no`, which the fact does not store."""
        return self.outcomes().select(
            "session_id", *(columns or cleaning.SESSION_DETAIL_COLUMNS)
        )

    def outcomes(self, *columns: str) -> DataFrame:
        unused_cols = set(cleaning.SESSION_DETAIL_COLUMNS) - set(
            columns or cleaning.SESSION_DETAIL_COLUMNS
        )
        df = facts.fact_to_outcomes(self.fact_sessions).drop(
            *schemas.USER_PROFILE, *unused_cols
        )
        return facts.aggregate_outcomes_by_session(df)

    def visitor_outcomes(self, *columns: str, with_profiles: bool = False) -> DataFrame:
        return facts.aggregate_outcomes_by_session(
            facts.fact_to_outcomes(self.fact_sessions)
        )
