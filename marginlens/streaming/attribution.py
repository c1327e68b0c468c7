"""Streaming jobs that attribute orders to sessions, regardless of which arrives first.

A stream-stream join cannot do this, because a record with a smaller `line_no` may supersede a
match at any time. Instead, Spark's state store keeps each session's first record and emits it
whenever the session has orders and appears in a batch. Only orders, which are comparatively few,
are looked up in storage, and only in the buckets and weeks that the batch affects.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from marginlens.functions import kpis
from marginlens.functions.dates import week_start
from marginlens.functions.labels import normalize_label
from marginlens.functions.numbers import to_indicator, positive_or_null, sum_columns
from marginlens.operators import cleaning, facts, margins
from marginlens.operators.assembly import union_with_labels, union_by_name
from marginlens.operators.cleaning import CAMPAIGN_DAY_KEYS
from marginlens.session import concurrently
from marginlens.shop import Shop
from marginlens.sources import schemas, scratch
from marginlens.sources.partitioned import (
    ChangeLog,
    AppendOnlyTable,
    bucket_count,
    hash_bucket,
)
from marginlens.sources.schemas import (
    ATTRIBUTED_SALES,
    COUNT,
    DATE,
    INT,
    MONEY,
    TEXT,
    TIME,
)
from marginlens.sources.tables import filter_by_batch_keys
from marginlens.streaming.job import MAX_BATCH_BYTES, StreamingJob

_TOUCH_COLUMNS = {name: schemas.SESSIONS[name] for name in facts.ATTRIBUTION_COLUMNS}


class LastTouch(StreamingJob):
    """Enriches each order with its session's timestamp, channel and campaign once available."""

    feeds = ("web_sessions", "shop_orders")
    order_columns = {
        "order_id": TEXT,
        "line_no": COUNT,
        "session_id": TEXT,
        "order_ts": TIME,
        "gross_amount": MONEY,
    }

    @cached_property
    def buckets(self) -> int:
        return bucket_count(self.spark, self.output_dir)

    @cached_property
    def orders_by_session(self) -> AppendOnlyTable:
        path = f"{self.output_dir}/orders_by_session"
        return AppendOnlyTable(
            self.spark,
            path,
            self.order_columns,
            hash_bucket("session_id", self.buckets),
        )

    @cached_property
    def orders(self) -> ChangeLog:
        path = f"{self.output_dir}/orders"
        bucket = hash_bucket("order_id", self.buckets)
        columns = {**self.order_columns, "is_matched": INT, **_TOUCH_COLUMNS}
        return ChangeLog(
            self.spark, path, columns, ["order_id"], bucket, overruled_by="line_no"
        )

    def updates(self) -> DataFrame:
        """Union all feeds, labelled by `feed`, with sessions aggregated into `touch` structs."""
        streams = {feed: self.stream(feed) for feed in self.feeds}
        sessions = streams["web_sessions"].withColumn(
            "channel", normalize_label("channel")
        )
        raw_touches = sessions.select(
            "session_id", struct("line_no", *_TOUCH_COLUMNS).alias("touch")
        )
        order_flags = streams["shop_orders"].select(
            "session_id", lit(True).alias("has_orders")
        )
        touches = (
            union_by_name([raw_touches, order_flags.dropna()])
            .groupBy("session_id")
            .agg(
                F.min("touch").alias("touch"), bool_or("has_orders").alias("has_orders")
            )
            .filter("has_orders")
        )
        return union_with_labels("feed", {**streams, "web_sessions": touches})

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.complete_orders(scratch.stage(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.orders.current().drop("line_no")

    def clean_orders(self, raw_orders: DataFrame) -> DataFrame:
        """Deduplicate a batch's orders. The result includes all `order_columns`."""
        return cleaning.clean_orders(raw_orders)

    def complete_orders(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Enrich and upsert the batch's orders and those of its sessions, and return their IDs."""
        new_orders = self.clean_orders(_filter_by_feed(batch_df, "shop_orders")).select(
            *self.order_columns
        )
        new_orders = scratch.stage(new_orders)
        self.orders_by_session.append(new_orders.filter("session_id IS NOT NULL"))
        touches = _filter_by_feed(batch_df, "web_sessions").select(
            "session_id", "touch"
        )
        stored_orders = self.orders_by_session.read(
            self.orders_by_session.parts_of(touches)
        )
        orders = union_by_name(
            [
                stored_orders.join(touches, "session_id"),
                new_orders.filter("session_id IS NULL"),
            ]
        )
        is_matched = to_indicator(col("touch").isNotNull()).alias("is_matched")
        enriched = orders.select(
            "*", is_matched, *(f"touch.{name}" for name in _TOUCH_COLUMNS)
        )
        self.orders.record(enriched, batch_id)
        return orders.select("order_id")


class ChannelRoas(LastTouch):
    """Tracks daily spend, sales and ROAS per channel. Late data restates its day, however old."""

    feeds = (*LastTouch.feeds, "ad_spend")
    order_columns = {**LastTouch.order_columns, "true_margin": MONEY}

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
        static_dir: str | None = None,
    ):
        """Order lines and products are read from `static_dir`, which defaults to `landing_dir`."""
        super().__init__(spark, landing_dir, output_dir, max_batch_bytes)
        self.static_dir = static_dir or landing_dir

    @cached_property
    def spend(self) -> AppendOnlyTable:
        columns = {"date": DATE, "campaign_id": TEXT, "channel": TEXT, "spend": MONEY}
        return AppendOnlyTable(
            self.spark, f"{self.output_dir}/spend", columns, week_start("date")
        )

    @cached_property
    def sales(self) -> ChangeLog:
        """Attributed sales per week and order; null for weeks the order no longer belongs to."""
        keys = {"week": DATE, "order_id": TEXT}
        columns = {**keys, "date": DATE, "campaign_id": TEXT, **ATTRIBUTED_SALES}
        return ChangeLog(
            self.spark, f"{self.output_dir}/sales", columns, [*keys], col("week")
        )

    @cached_property
    def channel_days(self) -> ChangeLog:
        columns = {
            "date": DATE,
            "channel": TEXT,
            "total_spend": MONEY,
            **ATTRIBUTED_SALES,
        }
        path = f"{self.output_dir}/channel_days"
        return ChangeLog(self.spark, path, columns, ["date", "channel"])

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = scratch.stage(batch_df)
        steps = {
            "sales": lambda: self._restate_sales(
                self.complete_orders(batch_df, batch_id), batch_id
            ),
            "spend": lambda: self._add_spend(_filter_by_feed(batch_df, "ad_spend")),
        }
        affected_weeks = set.union(*concurrently(self.spark, steps).values())
        sales = self.sales.current(self.sales.read(affected_weeks))
        campaign_sales = sales.groupBy(*CAMPAIGN_DAY_KEYS).agg(
            *sum_columns(ATTRIBUTED_SALES)
        )
        channel_daily = (
            facts.drop_null_channels(self.spend.read(affected_weeks).distinct())
            .withColumnRenamed("spend", "total_spend")
            .join(campaign_sales, CAMPAIGN_DAY_KEYS, "left")
            .groupBy("date", "channel")
            .agg(*sum_columns({"total_spend": MONEY, **ATTRIBUTED_SALES}))
        )
        self.channel_days.record(channel_daily, batch_id)

    def result(self) -> DataFrame:
        return self.channel_days.current().select(
            "*",
            kpis.roas("attributed_revenue", positive_or_null("total_spend")),
            kpis.margin_roas("attributed_margin", positive_or_null("total_spend")),
        )

    def clean_orders(self, raw_orders: DataFrame) -> DataFrame:
        lines = filter_by_batch_keys(
            Shop.open(self.spark, self.static_dir).lines, raw_orders, "order_id"
        )
        return margins.with_margins(cleaning.clean_orders(raw_orders), lines)

    def _add_spend(self, raw_spend: DataFrame) -> set[str]:
        self.spend.append(cleaning.clean_ad_spend(raw_spend))
        return self.spend.parts_of(raw_spend)

    def _restate_sales(self, order_ids: DataFrame, batch_id: int) -> set[str]:
        """Recompute attribution for the given orders and return the affected weeks."""
        history = scratch.stage(self.orders.matching(order_ids))
        sales_keys = (
            _get_attributed_sales(history).select("week", "order_id").distinct()
        )
        current_sales = _get_attributed_sales(self.orders.current(history))
        self.sales.record(
            sales_keys.join(current_sales, sales_keys.columns, "left"), batch_id
        )
        return self.sales.parts_of(sales_keys)


def _filter_by_feed(batch_df: DataFrame, feed: str) -> DataFrame:
    return batch_df.filter(col("feed") == feed)


def _get_attributed_sales(orders: DataFrame) -> DataFrame:
    """Return each matched order's sales, attributed to its session's campaign and date."""
    return facts.filter_attributable_sessions(orders).withColumns(
        {
            "week": week_start("date"),
            "attributed_orders": lit(1).cast(COUNT),
            "attributed_revenue": col("gross_amount"),
            "attributed_margin": col("true_margin"),
        }
    )
