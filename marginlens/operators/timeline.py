"""Skew-tolerant window calculations over each user's events in time order.

A plain window sends all of a user's events to one task. Here a hot user's timeline is partitioned
into ordered slices that run in parallel. Each slice begins with a seed row that carries state from
the other slices, derived from per-slice aggregates. All other users have a single slice.

Slices are 15-minute buckets, which needs no extra shuffle. Only if a bucket is itself hot are the
hot users' events range-partitioned into equal slices instead, which takes about 50% longer.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from marginlens.functions.dates import MICROS_PER_MINUTE, clock_micros, period_start
from marginlens.functions.numbers import to_indicator, coalesce_zero
from marginlens.operators import skew
from marginlens.operators.assembly import union_by_name
from marginlens.sources import scratch

SLICE_MICROS = 15 * MICROS_PER_MINUTE

_SLICE = "_slice"


@dataclass(frozen=True)
class SkewProfile:
    """Describes how events are skewed. Affects partitioning only, never the results."""

    hot_users: Sequence[str] = ()
    has_bursts: bool = False


NO_SKEW = SkewProfile()


def detect_skew(activity: DataFrame, hot_users: Sequence[str]) -> SkewProfile:
    """Check whether any hot user has a hot 15-minute bucket, given a table of `user_id, ts`."""
    if not hot_users:
        return NO_SKEW
    hot_activity = activity.filter(
        col("user_id").isin(*hot_users) & col("ts").isNotNull()
    )
    slice_key = struct("user_id", period_start(clock_micros("ts"), SLICE_MICROS))
    return SkewProfile(
        hot_users, has_bursts=bool(skew.find_hot_keys(hot_activity, slice_key))
    )


@dataclass(frozen=True)
class Timeline:
    """Defines how events are partitioned and ordered for window calculations.

    Events have a `user_id` and a non-null timestamp `at` in microseconds. `tie_breaks` order events
    with the same timestamp, and `keys` may partition a user's events further.
    """

    crowding: SkewProfile
    tie_breaks: Sequence[str]
    keys: Sequence[str] = ("user_id",)

    def with_previous(self, events: DataFrame, column: str) -> DataFrame:
        """Add `previous_<column>`: the column's last non-null value before each event."""
        sort_key = when(col(column).isNotNull(), struct(*self._order))
        sliced_df, preceding_window = self._with_openings(
            events,
            summaries={column: max_by(column, sort_key)},
            openings={
                column: last(column, ignorenulls=True).over(self._earlier_slices)
            },
        )
        previous = last(column, ignorenulls=True).over(preceding_window)
        return _events_only(sliced_df.withColumn(f"previous_{column}", previous))

    def with_sums(
        self,
        events: DataFrame,
        before: Mapping[str, Column],
        overall: Mapping[str, Column],
    ) -> DataFrame:
        """Add running sums over preceding events (`before`) and timeline totals (`overall`)."""
        terms = {**before, **overall}
        all_slices = _unbounded_window(self._earlier_slices)
        sliced_df, preceding_window = self._with_openings(
            events.withColumns(terms),
            summaries={name: F.sum(name) for name in terms},
            openings={
                **{name: F.sum(name).over(self._earlier_slices) for name in before},
                **{
                    name: F.sum(name).over(all_slices) - coalesce_zero(name)
                    for name in overall
                },
            },
        )
        sums = {
            **{
                name: coalesce_zero(F.sum(name).over(preceding_window))
                for name in before
            },
            **{
                name: coalesce_zero(
                    F.sum(name).over(_unbounded_window(preceding_window))
                )
                for name in overall
            },
        }
        return _events_only(sliced_df.withColumns(sums))

    @property
    def _order(self) -> list[str]:
        return ["at", *self.tie_breaks]

    @property
    def _earlier_slices(self) -> WindowSpec:
        return _preceding_rows_window(self.keys, [_SLICE])

    def _with_openings(
        self,
        events: DataFrame,
        summaries: Mapping[str, Column],
        openings: dict[str, Column],
    ) -> tuple[DataFrame, WindowSpec]:
        """Return the events plus the hot users' seed rows, and the window over preceding rows."""
        if not self.crowding.hot_users:
            return events, _preceding_rows_window(self.keys, self._order)
        is_hot = col("user_id").isin(*self.crowding.hot_users)
        assign_slices = (
            self._cut_by_size if self.crowding.has_bursts else _assign_time_slices
        )
        sliced_df, hot_df = assign_slices(events, is_hot)
        seed_df = (
            hot_df.groupBy(*self.keys, _SLICE)
            .agg(*[agg_expr.alias(name) for name, agg_expr in summaries.items()])
            .withColumns(openings)
        )
        # Seed rows have a null `at`, so they sort first.
        return union_by_name([sliced_df, seed_df]), _preceding_rows_window(
            [*self.keys, _SLICE], self._order
        )

    def _cut_by_size(
        self, events: DataFrame, is_hot: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Like `_assign_time_slices`, but range-partition into slices of roughly equal size."""
        events = scratch.stage(
            events.withColumn("is_hot", to_indicator(is_hot)), "is_hot"
        )
        non_hot_df, hot_df = [
            events.filter(col("is_hot") == value).drop("is_hot") for value in (0, 1)
        ]
        partitioned_df = hot_df.repartitionByRange(
            skew.max_salt_buckets(hot_df), *self.keys, *self._order
        )
        # Range boundaries are sampled, so materialise the slices before they are read twice.
        hot_df = scratch.stage(partitioned_df.withColumn(_SLICE, spark_partition_id()))
        return union_by_name([non_hot_df.withColumn(_SLICE, lit(0)), hot_df]), hot_df


def _assign_time_slices(
    events: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Bucket hot users' events into 15-minute slices, and return all events and the hot subset."""
    slice_start = period_start(col("at"), SLICE_MICROS)
    sliced_df = events.withColumn(_SLICE, when(is_hot, slice_start).otherwise(0))
    return sliced_df, sliced_df.filter(is_hot)


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    """Make the frame unbounded, keeping the ordering so Spark computes both frames in one pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _events_only(df: DataFrame) -> DataFrame:
    return df.filter(col("at").isNotNull()).drop(_SLICE)
