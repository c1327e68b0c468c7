"""Queries that build a persisted table incrementally, processing records in arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginlens.jobs import refresh
from marginlens.jobs.increments import LAST_CLOSE_DATE, split_into_batches
from marginlens.jobs.restatements import SpendLedger
from marginlens.shop import Shop
from marginlens.sources import scratch
from marginlens.sources.scratch import resolve_output_dir
from marginlens.streaming.attribution import ChannelRoas, LastTouch
from marginlens.streaming.backfill import DEFAULT_BATCHES, backfill
from marginlens.streaming.job import StreamingJob
from marginlens.streaming.sessions import CleanSessions, FirstSessions


def upsert_spend_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge all restatements (corrections and deletes) into the spend table and return it."""
    shop = Shop.open(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    SpendLedger(spark, output_dir).start_from(shop.spend)
    for batch_df in split_into_batches(
        shop.raw("spend_restatements"), "loaded_on", batches
    ):
        # Each batch is an independent run whose only state is the persisted table.
        SpendLedger(spark, output_dir).apply(batch_df)
    return SpendLedger(spark, output_dir).read()


def refresh_fact_sessions(
    spark: SparkSession, data_dir: str, close: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Build the session fact as of `close`, merge later records and classify each row's change."""
    initial_load, increment = _split_at_cutoff(Shop.open(spark, data_dir), close)
    store = refresh.FactStore(spark, scratch.new_folder(spark, "facts"))
    store.merge(initial_load)
    before_df = store.fact_sessions.read()
    store.merge(increment)
    affected_sessions = store.sessions_named_by(increment)
    return refresh.classify_session_fact_changes(
        before_df, store.fact_sessions.read(), affected_sessions
    )


def refresh_campaign_daily(
    spark: SparkSession, data_dir: str, close: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Merge records loaded after `close` and return the campaign-days whose metrics changed."""
    shop = Shop.open(spark, data_dir)
    store = refresh.FactStore(spark, scratch.new_folder(spark, "facts"))
    initial_load, increment = _split_at_cutoff(shop, close)
    store.merge(initial_load, shop.spend)
    before_df = store.fact_campaign_daily.read()
    affected_weeks = store.merge(increment)
    return refresh.compute_campaign_day_deltas(
        before_df, store.fact_campaign_daily.read(affected_weeks)
    )


def stream_clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute clean sessions and their delivery counts from the session stream."""
    return backfill(_create_temp_job(CleanSessions, spark), data_dir)


def stream_first_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's first session and acquisition channel from the session stream."""
    return backfill(_create_temp_job(FirstSessions, spark), data_dir)


def stream_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its session's channel and campaign, updating from both streams."""
    return backfill(_create_temp_job(LastTouch, spark), data_dir)


def stream_channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute spend, margin and ROAS per channel-day from three streams."""
    return backfill(_create_temp_job(ChannelRoas, spark, static_dir=data_dir), data_dir)


def _split_at_cutoff(shop: Shop, close: date) -> list[Shop]:
    """Split sessions and orders into those loaded on or before `close` and those loaded after."""
    loaded_by_cutoff = col("loaded_on") <= close
    return [shop.delivered(loaded_by_cutoff), shop.delivered(~loaded_by_cutoff)]


def _create_temp_job(
    kind: type[StreamingJob], spark: SparkSession, **options
) -> StreamingJob:
    """Create a job in temporary directories that runs one micro-batch per backfill slice."""
    temp_dirs = scratch.new_folder(spark, "landing"), scratch.new_folder(
        spark, "stream"
    )
    return kind(spark, *temp_dirs, max_batch_bytes=None, **options)
