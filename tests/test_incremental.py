"""Tests that incremental and streaming jobs match batch results despite reordering and failures."""

import random
from contextlib import contextmanager
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marginlens import Shop
from marginlens.jobs.refresh import FactStore
from marginlens.jobs.restatements import SpendLedger
from marginlens.plans.incremental import LAST_CLOSE_DATE
from marginlens.sources import schemas
from marginlens.sources.partitioned import PartitionOverwriteTable
from marginlens.streaming.attribution import ChannelRoas
from marginlens.streaming.backfill import land
from marginlens.streaming.sessions import CleanSessions, FirstSessions
from tests import shops
from tests.helpers import (
    assert_same_rows,
    run_sql_definition,
    frame,
    parse_rows,
    select_sorted,
    collect_rows,
    collect_stage_metrics,
    write_tables,
)


@contextmanager
def crashing_after_write(table, error=InterruptedError):
    """Inject a failure right after the table is written and assert that `error` is raised."""
    method_name = "replace" if isinstance(table, PartitionOverwriteTable) else "append"
    original_write = getattr(table, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    with mock.patch.object(table, method_name, write_then_fail), pytest.raises(
        error, match="for the test"
    ):
        yield


@pytest.fixture(scope="module")
def at_close(result, tmp_path_factory):
    """Write a snapshot of the messy dataset as of the last close date and return its directory."""
    result.start(["refresh_fact_sessions", "refresh_campaign_daily"], "messy")
    tables = shops.messy()
    for name in ("web_sessions", "shop_orders"):
        tables[name] = [
            row for row in tables[name] if row["loaded_on"] <= LAST_CLOSE_DATE
        ]
    return write_tables(tmp_path_factory.mktemp("close"), tables)


def test_session_refresh_reports_row_status(result, data_dirs, at_close):
    before = {
        (r["session_id"], r["order_id"]): r
        for r in run_sql_definition("fact_sessions", at_close)
    }
    expected = []
    for row in run_sql_definition("fact_sessions", data_dirs["messy"]):
        previous_row = before.pop((row["session_id"], row["order_id"]), None)
        status = (
            "unchanged"
            if previous_row == row
            else "updated" if previous_row else "inserted"
        )
        expected.append({**row, "row_status": status})
    assert before, "the later deliveries should also delete rows"
    refreshed = result("refresh_fact_sessions", "messy")
    assert select_sorted(refreshed, *refreshed[0]) == select_sorted(
        expected, *refreshed[0]
    )


def test_campaign_daily_refresh_reports_metric_deltas(result, data_dirs, at_close):
    columns = ["date", "campaign_id", *schemas.ATTRIBUTED_METRICS]
    before, after = [
        select_sorted(run_sql_definition("fact_campaign_daily", data_dir), *columns)
        for data_dir in (at_close, data_dirs["messy"])
    ]
    changed_rows = result("refresh_campaign_daily", "messy")
    assert select_sorted(changed_rows, *changed_rows[0]) == [
        (*new, *(b - a for a, b in zip(old[2:], new[2:])))
        for old, new in zip(before, after, strict=True)
        if old != new
    ]


def test_interrupted_and_repeated_merges_match_full_rebuild(spark, data_dirs, tmp_path):
    shop = Shop.open(spark, data_dirs["messy"])
    store = FactStore(spark, str(tmp_path))

    # Merge higher line numbers first so that many stored rows and first sessions are superseded.
    early_spend_df = shop.spend.filter("date < '2026-02-15'").withColumn(
        "clicks", F.abs("clicks")
    )
    store.merge(shop.delivered(col("line_no") > 3000), early_spend_df)
    late_batch = shop.delivered(col("line_no") <= 3000)
    for table in (store.orders, store.fact_sessions):
        with crashing_after_write(table):
            store.merge(late_batch)
    for _ in range(2):
        store.merge(late_batch, store.unseen_spend(shop.spend))
        for name in ("fact_sessions", "fact_campaign_daily"):
            stored_rows = collect_rows(getattr(store, name).read())
            assert_same_rows(stored_rows, run_sql_definition(name, data_dirs["messy"]))


def test_first_session_change_does_not_rewrite_other_campaign_partitions(
    spark, tmp_path
):
    csv_by_table = {
        "web_sessions": "session_id,user_id,session_ts\nS1,U,2026-03-10\nS2,U,2026-03-03",
        "ad_spend": "date,campaign_id\n2026-03-10,C\n2026-03-03,C",
    }
    data_dir = write_tables(
        tmp_path,
        {table: parse_rows(table, text) for table, text in csv_by_table.items()},
    )
    shop = Shop.open(spark, data_dir)
    store = FactStore(spark, f"{tmp_path}/facts")
    store.merge(shop.delivered(col("line_no") == 1), shop.spend)
    before = store.fact_campaign_daily.folders()
    store.merge(shop.delivered(col("line_no") == 2))
    after = store.fact_campaign_daily.folders()
    assert [before[week] == after[week] for week in sorted(before)] == [False, True]
    flags = select_sorted(
        collect_rows(store.fact_sessions.read()), "session_id", "is_new_user"
    )
    assert flags == [("S1", 0), ("S2", 1)]


@pytest.fixture(scope="module")
def one_sale(tmp_path_factory):
    """Write a synthetic batch containing one session and its order, and return its directory."""
    session_csv = (
        "session_id,user_id,session_ts,channel,campaign_id\nS,U,2026-03-03,email,C"
    )
    order_csv = "order_id,session_id,gross_amount\nO,S,10"
    csv_by_table = {"web_sessions": session_csv, "shop_orders": order_csv}
    tables = {table: parse_rows(table, text) for table, text in csv_by_table.items()}
    return write_tables(tmp_path_factory.mktemp("sale"), tables)


@pytest.fixture
def usual_buckets(spark):
    original_buckets = spark.conf.get("spark.marginlens.buckets")
    spark.conf.unset("spark.marginlens.buckets")
    yield
    spark.conf.set("spark.marginlens.buckets", original_buckets)


def assert_incremental_io(spark, run_batch, stored_row_count):
    """Assert that reads and writes, scratch tables included, are each under 10% of stored rows."""
    stages = collect_stage_metrics(spark, run_batch)
    assert 0 < sum(stage.inputRecords() for stage in stages) < stored_row_count / 10
    assert 0 < sum(stage.outputRecords() for stage in stages) < stored_row_count / 10


@pytest.mark.usefixtures("usual_buckets")
def test_small_merge_avoids_full_history_scan(spark, data_dirs, one_sale, tmp_path):
    history = Shop.open(spark, data_dirs["sf0.001"])
    store = FactStore(spark, str(tmp_path))
    store.merge(history, history.spend)
    stored_row_count = (
        store.sessions.read().count() + store.fact_sessions.read().count()
    )
    assert_incremental_io(
        spark, partial(store.merge, Shop.open(spark, one_sale)), stored_row_count
    )


@pytest.mark.usefixtures("usual_buckets")
@pytest.mark.parametrize("job_type", [FirstSessions, ChannelRoas])
def test_small_micro_batch_avoids_full_history_scan(
    spark, data_dirs, one_sale, tmp_path, job_type
):
    job_kwargs = {"static_dir": one_sale} if job_type is ChannelRoas else {}
    job = job_type(spark, f"{tmp_path}/in", f"{tmp_path}/out", **job_kwargs)

    def ingest(shop):
        for feed in job.feeds:
            land(job, feed, shop.raw(feed))
        job.catch_up()

    history = Shop.open(spark, data_dirs["sf0.001"])
    ingest(history)
    session_count = history.raw("web_sessions").count()
    assert_incremental_io(
        spark, partial(ingest, Shop.open(spark, one_sale)), session_count
    )


def test_only_newer_restatement_restores_voided_spend(spark, data_dirs, tmp_path):
    ledger = SpendLedger(spark, str(tmp_path))
    ledger.start_from(Shop.open(spark, data_dirs["worked"]).spend)

    def apply_and_read(change_no, spend, is_void=""):
        header = "change_no,date,campaign_id,channel,spend,is_void"
        restatement_csv = f"{header}\n{change_no},2025-07-06,C1,TV ,{spend},{is_void}"
        ledger.apply(frame(spark, "spend_restatements", restatement_csv))
        campaign_day_df = ledger.read().filter(
            "date = '2025-07-06' AND campaign_id = 'C1'"
        )
        return select_sorted(
            collect_rows(campaign_day_df), "channel", "spend", "clicks", "change_no"
        )

    assert apply_and_read(5, 0, is_void="true") == []
    assert apply_and_read(4, 40) == []
    assert apply_and_read(6, 60) == apply_and_read(6, 60) == [("tv", 60, None, 6)]


@pytest.mark.parametrize(
    ("job_type", "definition", "crash_points"),
    [
        (CleanSessions, "stream_clean_sessions", ["sessions"]),
        (FirstSessions, "stream_first_sessions", ["users"]),
        (
            ChannelRoas,
            "stream_channel_roas",
            ["orders_by_session", "sales", "channel_days"],
        ),
    ],
)
def test_micro_batch_replay_is_idempotent(
    spark, data_dirs, tmp_path, job_type, definition, crash_points
):
    job_kwargs = {"static_dir": data_dirs["messy"]} if job_type is ChannelRoas else {}
    make_job = partial(
        job_type, spark, f"{tmp_path}/in", f"{tmp_path}/out", **job_kwargs
    )
    tables = {
        feed: rows for feed, rows in shops.messy().items() if feed in job_type.feeds
    }
    for rows in tables.values():
        random.Random(1).shuffle(rows)
        if job_type.needs_export_order:
            rows.sort(key=lambda row: row["line_no"])

    for batch_index, batch_crash_points in ((0, []), (1, crash_points)):
        for feed, rows in tables.items():
            midpoint = len(rows) // 2
            land(
                make_job(),
                feed,
                frame(spark, feed, rows[midpoint:] if batch_index else rows[:midpoint]),
            )
        for table in batch_crash_points:
            job = make_job()
            with crashing_after_write(getattr(job, table), StreamingQueryException):
                job.catch_up()
        make_job().catch_up()
    assert_same_rows(
        collect_rows(make_job().result()),
        run_sql_definition(definition, data_dirs["messy"]),
    )


def test_out_of_order_duplicate_session_is_counted_once(spark, tmp_path):
    job = FirstSessions(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    for batch_csv in ("9,S1,U1,2026-01-09", "1,S1,U2,2026-01-01\n2,S2,U1,2026-01-02"):
        batch_df = frame(
            spark, "web_sessions", f"line_no,session_id,user_id,session_ts\n{batch_csv}"
        )
        land(job, "web_sessions", batch_df)
        job.catch_up()
    users = select_sorted(
        collect_rows(job.result()), "user_id", "first_session_id", "session_count"
    )
    assert users == [("U1", "S2", 2)]


def test_stream_uses_rocksdb_state_store_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    job = CleanSessions(session, f"{tmp_path}/in", f"{tmp_path}/out")
    land(job, "web_sessions", frame(session, "web_sessions", "session_id\nS1"))
    query = job.start()
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert session.conf.getAll == original_conf
