"""Test that jobs writing the session fact table keep shuffle and output volume bounded."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from marginlens.plans import get_query_catalogue
from tests.helpers import parse_rows, collect_rows, collect_stage_metrics, write_tables

SESSIONS = 20_000


@pytest.fixture(scope="module")
def moves_per_session(spark, tmp_path_factory):
    """Return a function measuring the rows a query shuffles or writes per synthetic web session."""
    web_sessions = [
        {
            "line_no": i,
            "session_id": f"S{i}",
            "user_id": f"U{i % 101}",
            "session_ts": datetime(2026, 3, 2) + timedelta(minutes=i),
            "channel": "email",
            "campaign_id": "C",
            "loaded_on": date(2026, 3, 31) if i % 50 else date(2026, 4, 1),
        }
        for i in range(SESSIONS)
    ]
    orders = [
        {**row, "order_id": f"O{row['line_no']}", "gross_amount": Decimal(10)}
        for row in web_sessions[::199]
    ]
    spend = parse_rows(
        "ad_spend", "date,campaign_id,channel,spend\n2026-03-02,C,email,5"
    )
    tables = {"web_sessions": web_sessions, "shop_orders": orders, "ad_spend": spend}
    data_dir = write_tables(tmp_path_factory.mktemp("volume"), tables)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measure(name):
        stages = collect_stage_metrics(
            session,
            lambda: collect_rows(get_query_catalogue()[name](session, data_dir)),
        )
        return (
            sum(s.shuffleWriteRecords() + s.outputRecords() for s in stages) / SESSIONS
        )

    return measure


def test_refresh_does_not_shuffle_unchanged_rows(moves_per_session):
    # One record each for the log write, the deduplication hash shuffle, the user profile join
    # and the fact table write, plus one more.
    assert 1 < moves_per_session("refresh_fact_sessions") < 6


def test_campaign_daily_refresh_adds_no_session_shuffles_or_writes(moves_per_session):
    assert 1 < moves_per_session("refresh_campaign_daily") < 6


def test_each_publish_shuffles_full_session_rows_once(moves_per_session):
    # Two runs, each with a deduplication hash shuffle, a user profile join and a fact table write.
    assert 1 < moves_per_session("dashboard_from_stored_facts") < 6.5
