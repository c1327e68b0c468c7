"""Tests for time-based attribution: window boundaries and bursts of identical timestamps."""

from datetime import datetime

import pytest

from marginlens import Shop
from marginlens.operators import attribution, cleaning, multi_touch
from marginlens.plans import get_query_catalogue
from tests import shops
from tests.helpers import (
    assert_same_rows,
    run_sql_definition,
    frame,
    select_sorted,
    collect_rows,
    write_tables,
)

VISITS = """
    session_id,user_id,session_ts,channel
    S1,U1,2026-01-01 11:59:59.999999,too early
    S2,U1,2026-01-01 12:00:00,email
    S3,U1,2026-01-24 12:00:00,search
    S4,U1,2026-01-31 12:00:00,direct
    S5,U1,2026-01-31 12:00:00,organic
    S6,U1,2026-01-31 12:00:00.000001,too late
    S7,U2,2026-01-30 12:00:00,other user"""
ORDERS = """
    order_id,session_id,user_id,order_ts,gross_amount
    O1,S4,U1,2026-01-31 12:00:00,100"""


@pytest.fixture(scope="module")
def journey(spark):
    orders = cleaning.clean_orders(frame(spark, "shop_orders", ORDERS))
    sessions = cleaning.clean_sessions(frame(spark, "web_sessions", VISITS))
    return sessions, orders.withColumn("true_margin", orders.gross_amount)


def test_last_session_can_share_order_timestamp(journey):
    rows = collect_rows(attribution.attach_last_session(*journey))
    assert select_sorted(rows, "last_session_id", "same_session") == [("S5", 0)]


def test_assists_strictly_precede_order_within_30_day_lookback(journey):
    rows = collect_rows(attribution.assisted_conversions(*journey))
    assert select_sorted(rows, "assist_channel", "assisted_revenue") == [
        ("email", 100),
        ("search", 100),
    ]


def test_multi_touch_uses_inclusive_window_and_one_week_half_life(journey):
    rows = collect_rows(multi_touch.attribute_orders(*journey))
    weights = {"email": 0.5 ** (30 / 7), "search": 0.5, "direct": 1, "organic": 1}
    assert {
        (r["model"], r["channel"]): r["credited_revenue"] for r in rows
    } == pytest.approx(
        {("linear", channel): 25 for channel in weights}
        | {
            ("time_decay", c): 100 * w / sum(weights.values())
            for c, w in weights.items()
        }
    )


@pytest.mark.parametrize(
    "name", ["last_session_attribution", "multi_touch_attribution"]
)
def test_matches_sql_definition_with_burst_of_identical_timestamps(
    spark, tmp_path, name
):
    tables = shops.messy()
    for table, ts_col in (("web_sessions", "session_ts"), ("shop_orders", "order_ts")):
        for row in tables[table][::2]:
            row.update({"user_id": "U0000000042", ts_col: datetime(2026, 2, 1)})
    data_dir = write_tables(tmp_path, tables)
    assert Shop.open(spark, data_dir).crowding.has_bursts
    assert_same_rows(
        collect_rows(get_query_catalogue()[name](spark, data_dir)),
        run_sql_definition(name, data_dir),
    )
