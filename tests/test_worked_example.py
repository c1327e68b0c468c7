"""Tests against hand-calculated results, to catch errors shared by a query and its SQL definition."""

from datetime import date
from math import hypot

import pytest
from pytest import approx

from marginlens import Shop
from marginlens.operators.margins import flag_margin_outliers
from marginlens.plans import get_query_catalogue
from tests import shops
from tests.helpers import parse_rows, select_sorted, collect_rows, write_tables

SUNDAY = date(2025, 7, 6)
MONDAY = date(2025, 7, 7)


EXPECTED_SAMPLE_ROWS = {
    "channel_value_counts": ("ad_spend", "Search", "search", 2),
    "describe_measures": (
        "order_margins",
        "true_margin",
        4,
        70,
        40.8248,
        30,
        37.5,
        70,
        102.5,
        110,
    ),
    "audience_subtotals": (None, None, None, None, 6, 2, 4, 480, 240, 4 / 6, 33 / 480),
}


@pytest.mark.parametrize("name", EXPECTED_SAMPLE_ROWS)
def test_report_contains_expected_sample_row(result, name):
    result.start(EXPECTED_SAMPLE_ROWS, "worked")
    expected = [
        approx(v, rel=1e-5) if isinstance(v, float) else v
        for v in EXPECTED_SAMPLE_ROWS[name]
    ]
    assert expected in [[*row.values()] for row in result(name, "worked")]


def test_outlier_threshold_is_three_iqrs_above_third_quartile(spark, data_dirs):
    _, upper_fence = flag_margin_outliers(
        Shop.open(spark, data_dirs["worked"]).costed_orders
    )
    assert upper_fence == 102.5 + 3 * (102.5 - 37.5)


def test_column_profile_counts_nulls_and_includes_empty_tables(result):
    columns = (
        "table_name column_name data_type row_count column_count null_count".split()
    )
    profile = select_sorted(result("column_profile", "worked"), *columns)
    assert len(profile) == 41
    assert ("web_sessions", "user_id", "string", 7, 8, 2) in profile
    assert ("shop_orders", "order_ts", "timestamp_ntz", 6, 9, 0) in profile
    assert ("products", "cost", "decimal(18,2)", 2, 4, 0) in profile
    assert ("campaigns", "channel", "string", 0, 4, 0) in profile


@pytest.fixture
def with_rows(spark, tmp_path):
    """Return a function that runs a query on the worked example plus extra CSV rows per table."""

    def run_query(name, extra_csv_by_table, **options):
        tables = shops.worked_example()
        for table, text in extra_csv_by_table.items():
            tables[table] = tables.get(table, []) + parse_rows(table, text)
        return collect_rows(
            get_query_catalogue()[name](
                spark, write_tables(tmp_path, tables), **options
            )
        )

    return run_query


def test_cohorts_exclude_preexisting_customers(with_rows):
    extra_csv_by_table = {
        "shop_users": "user_id,signup_date\nU3,2025-07-06",
        "web_sessions": "line_no,session_id,user_id,session_ts,channel\n8,S7,U3,2025-07-07,email",
        "shop_orders": "line_no,order_id,user_id,order_ts,gross_amount\n7,O6,U3,2025-08-02,50",
        "order_items": "order_id,product_id,quantity\nO6,P2,1",
    }
    rows = select_sorted(
        with_rows("cohort_payback", extra_csv_by_table),
        "channel",
        "age_months",
        "new_users",
        "payback",
    )
    assert rows == [("email", 0, 1, 0), ("email", 1, 1, 1.5)]


def test_late_duplicate_does_not_affect_completeness(with_rows):
    duplicate_csv = (
        "line_no,session_id,session_ts,loaded_on\n8,S2,2025-07-06,2026-07-06"
    )
    rows = with_rows("delivery_lateness", {"web_sessions": duplicate_csv})
    assert select_sorted(rows, *rows.columns)[2:] == [
        ("web_sessions", 178, 4, 0, approx(400 / 6)),
        ("web_sessions", 179, 2, 1, 100),
        ("web_sessions", 365, 0, 1, 100),
    ]


def test_voided_campaign_day_is_excluded_from_restated_margin(with_rows):
    restatements_csv = """
        change_no,date,campaign_id,channel,spend,is_void
        1,2025-07-06,C1,search,200,true
        2,2025-07-07,C2,email,30,false"""
    rows = with_rows("restatement_impact", {"spend_restatements": restatements_csv})
    assert select_sorted(rows, "channel", "restated_spend", "restated_margin_roas") == [
        ("email", 30, 0),
        ("search", 100, 0),
    ]


def test_multiple_order_lines_for_same_product_count_as_one_bundle(with_rows):
    extra_order_line = {
        "order_items": "order_id,product_id,quantity,unit_price\nO1,P1,1,100"
    }
    [row] = with_rows("product_bundles", extra_order_line, min_orders=1)
    assert [*row.values()] == ["search", "P1", "P2", 1, 1, 2, 1.5, 350, 150]


def test_high_spend_campaign_without_sales_is_wasteful(with_rows):
    high_spend = {"ad_spend": "date,campaign_id,channel,spend\n2025-07-07,C3,tv,680"}
    rows = with_rows("wasteful_campaigns", high_spend)
    assert select_sorted(rows, "campaign_id", "roas", "spend_share_pct") == [
        ("C3", 0, 68)
    ]


def test_session_and_campaign_channel_mismatch_is_reported_as_conflict(with_rows):
    session_csv = (
        "line_no,session_id,session_ts,channel,campaign_id\n8,S7,2025-07-06,email,C1"
    )
    [row] = with_rows("campaign_channel_conflicts", {"web_sessions": session_csv})
    assert [*row.values()] == [SUNDAY, "C1", "search", 200, 3, 1, 2, "email"]


def test_lift_is_minus_75_pct_when_holdout_tier_halves_and_control_doubles(with_rows):
    sessions_csv = (
        "line_no,session_id,user_id,session_ts\n8,S7,U2,2025-07-06\n9,S8,U1,2025-07-07"
    )
    holdout_options = {"tier": "1", "start": MONDAY, "end": MONDAY}
    rows = with_rows(
        "city_tier_holdout_lift", {"web_sessions": sessions_csv}, **holdout_options
    )
    assert ("sessions", 2, 1, 1, 2, 4, -75) in select_sorted(rows, *rows.columns)


def test_order_lookup_returns_first_ingested_version(with_rows):
    rows = with_rows("order_lookup", {}, order_id="O1")
    assert select_sorted(rows, "gross_amount", "product_cost") == [
        (250, 20),
        (250, 120),
    ]
