"""Tests for the Spark physical plan properties that the library relies on at scale."""

import re

import pytest

from marginlens.plans import get_query_catalogue
from marginlens.sources import tables
from tests.helpers import assert_same_rows, run_sql_definition, collect_rows


@pytest.fixture(scope="module")
def plan_of(spark, data_dirs):
    def get_physical_plan(name, broadcast_threshold="-1"):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        df = get_query_catalogue()[name](session, data_dirs["sf0.001"])
        return df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


def tables_read(plan):
    return set(re.findall(r"(\w+)\.parquet", plan))


@pytest.mark.parametrize(
    "name",
    [
        "channel_profitability",
        "channel_roas_gaps",
        "blended_vs_attributed",
        "order_reconciliation",
        "order_lookup",
        "audience_subtotals",
        "last_session_attribution",
        "assisted_conversions",
        "budget_scenarios",
        "budget_sensitivity",
        "cohort_payback",
    ],
)
def test_plan_uses_equi_joins_without_broadcast_hints_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|InArrow", plan_of(name))


def test_reports_scan_only_required_tables(plan_of):
    assert tables_read(plan_of("channel_mix")) == {
        "web_sessions",
        "shop_orders",
        "ad_spend",
    }
    assert tables_read(plan_of("device_channel_matrix")) == {
        "web_sessions",
        "shop_orders",
    }
    assert tables_read(plan_of("budget_constraint_check")) == {"ad_spend"}


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert plan_of("order_lookup").count("EqualTo(order_id,O0000000042)") == 2
    kpi_plan = plan_of("executive_kpis")
    assert "GreaterThanOrEqual(date,2026-01-01)" in kpi_plan
    assert not re.search("device|user_id|impressions|net_amount", kpi_plan)


def test_reused_sessions_are_scanned_and_cleaned_once(plan_of):
    for name in (
        "new_vs_returning",
        "assisted_conversions",
        "last_session_attribution",
    ):
        assert plan_of(name).count("web_sessions.parquet") == 1


def test_plan_has_one_semi_join_regardless_of_broadcast_threshold(plan_of):
    for threshold in ("-1", "10MB"):
        assert plan_of("channel_profitability", threshold).count("LeftSemi") == 1


def test_broadcast_semi_join_filters_sessions_before_shuffle(plan_of):
    plan = plan_of("channel_profitability", broadcast_threshold="10MB")
    plan_above_scan = plan[: plan.index("web_sessions.parquet")]
    assert plan_above_scan.rindex("LeftSemi") > plan_above_scan.rindex(
        "Exchange hashpartitioning"
    )


def test_subtotals_are_expanded_after_aggregation(plan_of):
    plan = plan_of("audience_subtotals")
    user_level_plan = plan[plan.index("user_id") :]
    assert not re.search("Generate|Expand", user_level_plan)


@pytest.mark.parametrize("name", ["audience_subtotals", "fact_sessions"])
def test_higher_task_count_does_not_change_results(spark, data_dirs, monkeypatch, name):
    monkeypatch.setattr(tables, "INPUT_BYTES_PER_TASK", 400)
    data_dir = data_dirs["worked"]
    assert (
        tables.estimate_task_count(tables.read_table(spark, data_dir, "web_sessions"))
        > 3
    )
    assert_same_rows(
        collect_rows(get_query_catalogue()[name](spark, data_dir)),
        run_sql_definition(name, data_dir),
    )
