"""Test budget projection and optimization against hand-computed values and exhaustive search."""

from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from marginlens.operators import budget, budget_optimum
from marginlens.operators.budget import ChannelPlan
from marginlens.sources.tables import literal_table
from tests.helpers import index_by, run_sql_definition, select_sorted, collect_rows


def make_campaign_history(spark, **spend_and_margin):
    """Build two identical months with one campaign per channel and revenue at twice the margin."""
    rows = [
        {
            "date": day,
            "campaign_id": channel,
            "channel": channel,
            "spend": Decimal(spend),
            "attributed_revenue": 2 * Decimal(margin),
            "attributed_margin": Decimal(margin),
        }
        for channel, (spend, margin) in spend_and_margin.items()
        for day in (date(2025, 1, 9), date(2026, 1, 9))
    ]
    amount_fields = [
        f"{n} decimal(18,2)"
        for n in ("spend", "attributed_revenue", "attributed_margin")
    ]
    schema = (
        f"date date, campaign_id string, channel string, {', '.join(amount_fields)}"
    )
    return literal_table(spark, rows, schema)


def test_custom_plan_is_projected_on_total_budget_across_channels(spark):
    plan = {
        "tv": ChannelPlan(75, haircut=0.5),
        "post": ChannelPlan(25),
        "absent": ChannelPlan(0),
    }
    projection = budget.build_projection(
        make_campaign_history(spark, tv=(100, 200), post=(200, 100), web=(100, 0)), plan
    )
    columns = "channel current_spend proposed_spend max_spend assumed_roas proj_revenue".split()
    assert select_sorted(
        collect_rows(budget.compute_reallocation(projection)), *columns
    ) == [
        ("post", 200, 100, 600, 1, 100),
        ("tv", 100, 300, 300, 2, 600),
    ]
    assert select_sorted(
        collect_rows(budget.check_constraints(projection)), "above_max_spend"
    ) == [(0,), (0,)]
    assert select_sorted(
        collect_rows(budget.project_scenarios(projection)),
        "scenario",
        "revenue",
        "margin",
    ) == [
        ("base", 700, 487.5),
        ("baseline", 600, 300),
        ("best", 840, 585),
        ("worst", 560, 390),
    ]


def test_spend_exactly_at_limit_does_not_violate_constraint(spark):
    # In floating point, three times 1% of this budget comes out just below 3% of it.
    history = make_campaign_history(spark, tv=("0.29", 1), post=("28.71", 1))
    plan = {"tv": ChannelPlan(3), "absent": ChannelPlan(97)}
    [row] = collect_rows(
        budget.check_constraints(budget.build_projection(history, plan))
    )
    assert row["proposed_spend"] > row["max_spend"]
    assert row["above_max_spend"] == 0


@pytest.mark.parametrize("data_set", ["sf0.01", "messy"])
def test_channel_optimum_matches_exhaustive_search(result, data_set):
    optimum = index_by("channel", result("channel_budget_optimum", data_set))
    share_grid = {
        "email": range(0, 26, 5),
        "organic": range(0, 11, 5),
        "paid_social": range(20, 101, 5),
        "referral": range(0, 101, 5),
        "search": range(35, 101, 5),
    }
    margin_roas = [optimum[channel]["margin_roas"] for channel in share_grid]
    allocations = (
        shares for shares in product(*share_grid.values()) if sum(shares) == 100
    )
    expected = max(allocations, key=lambda shares: np.dot(shares, margin_roas))
    assert (
        tuple(optimum[channel]["best_share_pct"] for channel in share_grid) == expected
    )


@pytest.mark.parametrize(
    ("channels", "shares"),
    [
        ({"email": (1, 1), "referral": (2, 2), "search": (4, 4)}, [25, 40, 35]),
        ({"email": (1, -1), "organic": (1, 9), "search": (0, 5)}, [25, 10]),
        ({"referral": (-9, 9), "search": (1, 5)}, [65, 35]),
    ],
    ids=["ties go by name", "too little room", "credits outweigh spend"],
)
def test_channel_optimum_edge_cases(spark, channels, shares):
    optimum = budget_optimum.optimize_channel_shares(
        budget.build_projection(make_campaign_history(spark, **channels))
    )
    assert [
        share
        for _, share in select_sorted(
            collect_rows(optimum), "channel", "best_share_pct"
        )
    ] == shares


def spend_by_bisection(spend, margin):
    low, high = 1e-30, 1e30
    for _ in range(200):
        shadow_price = np.sqrt(low * high)
        optimal_spend = np.clip(
            (np.maximum(margin, 0) / shadow_price) ** 2 / spend, 0.5 * spend, 3 * spend
        )
        low, high = (
            (shadow_price, high)
            if optimal_spend.sum() > spend.sum()
            else (low, shadow_price)
        )
    return optimal_spend


def assert_optimal(rows):
    spend, margin, optimal_spend, projected_margin = np.array(
        [list(row.values())[1:] for row in rows]
    ).T
    assert optimal_spend == pytest.approx(spend_by_bisection(spend, margin), rel=1e-9)
    assert projected_margin == pytest.approx(margin * np.sqrt(optimal_spend / spend))


@pytest.mark.parametrize("data_set", ["sf0.01", "messy"])
def test_campaign_optimum_matches_bisection_on_shadow_price(
    result, data_dirs, data_set
):
    rows = result("campaign_budget_optimum", data_set)
    assert_optimal(rows)
    funnel = run_sql_definition("campaign_funnel", data_dirs[data_set])
    funded = [campaign for campaign in funnel if campaign["total_spend"] > 0]
    num_months = {"sf0.01": 7, "messy": 5}[data_set]
    assert {row["campaign_id"]: row["current_spend"] for row in rows} == pytest.approx(
        {row["campaign_id"]: float(row["total_spend"]) / num_months for row in funded}
    )


@pytest.mark.parametrize(
    "campaigns",
    [
        {"a": (10, 5), "b": (1000, -5)},
        {"a": (10, 0), "b": (10, -5)},
        {"a": ("0.01", 10**9), "b": (10**6, "0.01"), "c": (500, 400)},
        {"a": (100, 10**6), "b": (400, 1)},
    ],
    ids=["budget left over", "nothing earns", "extreme returns", "all at their bounds"],
)
def test_campaign_optimum_edge_cases(spark, campaigns):
    assert_optimal(
        collect_rows(
            budget_optimum.optimize_campaign_spend(
                make_campaign_history(spark, **campaigns)
            )
        )
    )


def test_rejects_invalid_plan(spark):
    for invalid_kwargs in ({"share_pct": 300}, {"haircut": 30}, {"max_share_pct": -1}):
        with pytest.raises(ValueError):
            ChannelPlan(**{"share_pct": 100, **invalid_kwargs})
    with pytest.raises(ValueError, match="add up to 100, not 1"):
        budget.build_projection(
            make_campaign_history(spark),
            {"tv": ChannelPlan(0.4), "post": ChannelPlan(0.6)},
        )
