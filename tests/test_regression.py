"""Tests comparing the spend models with a direct least-squares fit on the daily rows."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from marginlens.operators import regression, response_curves
from marginlens.operators.budget import DEFAULT_PLAN, ChannelPlan
from marginlens.operators.regression import CHANNELS, CONTROLS, SpendModel
from marginlens.sources.tables import literal_table
from tests.helpers import select_sorted, collect_rows

SPEND_COLUMNS = [f"spend_{channel}" for channel in CHANNELS]
TERMS = ["const", *SPEND_COLUMNS, *CONTROLS]


def approx(expected):
    return pytest.approx(expected, rel=1e-8)


class ReferenceOLS:
    def __init__(self, daily_rows, features):
        x = np.array(
            [[1, *(row[name] for name in features)] for row in daily_rows], float
        )
        y = np.array([row["daily_revenue"] for row in daily_rows], float)
        train_mask = np.array([row["split"] == "train" for row in daily_rows])
        self.days = daily_rows
        self.x = x[train_mask]
        self.y = y[train_mask]
        self.test_y = y[~train_mask]
        self.estimates = np.linalg.lstsq(self.x, self.y)[0]
        residuals = y - x @ self.estimates
        self.residuals = residuals[train_mask]
        self.test_residuals = residuals[~train_mask]
        self.sse = self.residuals @ self.residuals
        self.r2 = 1 - self.sse / (self.y.var() * len(self.y))
        self.test_rmse = math.sqrt(np.mean(self.test_residuals**2))


def make_daily_features(spark, revenue, test_days=0, **spends):
    """Build a daily feature DataFrame from revenue and spend series, starting on a Monday."""
    rows = [
        {
            "date": date(2026, 1, 5) + timedelta(day),
            "split": "train" if day < len(revenue) - test_days else "test",
            "daily_revenue": float(amount),
            "day_of_week": day % 7,
            "trend": day,
            "promo_flag": 0,
            **{name: float(series[day]) for name, series in spends.items()},
        }
        for day, amount in enumerate(revenue)
    ]
    columns = [f"{name} int" for name in CONTROLS] + [
        f"{name} double" for name in spends
    ]
    schema = f"date date, split string, daily_revenue double, {', '.join(columns)}"
    return literal_table(spark, rows, schema)


def test_fit_drops_constant_feature_and_matches_known_coefficients(spark):
    daily_df = make_daily_features(
        spark, [2, 4, 5, 4, 5], spend_a=[1, 2, 3, 4, 5], spend_b=[0.1] * 5
    )
    coefficients = collect_rows(
        SpendModel(daily_df, ["spend_a", "spend_b"]).coefficients()
    )
    assert select_sorted(
        coefficients, "term", "coefficient", "std_error", "p_value"
    ) == [
        pytest.approx(("const", 2.2, 0.938083, 0.100743), abs=1e-6),
        pytest.approx(("spend_a", 0.6, 0.282843, 0.124027), abs=1e-6),
    ]


@pytest.mark.parametrize(
    ("revenue", "spend_b", "residual_size"),
    [
        pytest.param(
            [2, 4, 5, 4, 5], [2.1, 4.2, 6.3, 8.4, 10.5], math.sqrt(2.4), id="collinear"
        ),
        pytest.param([3.3, 4.4, 5.5, 6.6, 7.7], [1, 0, 0, 2, 1], 0, id="perfect"),
        pytest.param([0.1] * 5, [1, 0, 0, 2, 1], 0, id="flat"),
    ],
)
def test_degenerate_fit_predicts_but_has_null_inference_stats(
    spark, revenue, spend_b, residual_size
):
    daily_df = make_daily_features(
        spark, revenue, spend_a=[1, 2, 3, 4, 5], spend_b=spend_b
    )
    model = SpendModel(daily_df, ["spend_a", "spend_b"])
    residuals = [row["residual"] for row in collect_rows(model.scores("train"))]
    assert np.linalg.norm(residuals) == pytest.approx(residual_size, abs=1e-9)
    assert (
        select_sorted(collect_rows(model.coefficients()), "std_error", "p_value")
        == [(None, None)] * 3
    )
    assert set(collect_rows(model.fit_stats())[0].values()) == {5, None}
    assert set(collect_rows(model.diagnostics())[0].values()) == {None}


def test_empty_training_set_produces_no_estimates(spark):
    daily_df = make_daily_features(spark, [7], test_days=1, spend_a=[1])
    model = SpendModel(daily_df)
    assert collect_rows(model.coefficients()) == []
    assert select_sorted(
        collect_rows(model.scores()), "predicted_revenue", "residual"
    ) == [(None, None)]
    assert list(collect_rows(model.holdout_metrics())[0].values()) == [
        0,
        1,
        None,
        None,
        None,
        None,
    ]
    assert set(
        collect_rows(regression.estimate_lagged_effects(daily_df))[0].values()
    ) == {"a", None}
    assert collect_rows(response_curves.fit_curves(daily_df)) == []


def saturated_adstock(spend, carry_over, half_saturation_multiplier):
    weights = carry_over ** np.arange(250)
    adstock = (
        np.convolve(spend, weights)[:250] / np.convolve(np.ones(250), weights)[:250]
    )
    return adstock / (adstock + half_saturation_multiplier * spend[:200].mean())


def test_response_curves_recover_true_parameters_and_beat_linear_holdout_rmse(spark):
    rng = np.random.default_rng(5)
    spends = {
        f"spend_{name}": rng.lognormal(5, 0.9, 250)
        for name in ("quick", "slow", "harmful")
    }

    revenue = 900 * saturated_adstock(spends["spend_quick"], 0.0, 0.5) + rng.normal(
        500, 5, 250
    )
    revenue += (
        2000 * saturated_adstock(spends["spend_slow"], 0.6, 2)
        - 0.02 * spends["spend_harmful"]
    )
    plan = {"quick": ChannelPlan(80), "slow": ChannelPlan(20)}
    curves_df = response_curves.fit_curves(
        make_daily_features(spark, revenue, 50, **spends), plan
    )
    quick, slow, harmful = collect_rows(curves_df)

    assert (quick["carry_over"], slow["carry_over"]) == (0.0, 0.6)
    assert quick["max_daily_revenue"] == pytest.approx(900, rel=0.03)
    assert slow["half_saturation_spend"] == approx(2 * slow["daily_spend"])
    assert quick["marginal_roas"] < quick["average_roas"]
    assert slow["haircut"] < 0 < quick["haircut"]
    assert (harmful["max_daily_revenue"], harmful["haircut"]) == (None, None)
    assert quick["test_rmse"] < 0.2 * quick["linear_test_rmse"]


@pytest.mark.parametrize("noise", [30, 120])
def test_haircut_interval_covers_true_value_for_off_grid_curve(spark, noise):
    rng = np.random.default_rng(1)
    spends = {f"spend_{name}": rng.lognormal(5, 0.7, 250) for name in "ab"}
    revenue = 2000 * saturated_adstock(spends["spend_a"], 0.3, 1.2) + rng.normal(
        500, noise, 250
    )
    plan = {"a": ChannelPlan(90), "b": ChannelPlan(10)}
    a, b = collect_rows(
        response_curves.fit_curves(
            make_daily_features(spark, revenue, 50, **spends), plan
        )
    )
    current = a["daily_spend"]
    proposed = a["proposed_daily_spend"]
    assert (
        a["haircut_low"]
        < (proposed - current) / (proposed + 1.2 * current)
        < a["haircut_high"]
    )
    assert a["is_identified"] and not b["is_identified"]
