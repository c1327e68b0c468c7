"""Fit per-channel adstock and saturation curves from daily spend and revenue.

A channel's daily revenue is modelled as `max_revenue * adstock / (adstock + half_saturation)`,
where adstock is a geometrically weighted mean of spend to date (Jin et al., 2017). Spark computes
the response for every candidate shape and aggregates their moments in a single pass. Shapes are
then selected by likelihood alone, and the result flags channels whose shape is not identifiable.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from marginlens.functions.numbers import to_double, coalesce_zero, safe_divide
from marginlens.operators import budget, least_squares
from marginlens.operators.budget import DEFAULT_PLAN, Plan
from marginlens.operators.regression import (
    CONFIDENCE,
    CONTROLS,
    SPEND_PREFIX,
    TARGET,
    SpendModel,
    spend_columns,
)
from marginlens.sources import scratch
from marginlens.sources.tables import literal_table

CARRY_OVER_RATES = (0.0, 0.2, 0.4, 0.6, 0.8)
# Half-saturation points, as multiples of the channel's mean daily spend. The last is nearly linear.
SATURATION_MULTIPLES = (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 4.0, 16.0)

# A haircut is reported only if its confidence interval is at most this wide.
MAX_HAIRCUT_SPREAD = 0.25

_PARAMETERS_PER_CURVE = 3
_Z_CRITICAL = NormalDist().inv_cdf((1 + CONFIDENCE) / 2)
_SCHEMA = """channel string, carry_over double, half_saturation_spend double,
    max_daily_revenue double, daily_spend double, average_roas double, marginal_roas double,
    proposed_daily_spend double, haircut double, haircut_low double, haircut_high double,
    is_identified boolean, test_rmse double, linear_test_rmse double"""


@dataclass(frozen=True)
class _CurveShape:
    carry_over: float
    saturation_multiple: float


_CANDIDATE_SHAPES = [
    _CurveShape(rate, multiple)
    for rate in CARRY_OVER_RATES
    for multiple in SATURATION_MULTIPLES
]

# Maps each spend column with a measurable effect to the index of its shape in `_CANDIDATE_SHAPES`.
_ShapeSelection = Mapping[str, int]


def fit_curves(features_df: DataFrame, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Fit a response curve per channel on the training split of `regression.build_daily_features`.

    `average_roas` and `marginal_roas` are evaluated at the current mean `daily_spend`. `haircut` is
    the fraction of average ROAS lost by moving to the plan's share of the current budget; it is
    negative when spend decreases. `haircut_low` and `haircut_high` bound its confidence interval.
    If that interval is too wide, `is_identified` is false and `haircut` is null.

    Channels without a significant positive effect get no curve. The revenue attributed to all
    curves never exceeds actual revenue. Test RMSE is reported alongside the linear model's.
    """
    linear_model = SpendModel(features_df)
    plan = budget.validate_plan(plan)
    if linear_model.fit is None:
        return literal_table(features_df.sparkSession, [], _SCHEMA)
    mean_spend = {
        name: max(linear_model.moments.mean(name), 0.0)
        for name in spend_columns(features_df)
    }
    responses_df = _build_candidate_features(linear_model.frame, mean_spend)
    candidate_cols = [
        name for name in responses_df.columns if name not in ("date", "split")
    ]
    train_df = responses_df.filter("split = 'train'")
    moments = least_squares.moments(train_df, candidate_cols)
    eligible_cols = [
        name
        for name in mean_spend
        if linear_model.moments.variance(name) and mean_spend[name]
    ]
    while unstable_cols := _find_unstable_channels(
        train_df, selection := _stepwise_search(moments, {}, eligible_cols)
    ):
        eligible_cols = [name for name in eligible_cols if name not in unstable_cols]
    model = SpendModel(
        responses_df.select("date", "split", TARGET, *_model_terms(selection)),
        _model_terms(selection),
    )

    test_metrics = {
        "test_rmse": model.test_rmse(),
        "linear_test_rmse": linear_model.test_rmse(),
    }
    rows = []
    for name, spend in mean_spend.items():
        channel = name.removeprefix(SPEND_PREFIX)
        share = plan[channel].share_pct / 100 if channel in plan else 0.0
        proposed_spend = share * sum(mean_spend.values())
        row = {
            "channel": channel,
            "daily_spend": spend,
            "proposed_daily_spend": proposed_spend,
        }
        if name in selection:
            max_revenue = model.fit.coefficients[
                _response_column_name(name, selection[name])
            ]
            saturation_ci = _saturation_confidence_interval(moments, selection, name)
            row |= _compute_curve_metrics(
                _CANDIDATE_SHAPES[selection[name]],
                max_revenue,
                saturation_ci,
                spend,
                proposed_spend,
            )
        rows.append({"is_identified": False, **row, **test_metrics})
    return literal_table(features_df.sparkSession, rows, _SCHEMA)


def reallocate_with_curves(
    campaign_days: DataFrame, plan: Plan, curves: DataFrame
) -> DataFrame:
    """Reallocate the budget with identified `fit_curves` haircuts, adding each haircut's source."""
    fitted_haircuts = dict(
        curves.filter("is_identified").select("channel", "haircut").collect()
    )
    updated_plan = {
        c: replace(entry, haircut=fitted_haircuts.get(c, entry.haircut))
        for c, entry in plan.items()
    }
    source = when(col("channel").isin(*fitted_haircuts), "curve").otherwise("plan")
    projection = budget.build_projection(campaign_days, updated_plan)
    return budget.compute_reallocation(
        projection, "haircut", source.alias("haircut_source")
    )


def _compute_curve_metrics(
    shape: _CurveShape,
    max_revenue: float,
    saturation_ci: tuple[float, float],
    spend: float,
    proposed_spend: float,
) -> dict:
    def compute_haircut(multiple: float) -> float:
        denominator = proposed_spend + multiple * spend
        return (proposed_spend - spend) / denominator if denominator else -math.inf

    half_saturation = shape.saturation_multiple * spend
    low, high = sorted(map(compute_haircut, saturation_ci))
    is_identified = high - low <= MAX_HAIRCUT_SPREAD
    return {
        "carry_over": shape.carry_over,
        "half_saturation_spend": half_saturation,
        "max_daily_revenue": max_revenue,
        "average_roas": max_revenue / (spend + half_saturation),
        "marginal_roas": max_revenue * half_saturation / (spend + half_saturation) ** 2,
        "haircut": (
            compute_haircut(shape.saturation_multiple) if is_identified else None
        ),
        "haircut_low": low if math.isfinite(low) else None,
        "haircut_high": high,
        "is_identified": is_identified,
    }


def _response_column_name(spend_col: str, shape_idx: int) -> str:
    return f"response{shape_idx}_{spend_col}"


def _model_terms(selection: _ShapeSelection) -> list[str]:
    return [
        *CONTROLS,
        *[
            _response_column_name(spend_col, shape_idx)
            for spend_col, shape_idx in selection.items()
        ],
    ]


def _build_candidate_features(
    features_df: DataFrame, mean_spend: Mapping[str, float]
) -> DataFrame:
    """Return the controls and target, plus one response column per spend column and shape."""

    def compute_adstock(spend_col: str, carry_over: Column) -> Column:
        def add_day(acc: Column, day: Column) -> Column:
            weight = carry_over ** (col("trend") - day["trend"])
            amount = greatest(to_double(day[spend_col]), lit(0.0))
            return array(acc[0] + weight * amount, acc[1] + weight)

        # Normalise weights over the days present, so a missing day is not treated as zero spend.
        return aggregate(
            "days_so_far", lit([0.0, 0.0]), add_day, lambda acc: acc[0] / acc[1]
        )

    def compute_responses(spend_col: str) -> Column:
        half_saturations = lit(
            [multiple * mean_spend[spend_col] for multiple in SATURATION_MULTIPLES]
        )
        adstocks = transform(
            lit(list(CARRY_OVER_RATES)),
            lambda carry_over: compute_adstock(spend_col, carry_over),
        )
        return flatten(
            transform(
                adstocks,
                lambda x: transform(
                    half_saturations, lambda h: coalesce_zero(safe_divide(x, x + h))
                ),
            )
        )

    base_cols = ["date", "split", TARGET, *CONTROLS]
    responses_df = features_df.withColumn(
        "days_so_far",
        collect_list(struct("trend", *mean_spend)).over(Window.orderBy("trend")),
    ).select(
        *base_cols,
        *[compute_responses(spend_col).alias(spend_col) for spend_col in mean_spend],
    )
    response_exprs = [
        f"`{s}`[{i}] AS `{_response_column_name(s, i)}`"
        for s in mean_spend
        for i in range(len(_CANDIDATE_SHAPES))
    ]
    return scratch.checkpoint(responses_df).selectExpr(*base_cols, *response_exprs)


def _compute_bic(moments: least_squares.Moments, selection: _ShapeSelection) -> float:
    """Compute the Bayesian information criterion (BIC) of a shape selection.

    Return infinity if the selected curves are collinear or overparameterised, have a non-positive
    effect, or imply a negative baseline.
    """
    fit = moments.fit(TARGET, _model_terms(selection))
    max_revenues = {
        spend_col: fit.coefficients.get(_response_column_name(spend_col, idx), 0.0)
        for spend_col, idx in selection.items()
    }
    attributed_revenue = sum(
        max_revenues[s] / (1 + _CANDIDATE_SHAPES[idx].saturation_multiple)
        for s, idx in selection.items()
    )
    is_overfitted = (
        fit.is_collinear
        or len(_model_terms(selection)) + 2 * len(selection) >= moments.count - 1
    )
    if selection and (
        is_overfitted
        or min(max_revenues.values()) <= 0
        or attributed_revenue > moments.mean(TARGET)
    ):
        return math.inf
    unexplained_fraction = max(
        fit.residual_variance / (moments.variance(TARGET) or 1.0), 1e-12
    )
    complexity_penalty = (
        _PARAMETERS_PER_CURVE * len(selection) * math.log(moments.count)
    )
    return moments.count * math.log(unexplained_fraction) + complexity_penalty


def _stepwise_search(
    moments: least_squares.Moments, initial: _ShapeSelection, search_cols: list[str]
) -> _ShapeSelection:
    """Change, add or drop the shape of one of `search_cols` at a time until BIC stops improving."""
    best, best_bic, is_improving = initial, _compute_bic(moments, initial), True
    while is_improving:
        is_improving = False
        for spend_col in search_cols:
            other_shapes = {
                name: shape_idx for name, shape_idx in best.items() if name != spend_col
            }
            for candidate in [
                other_shapes,
                *(
                    {**other_shapes, spend_col: i}
                    for i in range(len(_CANDIDATE_SHAPES))
                ),
            ]:
                if (bic := _compute_bic(moments, candidate)) < best_bic - 1e-6:
                    best, best_bic, is_improving = candidate, bic, True
    return best


def _find_unstable_channels(
    train_df: DataFrame, selection: _ShapeSelection
) -> set[str]:
    """Return spend columns whose effect is not significantly positive on both odd and even days.

    Fitting each half separately detects effects driven by a single outlier day.
    """
    unstable_cols = set()
    for parity in (0, 1) if selection else ():
        fold_df = train_df.filter(col("trend") % 2 == parity)
        fit = least_squares.moments(fold_df, [*_model_terms(selection), TARGET]).fit(
            TARGET, _model_terms(selection)
        )
        variances = fit.residual_variance * fit.inverse_gram.diagonal()
        std_errors = dict(zip(fit.coefficients, variances**0.5))
        for spend_col, shape_idx in selection.items():
            term = _response_column_name(spend_col, shape_idx)
            if (
                term not in std_errors
                or fit.coefficients[term] <= _Z_CRITICAL * std_errors[term]
            ):
                unstable_cols.add(spend_col)
    return unstable_cols


def _saturation_confidence_interval(
    moments: least_squares.Moments, best: _ShapeSelection, spend_col: str
) -> tuple[float, float]:
    """Return the profile-likelihood interval of a channel's half-saturation multiple.

    The bounds extend to the first rejected multiple on each side.
    """
    max_bic = _compute_bic(moments, best) + _Z_CRITICAL**2
    other_cols = [name for name in best if name != spend_col]

    def is_accepted(multiple: float) -> bool:
        shape_indices = [
            idx
            for idx, shape in enumerate(_CANDIDATE_SHAPES)
            if shape.saturation_multiple == multiple
        ]
        initial = min(
            ({**best, spend_col: idx} for idx in shape_indices),
            key=lambda c: _compute_bic(moments, c),
        )
        return (
            _compute_bic(moments, _stepwise_search(moments, initial, other_cols))
            <= max_bic
        )

    accepted_indices = [
        idx
        for idx, multiple in enumerate(SATURATION_MULTIPLES)
        if is_accepted(multiple)
    ]
    bounds = (0.0, *SATURATION_MULTIPLES, math.inf)
    return bounds[accepted_indices[0]], bounds[accepted_indices[-1] + 2]
