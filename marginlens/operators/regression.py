"""Linear regression of daily revenue on channel spend, with calendar controls.

Attribution assigns orders to campaigns. This model instead estimates how revenue varies with
spend, so it also captures channels that assist conversions. It measures correlation, not causation.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    kurtosis,
    lag,
    lit,
    row_number,
    skewness,
    sqrt,
    substr,
    to_date,
    var_pop,
    weekday,
    when,
)

from marginlens.functions import distributions, kpis
from marginlens.functions.dates import days_since_first
from marginlens.functions.labels import format_label, significance
from marginlens.functions.numbers import (
    to_double,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from marginlens.operators import least_squares
from marginlens.operators.assembly import union_by_name
from marginlens.operators.facts import aggregate_campaign_days, drop_null_channels
from marginlens.session import concurrently
from marginlens.sources import scratch
from marginlens.sources.tables import literal_table

# Model features: spend for each of these channels, plus the control variables.
CHANNELS = ("email", "organic", "paid_social", "referral", "search")
CONTROLS = ("day_of_week", "trend", "promo_flag")

TARGET = "daily_revenue"
SPEND_PREFIX = "spend_"

# Fraction of days used for training, in chronological order.
TRAIN_FRACTION = 0.8

CONFIDENCE = 0.95
P_VALUE_DIGITS = 6


def split_by_time(
    daily_df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add a chronological train/test `split` column. Expects one row per `date`."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"train_fraction must lie between 0 and 1, not {train_fraction}"
        )
    train_days = count("*").over(Window.partitionBy()) * lit(
        Decimal(str(train_fraction))
    )
    is_train = row_number().over(Window.orderBy("date")) <= train_days
    return daily_df.withColumn("split", when(is_train, "train").otherwise("test"))


def build_daily_features(
    spend: DataFrame,
    orders: DataFrame,
    channels: Sequence[str] = CHANNELS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return the features, target and split for each date with channel spend.

    Revenue covers all orders, grouped by order date. The promotion flag comes from the source
    data, since a flag derived from revenue would leak the target.
    """
    sales = orders.select(to_date("order_ts").alias("date"), "gross_amount")
    spend_aggs = {
        SPEND_PREFIX + channel: sum_money(when(col("channel") == channel, col("spend")))
        for channel in channels
    }
    daily_df = (
        union_by_name([spend, sales])
        .groupBy("date")
        .agg(
            *[amount.alias(name) for name, amount in spend_aggs.items()],
            coalesce_zero(F.max("promo_flag")).alias("promo_flag"),
            sum_money("gross_amount").alias(TARGET),
            count("channel").alias("rows_with_channel"),
        )
        .filter("rows_with_channel > 0")
    )
    calendar_cols = [
        weekday("date").alias("day_of_week"),
        days_since_first("date").alias("trend"),
    ]
    return split_by_time(
        daily_df.select("date", *spend_aggs, "promo_flag", *calendar_cols, TARGET),
        train_fraction,
    )


def spend_columns(daily_df: DataFrame) -> list[str]:
    return [name for name in daily_df.columns if name.startswith(SPEND_PREFIX)]


class SpendModel:
    """An OLS model and its reports, fitted to the training split of `build_daily_features`."""

    def __init__(self, daily_df: DataFrame, features: Sequence[str] | None = None):
        """Fit the model. `features` defaults to all spend columns plus the controls."""
        features = (
            [*spend_columns(daily_df), *CONTROLS] if features is None else features
        )
        self.frame = scratch.checkpoint(daily_df)
        self.moments = least_squares.moments(self._days("train"), [*features, TARGET])
        self.fit = self.moments.fit(TARGET, features) if self.moments.count else None

    def coefficients(self) -> DataFrame:
        """Return each term's coefficient, standard error, t-test and confidence interval.

        Only the coefficients are populated if the fit is degenerate.
        """
        estimates = self.fit.coefficients if self.fit else {}
        rows = [
            {"term": term, "coefficient": value} for term, value in estimates.items()
        ]
        if self.supports_inference:
            residual_variance = self._residuals.sse / self._df_resid
            t_critical = distributions.t_critical(CONFIDENCE, self._df_resid)
            for row, unscaled_variance in zip(rows, self.fit.inverse_gram.diagonal()):
                estimate = row["coefficient"]
                std_error = math.sqrt(residual_variance * unscaled_variance)
                row.update(
                    std_error=std_error,
                    t_value=estimate / std_error,
                    p_value=_round_p_value(
                        distributions.t_two_sided(estimate / std_error, self._df_resid)
                    ),
                    ci_low=estimate - t_critical * std_error,
                    ci_high=estimate + t_critical * std_error,
                )
        return self._table(
            rows,
            "term string, coefficient double, std_error double, t_value double, p_value double,"
            " ci_low double, ci_high double",
        )

    def marginal_effects(self) -> DataFrame:
        """Return spend, promotion and trend effects with display labels and significance stars."""
        return (
            self.coefficients()
            .filter(
                _channel_from_term().isNotNull()
                | col("term").isin("promo_flag", "trend")
            )
            .select(
                "term",
                coalesce(format_label(_channel_from_term()), "term").alias("label"),
                "coefficient",
                "p_value",
                significance("p_value").alias("significance"),
            )
        )

    def fit_stats(self) -> DataFrame:
        """Return goodness-of-fit statistics for the training split."""
        n = self.moments.count
        stats = {"n_obs": n}
        if self.supports_inference:
            n_terms = len(self.fit.coefficients)
            r2 = self._train_r2
            log_likelihood = (
                -n / 2 * (math.log(2 * math.pi * self._residuals.sse / n) + 1)
            )
            stats.update(
                df_model=n_terms - 1,
                df_resid=self._df_resid,
                r2=r2,
                adj_r2=1 - (1 - r2) * (n - 1) / self._df_resid,
                log_likelihood=log_likelihood,
                aic=2 * n_terms - 2 * log_likelihood,
                bic=n_terms * math.log(n) - 2 * log_likelihood,
            )
            if n_terms > 1:
                explained_to_residual = max(self._sst / self._residuals.sse - 1, 0.0)
                f_stat = explained_to_residual * self._df_resid / (n_terms - 1)
                p_value = distributions.f_upper_tail(
                    f_stat, n_terms - 1, self._df_resid
                )
                stats.update(f_stat=f_stat, f_p_value=_round_p_value(p_value))
        return self._table(
            [stats],
            "n_obs bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double,"
            " f_stat double, f_p_value double, log_likelihood double, aic double, bic double",
        )

    def diagnostics(self) -> DataFrame:
        """Test training residuals for autocorrelation and normality; add the condition number."""
        stats = {}
        if self.supports_inference:
            residuals = self._residuals
            normality_args = (self.moments.count, residuals.skew, residuals.kurtosis)
            stats.update(
                durbin_watson=residuals.squared_steps / residuals.sse,
                resid_skew=residuals.skew,
                resid_kurtosis=residuals.kurtosis,
                jarque_bera=distributions.jarque_bera(*normality_args),
                omnibus=distributions.omnibus(*normality_args),
                condition_number=self.fit.condition_number,
            )
            for test in ("jarque_bera", "omnibus"):
                if stats[test] is not None:
                    p_value = distributions.chi_square_2_upper_tail(stats[test])
                    stats[f"{test}_p"] = _round_p_value(p_value)
        return self._table(
            [stats],
            "durbin_watson double, resid_skew double, resid_kurtosis double, jarque_bera double,"
            " jarque_bera_p double, omnibus double, omnibus_p double, condition_number double",
        )

    def collinearity(self) -> DataFrame:
        """Return each feature's variance inflation factor (VIF) and its most correlated feature.

        A VIF above about 5 means the feature's effect cannot be separated from the others.
        The VIF is null if the features are perfectly collinear.
        """
        features = list(self.fit.coefficients)[1:] if self.fit else []
        rows = []
        for index, term in enumerate(features, start=1):
            row = {"term": term}
            if not self.fit.is_collinear:
                sum_of_squares = self.moments.count * self.moments.variance(term)
                row["inflation_factor"] = (
                    self.fit.inverse_gram[index, index] * sum_of_squares
                )
            if correlations := {
                c: self.moments.correlation(term, c) for c in features if c != term
            }:
                most_correlated = max(
                    correlations.items(), key=lambda item: abs(item[1])
                )
                row["closest_term"], row["correlation"] = most_correlated
            rows.append(row)
        return self._table(
            rows,
            "term string, inflation_factor double, closest_term string, correlation double",
        )

    def scores(self, split: str = "test") -> DataFrame:
        """Return actual revenue, predicted revenue and the residual for each day in `split`."""
        predicted = self.fit.prediction() if self.fit else to_double(lit(None))
        return self._days(split).select(
            "date",
            TARGET,
            predicted.alias("predicted_revenue"),
            (to_double(TARGET) - predicted).alias("residual"),
        )

    def holdout_metrics(self) -> DataFrame:
        """Return error metrics for the test split. Test R-squared is relative to the test mean."""
        revenue_varies = F.min(TARGET) < F.max(TARGET)
        test_r2 = 1 - safe_divide(
            _mean_squared_error(), when(revenue_varies, var_pop(to_double(TARGET)))
        )
        return self.scores().agg(
            lit(self.moments.count).cast("bigint").alias("train_days"),
            count("*").alias("test_days"),
            to_double(lit(self._train_r2 if self.supports_inference else None)).alias(
                "train_r2"
            ),
            test_r2.alias("test_r2"),
            sqrt(_mean_squared_error()).alias("rmse"),
            avg(F.abs("residual")).alias("mae"),
        )

    def prediction_reach(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction interval half-width for a single day with the given features."""
        variance = (
            self._residuals.sse / self._df_resid * (1 + self.fit.leverage(features))
        )
        return distributions.t_critical(CONFIDENCE, self._df_resid) * sqrt(variance)

    def test_rmse(self) -> float | None:
        return self.scores().agg(sqrt(_mean_squared_error())).first()[0]

    @cached_property
    def _residuals(self) -> Row:
        residual_diff = col("residual") - lag("residual").over(Window.orderBy("date"))
        return (
            self.scores("train")
            .withColumn("step", residual_diff)
            .agg(
                F.sum(col("residual") ** 2).alias("sse"),
                F.sum(col("step") ** 2).alias("squared_steps"),
                skewness("residual").alias("skew"),
                (kurtosis("residual") + 3).alias("kurtosis"),
            )
            .first()
        )

    @property
    def supports_inference(self) -> bool:
        """False if there is no training data, terms are collinear, or the fit is (near) exact."""
        if self.fit is None or self.fit.is_collinear or self._df_resid == 0:
            return False
        uncentered_sst = self._sst + self.moments.count * self.moments.mean(TARGET) ** 2
        return self._residuals.sse > 1e-22 * uncentered_sst

    @property
    def _df_resid(self) -> int:
        return self.moments.count - len(self.fit.coefficients)

    @property
    def _sst(self) -> float:
        return self.moments.count * self.moments.variance(TARGET)

    @property
    def _train_r2(self) -> float:
        return (
            1 - self._residuals.sse / self._sst
            if len(self.fit.coefficients) > 1
            else 0.0
        )

    def _days(self, split: str) -> DataFrame:
        return self.frame.filter(col("split") == split)

    def _table(self, rows: list[dict], schema: str) -> DataFrame:
        return literal_table(self.frame.sparkSession, rows, schema)


def _mean_squared_error() -> Column:
    return avg(col("residual") ** 2)


def _round_p_value(p_value: float) -> float:
    return round(p_value, P_VALUE_DIGITS)


def _channel_from_term() -> Column:
    """Extract the channel name from a spend `term`. Returns null for other terms."""
    term = col("term")
    return when(term.startswith(SPEND_PREFIX), substr(term, lit(len(SPEND_PREFIX) + 1)))


def channel_effects(coefficients: DataFrame) -> DataFrame:
    """Return `channel, coefficient`: the marginal revenue per unit of spend."""
    return coefficients.select(
        _channel_from_term().alias("channel"), "coefficient"
    ).dropna()


def estimate_lagged_effects(daily_df: DataFrame, max_lag: int = 3) -> DataFrame:
    """Estimate each channel's spend effect at lags of 0 to `max_lag` days.

    A day is used only if the preceding `max_lag` calendar days are all present. Constant features
    have effect 0. All estimates are null if features are collinear or there is no training data.
    """
    date_window = Window.orderBy("date")
    lags = range(max_lag + 1)
    spend_cols = spend_columns(daily_df)
    lag_cols = {
        f"lag{k}_{name}": lag(name, k).over(date_window)
        for name in spend_cols
        for k in lags
    }
    lag_span_days = datediff("date", lag("date", max_lag).over(date_window))
    lagged_df = daily_df.withColumns(
        {**lag_cols, "is_usable": lag_span_days == max_lag}
    ).filter("is_usable")
    model = SpendModel(lagged_df, [*lag_cols, *CONTROLS])

    rows = [{"channel": name.removeprefix(SPEND_PREFIX)} for name in spend_cols]
    effect_names = [f"effect_lag{k}" for k in lags]
    if model.fit and not model.fit.is_collinear:
        test_rmse = model.test_rmse()
        for row, name in zip(rows, spend_cols):
            effects = [model.fit.coefficients.get(f"lag{k}_{name}", 0.0) for k in lags]
            row.update(
                zip(effect_names, effects),
                total_effect=sum(effects),
                test_rmse=test_rmse,
            )
    metrics_ddl = ", ".join(
        f"{name} double" for name in [*effect_names, "total_effect", "test_rmse"]
    )
    return literal_table(daily_df.sparkSession, rows, f"channel string, {metrics_ddl}")


def backtest(daily_df: DataFrame, folds: int = 4, horizon_days: int = 28) -> DataFrame:
    """Run an expanding-window backtest on the latest periods and return holdout metrics by fold."""
    daily_df = scratch.checkpoint(daily_df)
    last_day = lit(daily_df.agg(F.max("date")).first()[0]).cast("date")

    def evaluate_fold(periods_back: int) -> DataFrame:
        end = date_sub(last_day, periods_back * horizon_days)
        start = date_sub(end, horizon_days - 1)
        split = when(col("date") < start, "train").otherwise("test")
        model = SpendModel(
            daily_df.filter(col("date") <= end).withColumn("split", split)
        )
        return model.holdout_metrics().select(
            start.alias("test_from"), end.alias("test_to"), "*"
        )

    results = concurrently(
        daily_df.sparkSession, {str(n): partial(evaluate_fold, n) for n in range(folds)}
    )
    return union_by_name(results.values()).filter("train_days > 0 AND test_days > 0")


def compare_attribution_to_model(
    campaign_days: DataFrame, model: SpendModel
) -> DataFrame:
    """Compare last-touch revenue with modeled revenue (coefficient * total spend) per channel."""
    model_revenue = col("coefficient") * to_double("total_spend")
    return (
        aggregate_campaign_days(drop_null_channels(campaign_days), "channel")
        .join(channel_effects(model.coefficients()), "channel", "left")
        .select(
            "channel",
            col("total_spend").alias("spend"),
            col("total_revenue").alias("attributed_revenue"),
            kpis.roas(),
            "coefficient",
            model_revenue.alias("model_revenue"),
            (to_double("total_revenue") - model_revenue).alias("revenue_gap"),
        )
    )
