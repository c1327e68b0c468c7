"""Sensitivity analysis for the study's four manually chosen thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from marginlens.functions.numbers import to_double, sum_money
from marginlens.operators import campaigns, margins, regression, trends


def promotions(campaign_days: DataFrame, multiplier: float) -> DataFrame:
    """Return the count and total revenue of days flagged as promotions."""
    days = trends.promo_days(campaign_days, multiplier)
    return _summarize_selection(days.filter("derived_flag = 1"), "total_daily_rev")


def outliers(orders: DataFrame, fence_iqrs: float) -> DataFrame:
    """Return the count and total margin of margin outliers. `orders` should be materialised."""
    fence = margins.compute_margin_fence(orders, fence_iqrs)
    return _summarize_selection(
        orders.filter(col("true_margin") > lit(fence)), "true_margin"
    )


def waste(campaign_totals: DataFrame, spend_quantile: float) -> DataFrame:
    """Return the count and total spend of campaigns flagged as wasteful."""
    flagged_df = campaigns.flag_waste(campaign_totals, spend_quantile)
    return _summarize_selection(flagged_df.filter("is_wasteful"), "total_spend")


def held_out_days(frame: DataFrame, train_fraction: float) -> DataFrame:
    """Return the count and total revenue of test days, and the spend model's RMSE on them."""
    model = regression.SpendModel(regression.split_by_time(frame, train_fraction))
    return _summarize_selection(
        model.frame.filter("split = 'test'"), regression.TARGET, model.test_rmse()
    )


def _summarize_selection(
    df: DataFrame, amount: Column | str, test_rmse: float | None = None
) -> DataFrame:
    return df.agg(
        count("*").alias("selected_count"),
        sum_money(amount).alias("selected_amount"),
        to_double(lit(test_rmse)).alias("test_rmse"),
    )
