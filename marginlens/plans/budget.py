"""Queries that plan next month's budget."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.jobs.study import run_study
from marginlens.operators import budget, budget_optimum, regression, response_curves
from marginlens.operators.budget import DEFAULT_PLAN, Plan
from marginlens.shop import Shop
from marginlens.sources.scratch import resolve_output_dir


def monthly_budget_plan(
    spark: SparkSession, data_dir: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Allocate next month's budget across channels according to `plan`, and project revenue."""
    return budget.compute_reallocation(_project_budget(spark, data_dir, plan))


def learned_budget_plan(
    spark: SparkSession, data_dir: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Build the monthly plan, using haircuts from the fitted response curves where identified."""
    shop = Shop.open(spark, data_dir)
    features_df = regression.build_daily_features(
        shop.spend, shop.orders, sorted({*regression.CHANNELS, *plan})
    )
    curves = response_curves.fit_curves(features_df, plan)
    return response_curves.reallocate_with_curves(shop.campaign_sales, plan, curves)


def budget_scenarios(
    spark: SparkSession, data_dir: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Project base, best and worst case revenue and margin against the baseline month."""
    return budget.project_scenarios(_project_budget(spark, data_dir, plan))


def budget_constraint_check(
    spark: SparkSession, data_dir: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Check the plan for violations of its share limits or spend bounds."""
    return budget.check_constraints(_project_budget(spark, data_dir, plan))


def budget_sensitivity(
    spark: SparkSession, data_dir: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Compute projected revenue's sensitivity to a channel's lower conversion or higher CPC."""
    return budget.compute_sensitivity(_project_budget(spark, data_dir, plan))


def channel_budget_optimum(
    spark: SparkSession, data_dir: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Find the channel shares that maximise margin within the plan's share limits."""
    return budget_optimum.optimize_channel_shares(
        _project_budget(spark, data_dir, plan)
    )


def campaign_budget_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monthly spend per campaign that maximises margin under diminishing returns."""
    return budget_optimum.optimize_campaign_spend(
        Shop.open(spark, data_dir).campaign_sales
    )


def marketing_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Write the fact tables, main reports and budget plan, and return the decision per channel."""
    return run_study(spark, data_dir, resolve_output_dir(spark, output_dir), plan)


def _project_budget(spark: SparkSession, data_dir: str, plan: Plan) -> DataFrame:
    return budget.build_projection(Shop.open(spark, data_dir).campaign_sales, plan)
