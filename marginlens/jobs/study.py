"""End-to-end analysis job: builds fact tables, reports, the spend model and the budget plan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import (
    audiences,
    budget,
    campaigns,
    channels,
    facts,
    merchandise,
    reconciliation,
    regression,
    trends,
)
from marginlens.session import concurrently
from marginlens.shop import Shop
from marginlens.sources import scratch
from marginlens.sources.stored import Run


@scratch.scope()
def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    plan: budget.Plan = budget.DEFAULT_PLAN,
    file_format: str = "parquet",
) -> DataFrame:
    """Write all fact tables and reports to `output_dir` and return the decision per channel.

    Sessions and orders are cleaned once. Downstream reports read the persisted facts, and the
    decisions read the persisted reports, so all outputs are consistent. The outputs are published
    together, replacing any previous run.
    """
    shop = Shop.open(spark, input_dir)
    shop = shop.with_orders(scratch.stage(shop.costed_orders))
    output = Run(spark, output_dir, file_format)
    concurrently(
        spark,
        {
            "advertising": partial(_write_advertising_reports, shop, plan, output),
            "orders": partial(_write_order_reports, shop, output),
            "model": partial(_write_model_reports, shop, output),
        },
    )
    decisions = budget.recommend_channel_actions(
        output["monthly_budget_plan"],
        output["channel_true_cac"],
        regression.channel_effects(output["spend_regression"]),
        output["wasteful_campaigns"],
    )
    output.write("channel_decisions", decisions)
    output.publish()
    return output["channel_decisions"]


def _write_advertising_reports(shop: Shop, plan: budget.Plan, output: Run) -> None:
    outcomes = facts.fact_to_outcomes(
        output.write_for_reuse("fact_sessions", shop.fact_sessions)
    )
    attribution = facts.aggregate_campaign_attribution(outcomes)
    daily_df = output.write_for_reuse(
        "fact_campaign_daily", facts.build_campaign_daily(shop.spend, attribution)
    )
    projection = budget.build_projection(daily_df, plan)
    campaign_totals = campaigns.aggregate_campaigns(daily_df)
    output.write_all(
        fact_channel_daily_declared_promo=lambda: facts.build_channel_daily(
            daily_df, promo="declared"
        ),
        channel_profitability=lambda: channels.compute_profitability(daily_df),
        channel_true_cac=lambda: channels.compute_true_cac(
            daily_df, outcomes.filter("is_new_user = 1")
        ),
        weekly_kpis=lambda: trends.weekly_kpis(daily_df),
        wasteful_campaigns=lambda: campaigns.filter_wasteful_campaigns(
            campaigns.flag_waste(campaign_totals)
        ),
        new_vs_returning=lambda: audiences.new_vs_returning(outcomes),
        monthly_budget_plan=lambda: budget.compute_reallocation(projection),
        budget_scenarios=lambda: budget.project_scenarios(projection),
    )


def _write_order_reports(shop: Shop, output: Run) -> None:
    orders = shop.costed_orders
    users = shop.raw("shop_users")
    output.write_all(
        order_reconciliation=lambda: reconciliation.summarize_order_checks(
            orders, shop.lines
        ),
        city_tier_performance=lambda: audiences.compute_buyer_performance(
            orders, users, "city_tier"
        ),
        segment_performance=lambda: audiences.compute_buyer_performance(
            orders, users, "segment"
        ),
        category_performance=lambda: merchandise.category_performance(shop.lines),
    )


def _write_model_reports(shop: Shop, output: Run) -> None:
    model = regression.SpendModel(
        regression.build_daily_features(shop.spend, shop.costed_orders)
    )
    output.write("spend_regression", model.coefficients())
    output.write("regression_holdout_metrics", model.holdout_metrics())
