"""Queries that clean the inputs and build the fact tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginlens.functions.numbers import total
from marginlens.jobs import dashboard
from marginlens.jobs.increments import LAST_CLOSE_DATE
from marginlens.jobs.publish import Publication, fact_figures
from marginlens.operators import cleaning, facts, margins
from marginlens.shop import Shop
from marginlens.sources import schemas
from marginlens.sources.scratch import resolve_output_dir
from marginlens.sources.stored import new_run_id, publish_table

log = logging.getLogger(__name__)


def clean_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sessions deduplicated by first delivery, with nulls filled and labels standardised."""
    return _publish_clean_table(
        Shop.open(spark, data_dir).sessions(), output_dir, "clean_sessions"
    )


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish orders deduplicated by first delivery, with net amounts above gross flagged."""
    orders = Shop.open(spark, data_dir).orders
    return _publish_clean_table(
        orders, output_dir, "clean_orders", flagged=total("net_gt_gross_flag")
    )


def clean_ad_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated daily spend report, with standardised channels."""
    return _publish_clean_table(
        Shop.open(spark, data_dir).spend, output_dir, "clean_ad_spend"
    )


def costed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its unit cost, category, cost and revenue."""
    return Shop.open(spark, data_dir).lines


def order_margins(
    spark: SparkSession, data_dir: str, fence_iqrs: float = margins.FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Return each order's product cost and margins, with high-margin outliers flagged."""
    orders = Shop.open(spark, data_dir).costed_orders.select(
        *schemas.ORDERS,
        "total_product_cost",
        "true_margin",
        "contribution_margin",
        "net_gt_gross_flag",
    )
    flagged_df, fence = margins.flag_margin_outliers(orders, fence_iqrs)
    outlier_count = flagged_df.filter("margin_outlier_flag = 1").count()
    log.info("%d orders have a margin above the fence of %s", outlier_count, fence)
    return flagged_df


def fact_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each session with its orders, margins, user profile and new-user flag."""
    return _publish_fact_table(
        Shop.open(spark, data_dir).fact_sessions, output_dir, "fact_sessions"
    )


def fact_sessions_preview(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the first `size` rows of the session fact table in export order."""
    shop = Shop.open(spark, data_dir)
    sessions = shop.sessions("user_id", "session_ts", "channel")
    return facts.preview_session_fact(sessions, shop.costed_orders, size).select(
        "place",
        "session_id",
        "user_id",
        "session_ts",
        "channel",
        "order_id",
        "gross_amount",
        "true_margin",
        "is_new_user",
    )


def fact_campaign_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each campaign-day's spend, last-touch sessions, sales and efficiency ratios."""
    return _publish_fact_table(
        Shop.open(spark, data_dir).campaign_days, output_dir, "fact_campaign_daily"
    )


def fact_channel_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiplier: float = facts.PROMO_MULTIPLIER,
) -> DataFrame:
    """Publish daily channel totals, with promotions inferred from revenue spikes."""
    channel_days = facts.build_channel_daily(
        Shop.open(spark, data_dir).campaign_sales, multiplier=multiplier
    )
    return _publish_fact_table(channel_days, output_dir, "fact_channel_daily")


def fact_channel_daily_declared_promo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily channel totals as CSV, with the promotions declared in the spend report."""
    channel_days = facts.build_channel_daily(
        Shop.open(spark, data_dir).campaign_sales, promo="declared"
    )
    return _publish_fact_table(
        channel_days, output_dir, "fact_channel_daily_declared_promo", "csv"
    )


def publish_fact_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three fact tables in two passes, and return their monthly control totals.

    The first pass stops after the large session fact table. The second resumes the same run,
    reuses that table and adds the daily ones.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    run_id = new_run_id()
    for stop_after in ("fact_sessions", None):
        Publication(spark, output_dir).publish(
            Shop.open(spark, data_dir), run_id, stop_after
        )
    return Publication(spark, output_dir).monthly_totals()


def dashboard_from_stored_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    close: date = LAST_CLOSE_DATE,
) -> DataFrame:
    """Publish facts and reports as of `close`, then from all data, and return dashboard metrics."""
    shop = Shop.open(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    for snapshot in (shop.delivered(col("loaded_on") <= close), shop):
        Publication(spark, output_dir).publish(snapshot)
        dashboard.refresh_dashboard(spark, output_dir, output_dir)
    return dashboard.read_headline_metrics(spark, output_dir)


def _publish_clean_table(
    rows: DataFrame, output_dir: str | None, name: str, **figures
) -> DataFrame:
    location = resolve_output_dir(rows.sparkSession, output_dir)
    figures["repeats_removed"] = cleaning.count_duplicates_removed()
    return publish_table(rows, location, name, figures=figures).drop("delivery_count")


def _publish_fact_table(
    rows: DataFrame, output_dir: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    location = resolve_output_dir(rows.sparkSession, output_dir)
    return publish_table(rows, location, name, file_format, fact_figures(name))
