"""Queries that profile the inputs and reconcile the fact tables against them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marginlens.operators import (
    campaigns,
    facts,
    margins,
    profiling,
    reconciliation,
    regression,
    thresholds,
)
from marginlens.operators.assembly import union_with_labels, union_by_name
from marginlens.operators.cleaning import CAMPAIGN_DAY_KEYS
from marginlens.session import concurrently
from marginlens.shop import Shop
from marginlens.sources import schemas, scratch


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the seven raw inputs."""
    shop = Shop.open(spark, data_dir)
    tables = [feed.table for feed in schemas.FEEDS.values()]
    return union_with_labels(
        "table_name", {t: profiling.column_profile(shop.raw(t)) for t in tables}
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the raw inputs and the rows that cleaning removes."""
    shop = Shop.open(spark, data_dir)
    dedup_keys = {
        "web_sessions": ["session_id"],
        "shop_orders": ["order_id"],
        "order_items": [],
        "campaigns": [],
        "ad_spend": CAMPAIGN_DAY_KEYS,
    }
    audits = {
        t: profiling.audit_duplicates(shop.raw(t), keys)
        for t, keys in dedup_keys.items()
    }
    return union_with_labels("table_name", audits)


def channel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw channel value with its frequency and normalized form."""
    shop = Shop.open(spark, data_dir)
    tables = ["web_sessions", "campaigns", "ad_spend"]
    return union_with_labels(
        "table_name", {t: profiling.count_channel_values(shop.raw(t)) for t in tables}
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and missing days of each dated input and each spend model split."""
    shop = Shop.open(spark, data_dir)
    dates_df = regression.build_daily_features(shop.spend, shop.orders).select(
        "date", "split"
    )
    dates_df = scratch.checkpoint(dates_df)
    datasets = {
        "sessions": (shop.sessions("session_ts"), "session_ts"),
        "orders": (shop.orders, "order_ts"),
        "ad_spend": (shop.spend, "date"),
        "regression": (dates_df, "date"),
        "train": (dates_df.filter("split = 'train'"), "date"),
        "test": (dates_df.filter("split = 'test'"), "date"),
    }
    return union_with_labels(
        "dataset", {n: profiling.profile_date_coverage(*d) for n, d in datasets.items()}
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile session and order arrival delays, to decide how long to wait before closing a day."""
    shop = Shop.open(spark, data_dir)
    event_cols = {
        "web_sessions": ("session_id", "session_ts"),
        "shop_orders": ("order_id", "order_ts"),
    }
    delays = {
        name: profiling.profile_arrival_delay(shop.raw(name), *cols)
        for name, cols in event_cols.items()
    }
    return union_with_labels("table_name", delays)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key in the raw inputs for null or orphaned values."""
    shop = Shop.open(spark, data_dir)
    foreign_keys = [
        ("web_sessions", "user_id", "shop_users"),
        ("web_sessions", "campaign_id", "campaigns"),
        ("shop_orders", "session_id", "web_sessions"),
        ("shop_orders", "user_id", "shop_users"),
        ("order_items", "order_id", "shop_orders"),
        ("order_items", "product_id", "products"),
        ("ad_spend", "campaign_id", "campaigns"),
    ]
    checks = {
        f"{child}.{key}": profiling.check_referential_integrity(
            shop.raw(child), shop.raw(parent), key
        )
        for child, key, parent in foreign_keys
    }
    return union_with_labels("link", checks)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for margins and all campaign-day measures."""
    shop = Shop.open(spark, data_dir)
    shop = shop.with_orders(scratch.stage(shop.costed_orders))
    session_orders = facts.attach_orders(
        shop.sessions().select("session_id"), shop.costed_orders, shop.hot_sessions
    )
    measure_cols = [
        c
        for c in shop.campaign_days.columns
        if c not in (*CAMPAIGN_DAY_KEYS, "channel")
    ]
    datasets = {
        "order_margins": (shop.costed_orders, ["true_margin", "contribution_margin"]),
        "fact_sessions": (session_orders, ["true_margin"]),
        "fact_campaign_daily": (shop.campaign_days, measure_cols),
    }
    actions = {
        name: partial(profiling.describe, *dataset)
        for name, dataset in datasets.items()
    }
    return union_with_labels("dataset", concurrently(spark, actions))


def approx_margin_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate margin quartiles, the resulting outlier fence and the orders above it."""
    return margins.approximate_fence(Shop.open(spark, data_dir).costed_orders)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order amounts with each other and with line items, returning one summary row."""
    shop = Shop.open(spark, data_dir)
    return reconciliation.summarize_order_checks(shop.orders, shop.lines)


def order_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with mismatched amounts, to be corrected in the source system."""
    shop = Shop.open(spark, data_dir)
    return reconciliation.find_amount_mismatches(shop.orders, shop.raw("order_items"))


def fact_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margin control totals and quality flags for the orders and the three fact tables."""
    shop = Shop.open(spark, data_dir)
    orders, _ = margins.flag_margin_outliers(shop.costed_orders)
    shop = shop.with_orders(orders)
    campaign_daily = scratch.stage(shop.campaign_sales)
    return reconciliation.compute_control_totals(
        orders,
        shop.visitor_outcomes(),
        campaign_daily,
        facts.build_channel_daily(campaign_daily),
    )


def attribution_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where orders, revenue and margin drop out between the orders and channel reports."""
    shop = Shop.open(spark, data_dir)
    sessions = shop.buying_sessions(*facts.ATTRIBUTION_COLUMNS)
    return reconciliation.compute_attribution_leakage(
        shop.costed_orders, sessions, shop.spend
    )


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    promo_multipliers: tuple[float, ...] = (1.25, 1.5, 2),
    outlier_fences: tuple[float, ...] = (1.5, 3, 6),
    waste_quantiles: tuple[float, ...] = (0.5, 0.75, 0.9),
    train_fractions: tuple[float, ...] = (0.7, 0.8, 0.9),
) -> DataFrame:
    """Measure how thresholds affect promotion days, outliers, wasted spend and model error."""
    shop = Shop.open(spark, data_dir)
    shop = shop.with_orders(scratch.stage(shop.costed_orders))
    orders = shop.costed_orders
    campaign_daily = scratch.stage(shop.campaign_sales)
    features_df = scratch.checkpoint(
        regression.build_daily_features(campaign_daily, orders)
    )
    sweeps = {
        "promo_multiplier": (
            partial(thresholds.promotions, campaign_daily),
            promo_multipliers,
        ),
        "outlier_fence": (partial(thresholds.outliers, orders), outlier_fences),
        "waste_quantile": (
            partial(thresholds.waste, campaigns.aggregate_campaigns(campaign_daily)),
            waste_quantiles,
        ),
        "train_fraction": (
            partial(thresholds.held_out_days, features_df),
            train_fractions,
        ),
    }
    actions = {
        (setting, float(value)): partial(evaluate, value)
        for setting, (evaluate, values) in sweeps.items()
        for value in values
    }
    return union_by_name(
        result_df.select(
            lit(setting).alias("setting"), lit(value).alias("setting_value"), "*"
        )
        for (setting, value), result_df in concurrently(spark, actions).items()
    )
