"""Queries on product categories and individual orders."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import baskets, merchandise
from marginlens.shop import Shop


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product categories by revenue and margin."""
    return merchandise.category_performance(Shop.open(spark, data_dir).lines)


def channel_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and margin by channel and product category."""
    shop = Shop.open(spark, data_dir)
    sessions = shop.buying_sessions("channel")
    return merchandise.channel_category_margin(shop.lines, shop.orders, sessions)


def top_margin_orders(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the orders with the highest margin after discounts."""
    return merchandise.top_margin_orders(Shop.open(spark, data_dir).costed_orders, size)


def top_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of the highest-margin order, to check that it is a real purchase."""
    shop = Shop.open(spark, data_dir)
    return merchandise.top_order_lines(shop.costed_orders, shop.lines)


def order_lookup(
    spark: SparkSession, data_dir: str, order_id: str = "O0000000042"
) -> DataFrame:
    """Return one order's header and its line items with costs."""
    shop = Shop.open(spark, data_dir)
    return merchandise.order_lookup(shop.orders, shop.lines, order_id)


def product_bundles(
    spark: SparkSession, data_dir: str, min_orders: int = baskets.MIN_PAIR_ORDERS
) -> DataFrame:
    """Find product pairs frequently bought together in each channel, with each pair's earnings."""
    shop = Shop.open(spark, data_dir)
    return baskets.find_frequent_product_pairs(
        shop.lines, shop.orders, shop.buying_sessions("channel"), min_orders
    )
