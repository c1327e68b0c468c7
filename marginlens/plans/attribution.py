"""Queries that attribute orders using models other than the recorded session."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import attribution, markov, multi_touch
from marginlens.shop import Shop

_VISIT_COLUMNS = ("user_id", "session_ts", "channel")


def last_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its buyer's latest prior session, recovering broken session links."""
    shop = Shop.open(spark, data_dir)
    sessions = shop.sessions(*_VISIT_COLUMNS, "campaign_id")
    return attribution.attach_last_session(sessions, shop.orders, shop.crowding)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to the buyer's sessions in a 30-day lookback, linearly and by time decay."""
    shop = Shop.open(spark, data_dir)
    return multi_touch.attribute_orders(
        shop.sessions(*_VISIT_COLUMNS), shop.costed_orders, shop.crowding
    )


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which channels assist orders that convert through another channel."""
    shop = Shop.open(spark, data_dir)
    return attribution.assisted_conversions(
        shop.sessions(*_VISIT_COLUMNS), shop.costed_orders, shop.hot_users
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by their Markov chain removal effects."""
    shop = Shop.open(spark, data_dir)
    return markov.compute_removal_effects(
        markov.count_transitions(shop.outcomes(*_VISIT_COLUMNS), shop.crowding)
    )
