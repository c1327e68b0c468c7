"""Customer recency, frequency and margin (RFM) scores for campaign targeting."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, min_by, struct, to_date

from marginlens.functions.numbers import to_indicator, to_money, sum_money
from marginlens.operators.cleaning import UNKNOWN_USER
from marginlens.operators.quantiles import exact_quantiles
from marginlens.sources import scratch

GRADES = 5


def compute_value_scores(
    orders: DataFrame, lines: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute totals, RFM scores and top category for each known buyer with a timestamped order.

    Scores range from 1 to `GRADES` based on the fraction of buyers ranked strictly lower, so ties
    get the same score. Recency is relative to the latest order date across all buyers.
    """
    orders = orders.filter(
        (col("user_id") != UNKNOWN_USER) & col("order_ts").isNotNull()
    )
    buyers = scratch.stage(
        orders.groupBy("user_id").agg(
            count("*").alias("order_count"),
            sum_money("gross_amount").alias("total_revenue"),
            sum_money("true_margin").alias("total_margin"),
            F.max(to_date("order_ts")).alias("last_order"),
        )
    )
    buyer_count, last_order_date = buyers.agg(count("*"), F.max("last_order")).first()
    buyers = buyers.withColumn(
        "recency_days", datediff(lit(last_order_date), "last_order")
    )
    scored = _with_scores(buyers.drop("last_order"), buyer_count)
    return (
        scored.join(users, "user_id", "left")
        .join(_get_top_categories(orders, lines), "user_id", "left")
        .select("user_id", "segment", "city_tier", *scored.columns[1:], "top_category")
    )


def _with_scores(buyers: DataFrame, buyer_count: int) -> DataFrame:
    """Add RFM scores by comparing each metric with quantile thresholds, avoiding a global sort."""
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "margin_score": col("total_margin"),
    }
    # Each boundary is halfway between the last rank of one bucket and the first rank of the next.
    boundary_ranks = [
        -(-grade * buyer_count // GRADES) - Decimal("0.5") for grade in range(1, GRADES)
    ]
    probabilities = [
        min(max(rank / max(buyer_count - 1, 1), 0), 1) for rank in boundary_ranks
    ]
    values = buyers.select(
        *[to_money(metric).alias(name) for name, metric in metrics.items()]
    )
    thresholds = exact_quantiles(values, [*metrics], probabilities)
    above_threshold = {
        name: [
            to_indicator(metrics[name] > lit(threshold))
            for threshold in thresholds[name]
        ]
        for name in metrics
    }
    return buyers.withColumns(
        {name: 1 + sum(flags) for name, flags in above_threshold.items()}
    )


def _get_top_categories(orders: DataFrame, lines: DataFrame) -> DataFrame:
    sort_key = struct(-col("revenue"), "category")
    return (
        lines.dropna(subset="category")
        .groupBy("order_id", "category")
        .agg(sum_money("product_revenue").alias("revenue"))
        .join(orders.select("order_id", "user_id"), "order_id")
        .groupBy("user_id", "category")
        .agg(sum_money("revenue").alias("revenue"))
        .groupBy("user_id")
        .agg(min_by("category", sort_key).alias("top_category"))
    )
