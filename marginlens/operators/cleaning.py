"""Deduplicate raw records, fill missing users and devices, and normalize labels.

Deduplication uses a single aggregation, which works in both batch and streaming and combines any
number of duplicates before the shuffle. The output includes `delivery_count`, the number of raw
rows merged into each clean row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, min_by, struct

from marginlens.functions.labels import normalize_label
from marginlens.functions.numbers import to_indicator, total
from marginlens.sources import schemas

# Placeholders for a missing user and for a missing label such as the device.
UNKNOWN_USER = "Unknown"
UNKNOWN_LABEL = "unknown"

SESSION_DETAIL_COLUMNS = ("user_id", "session_ts", "device", "channel", "campaign_id")
CAMPAIGN_DAY_KEYS = ["date", "campaign_id"]


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest `line_no` for each key. Rows with a null key are dropped.

    The columns are packed into one struct, which is fastest and lets two consumers of the result
    reuse a shuffle. The optimizer cannot prune the struct, so select the needed columns first.
    """
    value_cols = [name for name in df.columns if name not in (*keys, "line_no")]
    first_record = F.min(struct("line_no", *value_cols)).alias("first")
    valid_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    deduplicated_df = valid_df.groupBy(*keys).agg(first_record, _delivery_count())
    return deduplicated_df.select(*keys, "first.*", "delivery_count")


def normalize_sessions(
    raw: DataFrame, detail_cols: Sequence[str] = SESSION_DETAIL_COLUMNS
) -> DataFrame:
    """Fill missing values, normalize labels and drop null session IDs, without deduplicating."""
    columns = [
        normalize_label(n).alias(n) if n in ("device", "channel") else n
        for n in detail_cols
    ]
    filled = raw.fillna({"user_id": UNKNOWN_USER, "device": UNKNOWN_LABEL})
    return filled.filter("session_id IS NOT NULL").select(
        "session_id", "line_no", *columns
    )


def clean_sessions(
    raw: DataFrame, detail_cols: Sequence[str] = SESSION_DETAIL_COLUMNS
) -> DataFrame:
    """Return the first record of each session, with `session_id`, `line_no` and `detail_cols`."""
    return deduplicate_by_key(normalize_sessions(raw, detail_cols), ["session_id"])


def clean_orders(raw: DataFrame) -> DataFrame:
    """Return the first record of each order. A net amount above gross is flagged, not dropped.

    Each column is aggregated separately so the optimizer can prune those a report does not use.
    """
    value_cols = [name for name in schemas.ORDERS if name != "order_id"]
    return (
        raw.groupBy("order_id")
        .agg(
            F.min("line_no").alias("line_no"),
            *[min_by(name, "line_no").alias(name) for name in value_cols],
            _delivery_count(),
        )
        .fillna({"user_id": UNKNOWN_USER})
        .withColumn(
            "net_gt_gross_flag", to_indicator(col("net_amount") > col("gross_amount"))
        )
    )


def clean_ad_spend(raw: DataFrame) -> DataFrame:
    """Deduplicate spend by campaign-day. Duplicates in the source are always exact copies."""
    value_cols = [name for name in schemas.AD_SPEND if name not in CAMPAIGN_DAY_KEYS]
    return (
        raw.groupBy(*CAMPAIGN_DAY_KEYS)
        .agg(*[any_value(name).alias(name) for name in value_cols], _delivery_count())
        .withColumn("channel", normalize_label("channel"))
    )


def get_latest_restatements(changes: DataFrame) -> DataFrame:
    """Return the latest restatement per campaign-day by `change_no`. `is_void` marks a delete."""
    value_cols = [name for name in schemas.AD_SPEND if name not in CAMPAIGN_DAY_KEYS]
    return (
        changes.groupBy(*CAMPAIGN_DAY_KEYS)
        .agg(
            F.max(struct("change_no", "is_void", *value_cols)).alias("newest"),
            _delivery_count(),
        )
        .select(*CAMPAIGN_DAY_KEYS, "newest.*", "delivery_count")
        .withColumn("channel", normalize_label("channel"))
        .fillna({"is_void": False})
    )


def restated_spend(spend: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest restatements to clean spend as upserts and deletes."""
    latest_changes = get_latest_restatements(changes)
    upserts = latest_changes.filter("NOT is_void").select(*spend.columns)
    return spend.join(latest_changes, CAMPAIGN_DAY_KEYS, "left_anti").unionByName(
        upserts
    )


def count_duplicates_removed() -> Column:
    """Return an aggregate expression over clean rows that counts the duplicates removed."""
    return total(col("delivery_count") - 1)


def _delivery_count() -> Column:
    return count("*").alias("delivery_count")
