"""Data profiling for input and fact tables: size, completeness, duplicates and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    min_by,
    stddev_samp,
    struct,
    to_date,
    when,
)

from marginlens.functions.labels import normalize_label
from marginlens.functions.numbers import to_double, coalesce_zero, percent, total
from marginlens.operators.assembly import union_by_name
from marginlens.operators.quantiles import exact_quantiles
from marginlens.sources import scratch

# Ingestion metadata, ignored when comparing rows for duplicates.
INGESTION_COLUMNS = ("line_no", "loaded_on")


def column_profile(table: DataFrame) -> DataFrame:
    """Return each column's data type and null count, plus the table's shape, in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            count(name).alias("non_null_count"),
        )
        for name, data_type in table.dtypes
    ]
    return (
        table.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .withColumn("null_count", col("row_count") - col("non_null_count"))
    )


def audit_duplicates(table: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count exact duplicates and the rows that deduplicating on `keys` would remove.

    Without keys, no rows are removed. With keys, removed rows can outnumber exact duplicates
    because records that share a key may differ in other columns.
    """
    payload = table.drop(*INGESTION_COLUMNS)
    counts = payload.groupBy(*payload.columns).agg(
        count("*").alias("copies"), lit(1).alias("variants")
    )
    if keys:
        counts = counts.groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in ("copies", "variants")]
        )
    raw_count = total("copies")
    deduplicated_count = count("*") if keys else raw_count
    return counts.agg(
        raw_count.alias("raw_rows"),
        (raw_count - total("variants")).alias("full_repeats"),
        (raw_count - deduplicated_count).alias("removed_rows"),
        deduplicated_count.alias("kept_rows"),
    )


def count_channel_values(table: DataFrame) -> DataFrame:
    """Return each raw channel value, including null, with its normalized label and row count."""
    return (
        table.groupBy(col("channel").alias("raw_channel"))
        .agg(count("*").alias("row_count"))
        .select(
            "raw_channel", normalize_label("raw_channel").alias("channel"), "row_count"
        )
    )


def profile_date_coverage(table: DataFrame, date_col: str) -> DataFrame:
    """Return the date range and the number of missing days for a date or timestamp column."""
    daily_counts = table.groupBy(to_date(date_col).alias("day")).count()
    span_days = coalesce_zero(datediff(F.max("day"), F.min("day")) + 1)
    return daily_counts.agg(
        total("count").alias("row_count"),
        total(when(col("day").isNull(), col("count"))).alias("undated_rows"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("day").alias("days_present"),
        (span_days - count("day")).alias("days_missing"),
    )


def profile_arrival_delay(
    records: DataFrame, key: str, event_time_col: str
) -> DataFrame:
    """Count records by days from event to load, with the cumulative percentage arrived.

    `row_count` and `arrived_pct` cover the record that deduplication keeps for each `key`.
    Duplicates do not affect completeness and are reported separately in `repeat_count`. Records
    with an unknown delay are excluded.
    """
    delays = records.withColumn(
        "days_late", datediff("loaded_on", to_date(event_time_col))
    )
    deduplicated = delays.groupBy(key).agg(
        min_by("days_late", "line_no").alias("days_late")
    )
    duplicate_count = count("line_no") - count(key)
    running_total = F.sum("row_count").over(Window.orderBy("days_late"))
    return (
        union_by_name([deduplicated, delays.select("days_late", "line_no")])
        .dropna(subset="days_late")
        .groupBy("days_late")
        .agg(count(key).alias("row_count"), duplicate_count.alias("repeat_count"))
        .withColumn(
            "arrived_pct",
            percent(running_total, F.sum("row_count").over(Window.partitionBy())),
        )
    )


def check_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count child rows whose foreign key is null or has no match in `parent_df`."""
    parent_keys = parent_df.select(key).distinct().withColumn("is_known", lit(True))
    is_orphan = col(key).isNotNull() & col("is_known").isNull()
    return (
        child_df.groupBy(key)
        .count()
        .join(parent_keys, key, "left")
        .agg(
            total("count").alias("row_count"),
            total(when(col(key).isNull(), col("count"))).alias("null_rows"),
            total(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def describe(table: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each measure."""
    values = scratch.stage(
        table.select(*[to_double(name).alias(name) for name in measures])
    )
    quartiles = exact_quantiles(values, measures, [0.25, 0.5, 0.75])
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_dev"),
            F.min(name).alias("min_value"),
            *[
                to_double(lit(q)).alias(f"p{p}")
                for p, q in zip((25, 50, 75), quartiles[name])
            ],
            F.max(name).alias("max_value"),
        )
        for name in measures
    ]
    return values.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
