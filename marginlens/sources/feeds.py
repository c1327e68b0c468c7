"""Validate export records against their feed's schema, casting valid ones and rejecting the rest.

A records DataFrame has the columns `file_name, feed, record_no, reason, text, values`. An accepted
record has `values` in the feed's column order. A rejected one has a `reason` and its raw `text`.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    when,
)

from marginlens.functions.numbers import to_indicator, coalesce_zero
from marginlens.sources import csv_records, json_records, schemas
from marginlens.sources.exports import Exports
from marginlens.sources.schemas import FEEDS, Feed
from marginlens.sources.tables import literal_table

# Required format for each data type. Casting alone would accept padded values and partial dates.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    schemas.INT: r"-?\d+",
    schemas.COUNT: r"-?\d+",
    schemas.MONEY: r"-?\d+(\.\d\d?)?",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIME: _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}


class MissingFeedError(FileNotFoundError):
    """Raised when a required feed has no export files."""


def require_all_feeds(exports: Exports) -> None:
    present = {row.feed for row in exports.file_counts().collect()}
    missing = [name for name in FEEDS if name not in present]
    if missing:
        raise MissingFeedError(f"no export file for: {', '.join(missing)}")


def read_records(
    exports: Exports,
    feeds: Sequence[Feed] = tuple(FEEDS.values()),
    stored: bool = False,
) -> DataFrame:
    """Read and validate the given feeds, returning both accepted and rejected records.

    Set `stored` to materialize the result for reuse. All CSV feeds are parsed in one pass.
    """
    csv_feeds = [feed for feed in feeds if feed.file_format == "csv"]
    parsed_dfs = (
        [csv_records.map_fields_to_columns(exports.lines(csv_feeds))]
        if csv_feeds
        else []
    )
    parsed_dfs += [
        json_records.split_documents(exports.documents(feed), feed)
        for feed in feeds
        if feed.file_format == "json"
    ]
    rejection_reasons = [
        when(col("feed") == feed.name, _value_rejection_reason(feed)) for feed in feeds
    ]
    is_accepted = col("reason").isNull()
    records = (
        reduce(DataFrame.unionByName, parsed_dfs)
        .withColumn("reason", coalesce("reason", *rejection_reasons))
        .select(
            "file_name",
            "feed",
            "split",
            "record_no",
            "reason",
            when(~is_accepted, col("text")).alias("text"),
            when(is_accepted, col("values")).alias("values"),
        )
    )
    return exports.numbered(records, stored).drop("split")


def _value_columns(feed: Feed) -> dict[str, Column]:
    return {name: get("values", position) for position, name in enumerate(feed.columns)}


def _value_rejection_reason(feed: Feed) -> Column:
    values = _value_columns(feed)
    type_violations = [
        values[name].isNotNull()
        & (
            ~values[name].rlike(rf"\A{pattern}\z")
            | values[name].try_cast(data_type).isNull()
        )
        for name, data_type in feed.columns.items()
        if (pattern := _TYPE_PATTERNS.get(data_type))
    ]
    has_invalid_value = reduce(operator.or_, type_violations, lit(False))
    has_null_id = reduce(
        operator.or_, [values[name].isNull() for name in feed.id_columns]
    )
    return when(has_invalid_value, "bad_value").when(has_null_id, "missing_id")


def get_accepted_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's valid records cast to its schema, with `file_name` and `record_no`."""
    typed_cols = [
        value.try_cast(feed.columns[name]).alias(name)
        for name, value in _value_columns(feed).items()
    ]
    accepted_df = records.filter((col("feed") == feed.name) & col("reason").isNull())
    return accepted_df.select("file_name", "record_no", *typed_cols)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records, each with its first rejection reason and raw text."""
    rejected_df = records.filter(col("reason").isNotNull())
    return rejected_df.select("file_name", "record_no", "feed", "reason", "text")


def summarize_feeds(exports: Exports) -> DataFrame:
    """Count files, accepted records and rejected records per feed, including missing feeds."""
    records = read_records(exports)
    record_counts = records.groupBy("feed").agg(
        count_distinct("file_name").alias("filled_files"),
        count_if(col("reason").isNull()).alias("accepted_records"),
        count("reason").alias("rejected_records"),
    )
    expected_feeds = literal_table(
        records.sparkSession, [{"feed": n} for n in FEEDS], "feed string"
    )
    return (
        expected_feeds.join(exports.file_counts(), "feed", "left")
        .join(record_counts, "feed", "left")
        .select(
            "feed",
            to_indicator(col("file_count") > 0).alias("is_present"),
            coalesce_zero("file_count").alias("file_count"),
            (coalesce_zero("file_count") - coalesce_zero("filled_files")).alias(
                "empty_files"
            ),
            coalesce_zero("accepted_records").alias("accepted_records"),
            coalesce_zero("rejected_records").alias("rejected_records"),
        )
    )
