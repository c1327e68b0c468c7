"""End-to-end batch ETL that builds three fact tables (CSV by default) from seven export feeds."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from marginlens.functions.numbers import total
from marginlens.jobs.publish import write_facts
from marginlens.operators import cleaning, margins
from marginlens.session import concurrently
from marginlens.shop import Shop
from marginlens.sources import feeds, scratch
from marginlens.sources.exports import open_exports
from marginlens.sources.schemas import FEEDS, Feed
from marginlens.sources.stored import Run, publish_table

log = logging.getLogger(__name__)

# Sessions and orders are deduplicated during cleaning. Identical order lines are valid and kept.
_DEDUPLICATED_ON_LOAD = ("users", "campaigns", "ad_spend", "products")


def read_all_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that every feed is present, and parse all records once."""
    exports = open_exports(spark, input_dir)
    feeds.require_all_feeds(exports)
    return feeds.read_records(exports, stored=True)


def get_records_with_line_no(records: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's accepted records with a `line_no` sort key of file name and record number."""
    return feeds.get_accepted_records(records, feed).withColumn(
        "line_no", struct("file_name", "record_no")
    )


def deduplicate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the first accepted record for each id."""
    accepted_df = get_records_with_line_no(records, feed).drop("file_name", "record_no")
    return cleaning.deduplicate_by_key(accepted_df, feed.id_columns)


def flag_first_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return all accepted records, with `is_first` set on the first record for each id.

    The flag is joined back on file name and record number, a key that is unique even when ids
    are duplicated.
    """
    positions = get_records_with_line_no(records, feed).select(
        *feed.id_columns, "line_no"
    )
    first_positions = cleaning.deduplicate_by_key(positions, feed.id_columns).select(
        "line_no.*", lit(1).alias("is_first")
    )
    flagged_df = feeds.get_accepted_records(records, feed).join(
        first_positions, ["file_name", "record_no"], "left"
    )
    return flagged_df.fillna({"is_first": 0})


def to_input_table(records: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's records to a DataFrame that can be used as its input table."""
    if feed.name in _DEDUPLICATED_ON_LOAD:
        return deduplicate_records(records, feed).select(*feed.columns)
    return get_records_with_line_no(records, feed).select("line_no", *feed.columns)


def quarantine(records: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the malformed records with their rejection reason and raw text."""
    return publish_table(feeds.get_rejected_records(records), output_dir, "quarantine")


@scratch.scope()
def run_etl(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "csv"
) -> dict:
    """Build the fact tables from the exports in `input_dir`, and return a run report.

    Raises `MissingFeedError` before anything is written if a feed has no file. Malformed records
    never fail the run; they are written to `<output_dir>/quarantine`.
    """
    records = read_all_feeds(spark, input_dir)
    facts_run = Run(spark, output_dir, file_format)
    quarantine_run = Run(spark, output_dir)
    tables = {feed.table: to_input_table(records, feed) for feed in FEEDS.values()}
    small_tables = [FEEDS[name].table for name in _DEDUPLICATED_ON_LOAD]
    tables |= concurrently(
        spark, {name: partial(scratch.stage, tables[name]) for name in small_tables}
    )
    shop = Shop.of(tables)
    orders, margin_fence = margins.flag_margin_outliers(shop.costed_orders)
    results = concurrently(
        spark,
        {
            "facts": lambda: write_facts(facts_run, shop.with_orders(orders)),
            "quarantine": lambda: quarantine_run.write(
                "quarantine", feeds.get_rejected_records(records)
            ),
            "read": lambda: dict(
                records.filter("reason IS NULL").groupBy("feed").count().collect()
            ),
            "kept": lambda: {
                n: tables[FEEDS[n].table].count() for n in _DEDUPLICATED_ON_LOAD
            },
            "orders": lambda: _compute_order_metrics(orders),
        },
    )
    quarantine_run.publish()
    facts_run.publish()
    session_count = _count_distinct_sessions(
        results["facts"]["fact_sessions"], facts_run.reports["fact_sessions"]
    )
    distinct_counts = {
        **results["kept"],
        "sessions": session_count,
        "orders": results["orders"].pop("orders"),
    }
    report = {
        "facts": facts_run.reports,
        "feeds": {
            name: _compute_feed_metrics(
                results["read"].get(name, 0), distinct_counts.get(name)
            )
            for name in FEEDS
        },
        "orders": {**results["orders"], "margin_fence": margin_fence},
        "quarantined": quarantine_run.reports["quarantine"]["rows"],
    }
    log.info("ETL finished: %s", report)
    return report


def _count_distinct_sessions(
    fact_sessions: DataFrame, metrics: Mapping[str, int]
) -> int:
    """Count the fact table's distinct sessions. Only those with orders can have multiple rows."""
    converted_count = (
        fact_sessions.filter("purchase_flag = 1")
        .select("session_id")
        .distinct()
        .count()
    )
    return metrics["rows"] - metrics["purchases"] + converted_count


def _compute_feed_metrics(
    read_count: int, distinct_count: int | None
) -> dict[str, int]:
    return {
        "rows_read": read_count,
        "repeats_removed": 0 if distinct_count is None else read_count - distinct_count,
    }


def _compute_order_metrics(flagged_orders: DataFrame) -> dict[str, int]:
    counts = flagged_orders.agg(
        count("*").alias("orders"),
        total("net_gt_gross_flag").alias("net_above_gross"),
        total("margin_outlier_flag").alias("margin_outliers"),
    )
    return counts.first().asDict()
