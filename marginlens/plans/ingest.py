"""Queries over unparsed export files."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.jobs import etl
from marginlens.jobs.publish import Publication
from marginlens.sources import feeds
from marginlens.sources.exports import open_exports
from marginlens.sources.schemas import FEEDS
from marginlens.sources.scratch import resolve_output_dir


def input_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of the seven feeds is present, with its file and record counts."""
    return feeds.summarize_feeds(open_exports(spark, data_dir))


def raw_file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records from all feeds with their raw text, and report the reasons."""
    records = feeds.read_records(open_exports(spark, data_dir))
    return etl.quarantine(records, resolve_output_dir(spark, output_dir)).drop("text")


def load_session_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid session records as typed rows, flagging the first record of each session."""
    records = _read_and_quarantine(spark, data_dir, "sessions", output_dir)
    return etl.flag_first_records(records, FEEDS["sessions"])


def load_product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first valid record per product from the JSON catalog, with its source position."""
    records = _read_and_quarantine(spark, data_dir, "products", output_dir)
    feed = FEEDS["products"]
    return etl.deduplicate_records(records, feed).select(*feed.columns, "line_no.*")


def etl_files_to_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the three fact tables as CSV from the export files and return the channel-day fact."""
    output_dir = resolve_output_dir(spark, output_dir)
    etl.run_etl(spark, data_dir, output_dir)
    return Publication(spark, output_dir, "csv").read("fact_channel_daily")


def _read_and_quarantine(
    spark: SparkSession, data_dir: str, feed: str, output_dir: str | None
) -> DataFrame:
    records = feeds.read_records(
        open_exports(spark, data_dir), [FEEDS[feed]], stored=True
    )
    etl.quarantine(records, resolve_output_dir(spark, output_dir))
    return records
