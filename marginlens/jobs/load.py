"""Load export files into the input tables that all queries read."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marginlens.jobs.etl import to_input_table, quarantine, read_all_feeds
from marginlens.operators.ranking import with_group_row_number
from marginlens.session import concurrently
from marginlens.sources import filesystem, schemas, scratch
from marginlens.sources.schemas import FEEDS, Feed
from marginlens.sources.tables import table_path


@scratch.scope()
def load_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    loaded_on: date,
    after_line_no: int = 0,
) -> None:
    """Write the seven feeds to `<output_dir>/<table>.parquet`, and quarantine malformed records.

    Sessions and orders retain duplicates and are numbered in export order. For incremental loads,
    `after_line_no` must be at least the largest `line_no` assigned so far. Nothing is written if
    a feed is missing or any target table already exists.
    """
    paths = {name: table_path(output_dir, feed.table) for name, feed in FEEDS.items()}
    if existing_paths := [
        path for path in paths.values() if filesystem.exists(spark, path)
    ]:
        raise FileExistsError(f"{existing_paths[0]} exists; load into a new folder")
    records = read_all_feeds(spark, input_dir)

    def write_feed(feed: Feed) -> None:
        df = to_input_table(records, feed)
        columns = schemas.TABLES[feed.table]
        if "line_no" in columns:
            df = _with_line_numbers(df, after_line_no).withColumn(
                "loaded_on", lit(loaded_on)
            )
        df.select(*columns).write.parquet(paths[feed.name])

    write_tasks = {name: partial(write_feed, feed) for name, feed in FEEDS.items()}
    concurrently(
        spark, {**write_tasks, "quarantine": partial(quarantine, records, output_dir)}
    )


def _with_line_numbers(df: DataFrame, offset: int) -> DataFrame:
    """Convert `line_no` from a (file name, record number) struct to an order-preserving integer."""
    df = df.select("*", "line_no.*")
    files = df.groupBy("file_name").agg(F.max("record_no").alias("length"))
    files = scratch.stage(with_group_row_number(files, [], ["file_name"], "file_no"))
    max_record_no = lit(files.agg(F.max("length")).first()[0])
    line_no = offset + (col("file_no") - 1) * max_record_no + col("record_no")
    return df.join(files, "file_name").withColumn("line_no", line_no)
