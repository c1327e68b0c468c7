"""Backfills a streaming job from stored tables, one batch at a time."""

from functools import partial

from pyspark.sql import DataFrame

from marginlens.jobs.increments import split_into_batches
from marginlens.session import concurrently
from marginlens.sources.tables import read_table, table_path
from marginlens.streaming.job import StreamingJob

DEFAULT_BATCHES = 3

# Small row groups let a batch be read by more tasks than wrote it.
_ROW_GROUP_BYTES = 4 * 2**20


def backfill(
    job: StreamingJob, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the tables in `data_dir` into the job's feeds and return its result.

    Rows are replayed unchanged, in their original arrival order. The job stops after each batch
    and resumes from its checkpoint for the next, which bounds the micro-batch size.
    """
    feed_batches = {
        feed: split_into_batches(
            read_table(job.spark, data_dir, feed),
            _arrival_order_column(job, feed),
            num_batches,
        )
        for feed in job.feeds
    }
    for i in range(num_batches):
        writes = {
            feed: partial(land, job, feed, dfs[i]) for feed, dfs in feed_batches.items()
        }
        concurrently(job.spark, writes)
        job.catch_up()
    return job.result()


def land(job: StreamingJob, feed: str, rows: DataFrame) -> None:
    """Append rows to the landing directory of one of the job's feeds."""
    writer = rows.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(table_path(job.landing_dir, feed))


def _arrival_order_column(job: StreamingJob, feed: str) -> str:
    if feed == "ad_spend":
        return "date"
    return "line_no" if job.needs_export_order else "loaded_on"
