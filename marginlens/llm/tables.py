"""Shared helpers for sampling, size-checked broadcast joins and materializing results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from marginlens.sources import scratch
from marginlens.sources.tables import table_path

MAX_BROADCAST_IDS = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id, text` and a `row` struct of all columns, so outputs can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def sample_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """Deterministically sample up to `size` rows of a narrow table, regardless of partitioning."""
    hash_fraction = xxhash64(*rows.columns) / 2.0**64 + 0.5
    # Pre-filter to candidates for the lowest hashes, rather than take `size` rows from every task.
    candidates = rows.filter(hash_fraction <= (2 * size + 100) / max(rows.count(), 1))
    return candidates.orderBy(hash_fraction, *rows.columns).limit(size)


def sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample `doc_id, label` for at most `size` labelled documents.

    Rows with a null id or a label other than 0 or 1 are ignored, as are documents with
    conflicting labels.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    return sample_by_hash(consistent_labels.select("doc_id", "label"), size)


def build_id_lookup(ids: DataFrame) -> DataFrame:
    """Stage an id lookup for joins with texts, broadcast if within `MAX_BROADCAST_IDS` rows."""
    return scratch.stage_lookup(ids, MAX_BROADCAST_IDS)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` to Parquet and clean up its intermediate tables."""
    result_dir = scratch.new_folder(spark, "result")
    with scratch.scope():
        result = compute()
        result.write.mode("append").parquet(result_dir)
    return spark.read.schema(result.schema).parquet(result_dir)
