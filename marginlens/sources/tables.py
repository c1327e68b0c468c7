"""Helpers for reading Parquet input tables and building small literal tables."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginlens.sources import schemas

# This much compressed input expands to a few hundred megabytes once joined and sorted.
INPUT_BYTES_PER_TASK = 16 * 2**20
_UNKNOWN_SIZE_TASK_THRESHOLD = 2**24


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    schema = schemas.to_struct_type(schemas.TABLES[name])
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate from source sizes how many tasks are needed to sort `rows` in memory.

    Return None if the session's shuffle partitions are sufficient, or if a source's size is
    unknown, in which case Spark reports a very large default.
    """
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    num_tasks = -(-size // INPUT_BYTES_PER_TASK)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if shuffle_partitions < num_tasks < _UNKNOWN_SIZE_TASK_THRESHOLD
        else None
    )


def filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter an input table to the rows whose `key` appears in the batch.

    The batch's key range is pushed down to the scan, which skips row groups outside it.
    """
    low, high = batch_df.agg(F.min(key), F.max(key)).first()
    return df.where(col(key).between(low, high)).join(
        batch_df.select(key), key, "left_semi"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or model scalars. Columns missing from a row are null.

    Using Arrow produces a local relation, which has a size known to the optimizer and needs
    no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def empty_table(spark: SparkSession, columns: schemas.Columns) -> DataFrame:
    return literal_table(spark, [], schemas.to_struct_type(columns).toDDL())
