"""Partitioned Parquet tables for incremental jobs, which access only a batch's partitions."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, struct, xxhash64

from marginlens.sources import filesystem, schemas
from marginlens.sources.scratch import PARQUET_CODEC
from marginlens.sources.stored import read_manifest, update_manifest
from marginlens.sources.tables import empty_table

DEFAULT_BUCKETS = 32


def bucket_count(spark: SparkSession, location: str) -> int:
    """The buckets of a job's tables: `spark.marginlens.buckets` as it was on its first run."""
    layout_dir = f"{location}/layout"
    if not (layout := read_manifest(spark, layout_dir)):
        layout = {
            "buckets": int(
                spark.conf.get("spark.marginlens.buckets", str(DEFAULT_BUCKETS))
            )
        }
        update_manifest(spark, layout_dir, layout)
    return layout["buckets"]


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the hash bucket of `key`, used to partition tables that are looked up by ID."""
    return pmod(xxhash64(key), lit(num_buckets))


class PartitionedParquet(ABC):
    """A table partitioned by the `part` expression into `part=<value>`. Empty until written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._part = coalesce(lit(part).cast("string"), lit("none")).alias("part")

    @abstractmethod
    def folders(self) -> dict[str, str]:
        """Map each partition value to its directory, relative to the table path."""

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`."""
        return {row.part for row in df.select(self._part).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        dirs = [
            d
            for part, d in self.folders().items()
            if partitions is None or part in partitions
        ]
        if not dirs:
            return empty_table(self.spark, self.columns)
        reader = self.spark.read.schema(schemas.to_struct_type(self.columns))
        return reader.parquet(*(f"{self.path}/{directory}" for directory in dirs))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with `keys`, whose columns determine the partitions to read."""
        return self.read(self.parts_of(keys)).join(keys, keys.columns, "left_semi")

    def _write(self, df: DataFrame, path: str, gather: bool) -> None:
        """Append `df`. `gather` rebalances into fewer files; otherwise each task writes its own."""
        df = df.select(*self.columns, self._part)
        output_df = df.hint("rebalance", "part") if gather else df
        output_df.write.mode("append").partitionBy("part").parquet(
            path, compression=PARQUET_CODEC
        )


class AppendOnlyTable(PartitionedParquet):
    """An append-only table. Writes are not idempotent: replaying a batch duplicates its rows."""

    def folders(self) -> dict[str, str]:
        names = filesystem.glob_names(self.spark, f"{self.path}/part=*")
        return {name.removeprefix("part="): name for name in names}

    def append(self, df: DataFrame, gather: bool = True) -> None:
        self._write(df, self.path, gather)

    def snapshot(self) -> Callable[[Collection[str]], DataFrame]:
        """Return a function like `read` over a snapshot of the table, ignoring later appends."""
        if not self.folders():
            return lambda partitions: empty_table(self.spark, self.columns)
        schema = schemas.to_struct_type({**self.columns, "part": schemas.TEXT})
        df = self.spark.read.schema(schema).parquet(self.path)
        return lambda partitions: df.filter(col("part").isin(list(partitions))).drop(
            "part"
        )


class ChangeLog(AppendOnlyTable):
    """A log of the rows changed by each micro-batch. The latest batch holds a key's current row.

    If `overruled_by` is set, the smallest value of that column takes precedence over batch order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        keys: Sequence[str],
        part: Column | None = None,
        overruled_by: str | None = None,
    ):
        super().__init__(spark, path, {**columns, "batch_id": schemas.COUNT}, part)
        self._keys = keys
        self._details = [name for name in columns if name not in keys]
        self._precedence = struct(overruled_by or lit(0), -col("batch_id"))

    def record(self, df: DataFrame, batch_id: int) -> None:
        self.append(df.withColumn("batch_id", lit(batch_id).cast(schemas.COUNT)))

    def current(self, changes_df: DataFrame | None = None) -> DataFrame:
        """Return the current row per key, from the whole log or from its subset `changes_df`."""
        df = self.read() if changes_df is None else changes_df
        current_row = min_by(struct(*self._details), self._precedence).alias("row")
        return df.groupBy(*self._keys).agg(current_row).select(*self._keys, "row.*")


class PartitionOverwriteTable(PartitionedParquet):
    """A table updated by overwriting whole partitions. `manifest.json` tracks their directories."""

    def folders(self) -> dict[str, str]:
        return read_manifest(self.spark, self.path)

    def replace(
        self, partitions: Collection[str], df: DataFrame, gather: bool = True
    ) -> None:
        """Atomically overwrite the given partitions with `df`."""
        if not partitions:
            return
        version_dir = uuid.uuid4().hex[:12]
        self._write(df, f"{self.path}/{version_dir}", gather)
        names = filesystem.glob_names(self.spark, f"{self.path}/{version_dir}/part=*")
        written_dirs = {
            name.removeprefix("part="): f"{version_dir}/{name}" for name in names
        }
        update_manifest(self.spark, self.path, dict.fromkeys(partitions) | written_dirs)
