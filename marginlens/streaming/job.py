"""Base class for jobs that read file streams and merge them idempotently into output tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marginlens.session import is_local
from marginlens.sources import schemas, scratch
from marginlens.sources.tables import table_path

MAX_BATCH_BYTES = 8 << 30

# Data may arrive arbitrarily late, so state is never evicted and must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_settings_lock = Lock()


class StreamingJob(ABC):
    """A streaming job over the Parquet files that land in `<landing_dir>/<feed>.parquet/`.

    Tables and the checkpoint are stored under `output_dir`, so a new job with the same locations
    resumes where the last one stopped. Spark may replay a micro-batch after a failure, so
    `merge` must be idempotent.
    """

    feeds: tuple[str, ...]
    needs_export_order = False

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ):
        """A backlog is processed oldest first, in batches of about `max_batch_bytes` per feed."""
        self.spark = spark
        self.landing_dir = landing_dir
        self.output_dir = output_dir
        self.max_batch_bytes = max_batch_bytes

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `merge`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggered every `interval` (e.g. "5 minutes") or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _override_state_settings(self.spark):
            return (
                self.updates()
                .writeStream.outputMode("update")
                .foreachBatch(scratch.scope()(self.merge))
                .option("checkpointLocation", f"{self.output_dir}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def stream(self, feed: str) -> DataFrame:
        return self.files(table_path(self.landing_dir, feed), schemas.TABLES[feed])

    def files(self, path: str, columns: schemas.Columns) -> DataFrame:
        """Read the Parquet files under `path` as a stream, including subdirectories."""
        rate_limit = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        reader = self.spark.readStream.schema(schemas.to_struct_type(columns))
        return reader.options(recursiveFileLookup=True, **rate_limit).parquet(path)


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the session config so that a starting query inherits the settings."""
    with _settings_lock:
        overrides = {
            k: v for k, v in _STATE_SETTINGS.items() if spark.conf.get(k, None) is None
        }
        if is_local(spark):
            # Each partition is a RocksDB instance; locally, more than one per core is pure overhead.
            cores = spark.sparkContext.defaultParallelism
            overrides[_SHUFFLE_PARTITIONS_KEY] = str(
                min(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
            )
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
