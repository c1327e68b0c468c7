"""Materializes intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar

from pyspark.sql import DataFrame, SparkSession

from marginlens.session import is_local
from marginlens.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PARQUET_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marginlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage, deleted when its `scope` or the application ends."""
    path = f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    cleanup = filesystem.make_temporary_folder(spark, path)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(cleanup)
    return path


def create_app_scoped_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory that lasts until the application ends, even if called inside a `scope`."""
    return Context().run(new_folder, spark, purpose)


@contextmanager
def scope() -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so long-running jobs do not leak storage."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregated result so that later actions do not recompute it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a large result as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives the optimizer accurate size
    statistics, so the result is broadcast only if it is actually small.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "stage")
    rows.write.mode("append").partitionBy(*partition_by).parquet(
        path, compression=PARQUET_CODEC
    )
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def stage_lookup(rows: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Stage a narrow lookup table, broadcasting it if small to avoid shuffling the wide join side.

    Tables of up to `max_broadcast_rows` rows get a broadcast hint; larger ones use a shuffle join.
    """
    staged = stage(rows)
    return staged.hint("broadcast") if staged.count() <= max_broadcast_rows else staged


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a temporary directory for callers that only need the result."""
    return output_dir or new_folder(spark, "output")
