"""Publishes output tables atomically under stable names, so a failed job exposes no partial data.

Each run writes its tables to its own directory under `<location>/runs/` and publishes them
together once all are complete. `<location>/manifest.json` then records each table's directory,
format and columns. If the file system supports symlinks, `<location>/<table>` also points there.
Previous runs are retained for existing readers. Only one job may write to a location at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from marginlens.session import concurrently
from marginlens.sources import filesystem, scratch

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "parquet": {"compression": scratch.PARQUET_CODEC},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# With the default null value, a quoted empty string would be read back as null.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"},
}

_manifest_lock = Lock()


def read_manifest(spark: SparkSession, directory: str) -> dict:
    """Read a directory's `manifest.json`, returning an empty dict if it does not exist."""
    path = f"{directory}/manifest.json"
    return (
        json.loads(filesystem.read_file(spark, path))
        if filesystem.exists(spark, path)
        else {}
    )


def update_manifest(spark: SparkSession, directory: str, changes: Mapping) -> None:
    """Atomically upsert entries in a directory's `manifest.json`. A None value deletes an entry."""
    with _manifest_lock:
        entries = {**read_manifest(spark, directory), **changes}
        text = json.dumps({k: v for k, v in entries.items() if v is not None}, indent=1)
        filesystem.replace_file(spark, f"{directory}/manifest.json", text.encode())


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


class Run:
    """The output tables of one job run. Pass the ID of an interrupted run to resume it."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        run_id: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.file_format = file_format
        self.id = run_id or new_run_id()
        if not re.fullmatch(r"[\w-]+", self.id):
            raise ValueError(
                f"a run id may hold only letters, digits, '_' and '-': {self.id!r}"
            )
        self.reports: dict[str, dict] = {}
        self._folder = f"runs/{self.id}"
        self._is_resumable = run_id is not None
        self._finished = read_manifest(spark, f"{location}/{self._folder}")

    def __contains__(self, name: str) -> bool:
        return name in self._finished

    def __getitem__(self, name: str) -> DataFrame:
        """Read back a table that this run has finished writing."""
        return _load(self.spark, self.location, self._finished[name])

    def write(
        self,
        name: str,
        rows: DataFrame,
        figures: Mapping[str, Column] | None = None,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Write a table and add its row count, column count and `figures` metrics to `reports`.

        Metrics are observed during the write, so they need no second pass. `gather` rebalances
        by the partition columns to reduce the file count; otherwise each task writes its own files.
        """
        filesystem.validate_symlink_path(self.spark, f"{self.location}/{name}")
        figures, observation = {"rows": count(lit(1)), **(figures or {})}, Observation()
        if partition_by and gather:
            rows = rows.hint("rebalance", *partition_by)
        table_dir = f"{self._folder}/{name}.{uuid.uuid4().hex[:8]}"
        (
            rows.observe(
                observation, *[metric.alias(key) for key, metric in figures.items()]
            )
            .write.format(self.file_format)
            .options(**_WRITE_OPTIONS[self.file_format])
            .partitionBy(*partition_by)
            .save(f"{self.location}/{table_dir}")
        )
        self._finished[name] = {
            "folder": table_dir,
            "format": self.file_format,
            "columns": dict(rows.dtypes),
        }
        if self._is_resumable:
            update_manifest(
                self.spark, f"{self.location}/{self._folder}", self._finished
            )
        self.reports[name] = {
            **observation.get,
            "columns": len(rows.columns) - len(partition_by),
        }
        log.info("%s: %s", name, self.reports[name])

    def write_for_reuse(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Write a table and return it backed by Parquet. CSV reads slowly, so it is export-only."""
        if self.file_format == "parquet":
            self.write(name, rows, **options)
            return self[name]
        rows = scratch.stage(rows)
        self.write(name, rows, **options)
        return rows

    def write_all(self, **builders: Callable[[], DataFrame]) -> None:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> None:
            self.write(name, builders[name]())

        concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )

    def publish(self) -> None:
        """Publish this run's tables as the current versions."""
        update_manifest(self.spark, self.location, self._finished)
        for name, entry in self._finished.items():
            filesystem.update_symlink(
                self.spark, f"{self.location}/{name}", entry["folder"]
            )


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the currently published version of a table."""
    if not (entry := read_manifest(spark, location).get(name)):
        raise FileNotFoundError(
            f"no finished run has published {name} under {location}"
        )
    return _load(spark, location, entry)


def publish_table(
    rows: DataFrame,
    location: str,
    name: str,
    file_format: str = "parquet",
    figures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Publish `rows` as the table `name` and read it back."""
    run = Run(rows.sparkSession, location, file_format)
    run.write(name, rows, figures)
    run.publish()
    return run[name]


def _load(spark: SparkSession, location: str, entry: Mapping) -> DataFrame:
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in entry["columns"].items())
    reader = spark.read.format(entry["format"]).schema(schema)
    return reader.options(**_READ_OPTIONS[entry["format"]]).load(
        f"{location}/{entry['folder']}"
    )
