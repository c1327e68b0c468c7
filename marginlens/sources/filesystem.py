"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Callable
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each path that matches a glob pattern."""
    fs, path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or []]


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_new_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def replace_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically overwrite a small file so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = f"{location}.{uuid.uuid4().hex}"
    write_new_file(spark, temp_path, content)
    fs, path = _resolve_path(spark, location)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(hadoop.Path(temp_path), path, options)


def validate_symlink_path(spark: SparkSession, location: str) -> None:
    """Raise if `update_symlink` would overwrite a local path that is not a symlink."""
    if (
        (link := _local_path(spark, location))
        and link.exists()
        and not link.is_symlink()
    ):
        raise FileExistsError(f"{link} is in the way of the table of that name")


def update_symlink(spark: SparkSession, location: str, target: str) -> None:
    """Atomically point a symlink at a relative `target`. No-op on non-local file systems."""
    validate_symlink_path(spark, location)
    if link := _local_path(spark, location):
        temp_link = link.with_name(f".{link.name}.{uuid.uuid4().hex}")
        temp_link.symlink_to(target)
        temp_link.replace(link)


def _local_path(spark: SparkSession, location: str) -> Path | None:
    fs, path = _resolve_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_path(spark, location)
    fs.mkdirs(path)


def make_temporary_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Create a new directory that is deleted on exit, and return a callback to delete it early."""
    fs, path = _resolve_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)

    def cleanup() -> None:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    return cleanup
