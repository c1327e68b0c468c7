"""Tests for table storage and fact table publishing."""

import json
import logging
from datetime import datetime
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from marginlens.jobs.dashboard import refresh_dashboard
from marginlens.plans.facts import clean_orders
from marginlens.session import concurrently
from marginlens.sources import filesystem, scratch
from marginlens.sources.partitioned import (
    ChangeLog,
    PartitionOverwriteTable,
    hash_bucket,
)
from marginlens.sources.schemas import INT, TEXT
from marginlens.sources.stored import Run, read_published, publish_table
from marginlens.sources.tables import literal_table
from tests.helpers import assert_same_rows, select_sorted, collect_rows


def make_key_value_df(spark, *rows):
    return literal_table(spark, [{"k": k, "v": v} for k, v in rows], "k string, v int")


def collect_key_values(df):
    return select_sorted(collect_rows(df), "k", "v")


def test_csv_round_trip_preserves_null_empty_padded_and_quoted_strings(spark, tmp_path):
    texts = [None, "", " a ", 'x,"y"', "two\nlines", "back\\slash", "NULL", "#1"]
    rows = [{"text": text, "at": datetime(2026, 3, 8, 2, 30, 0, 7)} for text in texts]
    df = literal_table(spark, rows, "text string, at timestamp_ntz")
    assert_same_rows(
        collect_rows(publish_table(df, str(tmp_path), "texts", "csv")), rows
    )


def test_failed_run_preserves_previously_published_data(spark, tmp_path):
    location = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, location, "first")
    publish_table(make_key_value_df(spark, ("a", 1)), location, "first")
    run = Run(spark, location)
    run.write(
        "first",
        make_key_value_df(spark, ("c", 3), ("d", 4)),
        figures={"sum": F.sum("v")},
    )
    failing_df = spark.range(2).selectExpr(
        "'b' AS k", "int(if(id = 1, raise_error('stop'), id)) AS v"
    )
    with pytest.raises(PySparkException):
        run.write("second", failing_df)
    assert collect_key_values(read_published(spark, location, "first")) == [("a", 1)]

    run.publish()
    assert run.reports == {"first": {"rows": 2, "sum": 7, "columns": 2}}
    assert collect_key_values(read_published(spark, location, "first")) == [
        ("c", 3),
        ("d", 4),
    ]
    assert not (tmp_path / "second").exists()


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError):
        publish_table(make_key_value_df(spark, ("a", 1)), str(tmp_path), "notes")


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = PartitionOverwriteTable(
        spark, str(tmp_path), {"k": TEXT, "v": INT}, col("k")
    )
    assert collect_key_values(table.read()) == []
    df = make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1), (None, 1))
    table.replace(table.parts_of(df), df)
    before = table.folders()
    table.replace({"a", "b"}, make_key_value_df(spark, ("a", 2)))
    assert collect_key_values(table.read()) == [("a", 2), ("c", 1), (None, 1)]
    assert (
        collect_key_values(table.read({"b", "c"})) == [("c", 1)]
        and table.folders()["c"] == before["c"]
    )


def test_change_log_returns_latest_row_per_key_after_batch_replay(spark, tmp_path):
    change_log = ChangeLog(
        spark, str(tmp_path), {"k": TEXT, "v": INT}, ["k"], hash_bucket("k", 32)
    )
    change_log.record(make_key_value_df(spark, ("a", 1), ("b", 1)), 0)
    for _ in range(2):
        change_log.record(make_key_value_df(spark, ("a", 2)), 1)
    assert collect_key_values(change_log.current()) == [("a", 2), ("b", 1)]
    assert (
        len(
            change_log.matching(
                make_key_value_df(spark, ("b", 0)).select("k")
            ).inputFiles()
        )
        == 1
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    unscoped_dir = scratch.new_folder(spark, "kept")
    with scratch.scope():
        scoped_dir = concurrently(
            spark, {"made": lambda: scratch.new_folder(spark, "brief")}
        )["made"]
        assert filesystem.exists(spark, scoped_dir)
    assert filesystem.exists(spark, unscoped_dir) and not filesystem.exists(
        spark, scoped_dir
    )


def test_clean_orders_logs_duplicate_and_flagged_counts(
    spark, data_dirs, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "marginlens"):
        clean_orders(spark, data_dirs["worked"], str(tmp_path))
    assert "'rows': 5, 'flagged': 1, 'repeats_removed': 1" in caplog.text


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
