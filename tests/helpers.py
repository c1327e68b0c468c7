"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marginlens.plans.definitions import definition
from marginlens.sources import schemas
from marginlens.sources.tables import table_path

PARSERS = {
    schemas.TEXT: str,
    schemas.MONEY: Decimal,
    schemas.COUNT: int,
    schemas.INT: int,
    schemas.DATE: date.fromisoformat,
    schemas.TIME: datetime.fromisoformat,
    schemas.BOOLEAN: "true".__eq__,
}


def parse_rows(table_name, text):
    """Parse comma-separated text into input table rows. Empty fields and missing columns are null.

    `line_no` defaults to the row number and `loaded_on` to a fixed date.
    """
    column_types = schemas.TABLES[table_name]
    header, *lines = [line.lstrip(" ").split(",") for line in text.strip().split("\n")]
    rows = []
    for line_no, fields in enumerate(lines, start=1):
        row = {"line_no": line_no, "loaded_on": date(2026, 1, 1)}
        for name, field in zip(header, fields, strict=True):
            row[name] = PARSERS[column_types[name]](field) if field else None
        rows.append(row)
    return rows


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(schemas.to_struct_type(schemas.TABLES[table_name]))
    )


def frame(spark, table_name, rows):
    """Create an input DataFrame from a list of rows or from text accepted by `parse_rows`."""
    rows = parse_rows(table_name, rows) if isinstance(rows, str) else rows
    return spark.createDataFrame(
        to_arrow_table(table_name, rows),
        schemas.to_struct_type(schemas.TABLES[table_name]),
    )


def write_tables(data_dir, tables):
    for name in schemas.TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


class Rows(list):
    """A list of row dictionaries that retains its column names even when empty."""

    def __init__(self, rows, columns):
        super().__init__(rows)
        self.columns = columns


def collect_rows(df):
    return Rows(df.toArrow().to_pylist(), df.columns)


def collect_stage_metrics(spark, action):
    """Run an action and return Spark's metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from its status store first, and they have no metrics.
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def index_by(key, rows):
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def select_sorted(rows, *columns):
    """Return the given columns of each row as a sorted list of tuples, nulls last."""
    return sorted(
        (tuple(row[name] for name in columns) for row in rows), key=_nulls_last
    )


def run_duckdb_query(statement, data_dir):
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(statement)
        return Rows(
            (dict(zip(result.columns, row)) for row in result.fetchall()),
            result.columns,
        )


def run_sql_definition(name, data_dir):
    """Run a query's SQL definition in DuckDB and return the rows."""
    return run_duckdb_query(definition(name), data_dir)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order. Only floats use a tolerance."""
    assert len(actual) == len(expected)
    if isinstance(actual, Rows) and isinstance(expected, Rows):
        assert actual.columns == expected.columns
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=float_columns.__contains__)
    for actual_row, expected_row in zip(
        select_sorted(actual, *columns), select_sorted(expected, *columns)
    ):
        for name, a, b in zip(columns, actual_row, expected_row):
            use_tolerance = name in float_columns and None not in (a, b)
            matches = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
                if use_tolerance
                else a == b
            )
            assert (
                matches
            ), f"{name} is {a!r}, not {b!r}, in {dict(zip(columns, actual_row))}"


def _nulls_last(values):
    return [(value is None, 0 if value is None else value) for value in values]
