"""Tests for parsing export files. All files are synthetic, and most are deliberately corrupted."""

import csv
import gzip
import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from marginlens import Shop
from marginlens.jobs import etl
from marginlens.jobs.load import load_tables
from marginlens.sources import feeds, schemas
from marginlens.sources.exports import ExportFolder, ExportTable
from marginlens.sources.schemas import FEEDS
from tests import shops
from tests.helpers import (
    PARSERS,
    assert_same_rows,
    index_by,
    run_sql_definition,
    frame,
    select_sorted,
    collect_rows,
    run_duckdb_query,
    collect_stage_metrics,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

ORDER_LINES = {
    "O1,2026-02-28 23:59:59,-0.5": None,
    '"O,""2""","2026-03-08 02:30:00","7"': None,
    'O"3,NA,"NULL"': None,
    f'"{"x" * 50_000}{"a" + chr(34) * 2 * 9_000}",,': None,
    "O4,2026-01-01 10:00:00": "bad_shape",
    "O4,,1,": "bad_shape",
    'O4,,"1': "bad_shape",
    'O4,,1,"': "bad_shape",
    '"O4"x,,1': "bad_shape",
    " ": "bad_shape",
    "O5,2026-02-29 10:00:00,1": "bad_value",
    "O5,2026-01-01 24:00:00,1": "bad_value",
    "O5,2026-01-01T10:00:00,1": "bad_value",
    "O5,2026-01-01,1": "bad_value",
    "O5,,1.234": "bad_value",
    "O5,, 1": "bad_value",
    "O5,,+1": "bad_value",
    "O5,,1e2": "bad_value",
    "O5,,1.": "bad_value",
    "O5,,na": "bad_value",
    "O5,,99999999999999999": "bad_value",
    ",,tbd": "bad_value",
    "N/A,,1": "missing_id",
    '"",,1': "missing_id",
}

PRODUCT_OBJECTS = {
    '{"product_id": "NA", "cost": 1234567890123456.78, "brand": " caf\\u00e9 {["}': None,
    '{"product_id": "P2", "cost": null, "Cost": "x", "shelf": {"row": [1]}}': None,
    '{"product_id": "P3", "cost": "1.5"}': "bad_value",
    '{"product_id": "P3", "cost": 1.500}': "bad_value",
    '{"product_id": "P3", "cost": 1e2}': "bad_value",
    '{"product_id": "P3", "cost": true}': "bad_value",
    '{"product_id": "P3", "brand": "\\ud800"}': "bad_value",
    '{"product_id": 3}': "bad_value",
    '{"cost": 1}': "missing_id",
    "{}": "missing_id",
}

MALFORMED_DOCUMENTS = [
    '[{"product_id": "P1"}',
    "[{}] x",
    "{}",
    "[{}, null]",
    '[{"cost": NaN}]',
    " ",
]


def make_exports(spark, **bodies_by_feed):
    """Build an ExportTable with files named `<feed>_<n>` from a list of file bodies per feed."""
    files = [
        {"file_name": f"{feed}_{file_index}", "feed": feed, "body": body}
        for feed, bodies in bodies_by_feed.items()
        for file_index, body in enumerate(bodies)
    ]
    return ExportTable(frame(spark, "raw_files", files))


def test_invalid_csv_lines_get_first_applicable_reject_reason(spark):
    body = "\n".join(["order_id,order_ts,gross_amount", *ORDER_LINES])
    records_df = feeds.read_records(
        make_exports(spark, orders=[body]), [FEEDS["orders"]]
    )
    assert select_sorted(
        collect_rows(feeds.get_rejected_records(records_df)),
        "record_no",
        "text",
        "reason",
    ) == [
        (record_no, line, reason)
        for record_no, (line, reason) in enumerate(ORDER_LINES.items(), start=1)
        if reason
    ]
    accepted = collect_rows(feeds.get_accepted_records(records_df, FEEDS["orders"]))
    assert select_sorted(
        accepted, "record_no", "order_id", "order_ts", "gross_amount", "user_id"
    ) == [
        (1, "O1", datetime(2026, 2, 28, 23, 59, 59), Decimal("-0.5"), None),
        (2, 'O,"2"', datetime(2026, 3, 8, 2, 30), 7, None),
        (3, 'O"3', None, None, None),
        (4, "x" * 50_000 + "a" + '"' * 9_000, None, None, None),
    ]


def test_columns_are_mapped_by_per_file_header(spark):
    bodies = [
        f'{BYTE_ORDER_MARK}\r\n"channel",note,session_id\r\n\r\n Email ,"a, b",S1\r\nx\r\nSEARCH,,S2\r\n',
        "session_id,Channel,device\nS2,ignored,tv\nS3,,",
    ]
    records_df = feeds.read_records(
        make_exports(spark, sessions=bodies), [FEEDS["sessions"]]
    )
    loaded = collect_rows(etl.flag_first_records(records_df, FEEDS["sessions"]))
    columns = ["file_name", "record_no", "session_id", "channel", "device", "is_first"]
    assert select_sorted(loaded, *columns) == [
        ("sessions_0", 1, "S1", " Email ", None, 1),
        ("sessions_0", 3, "S2", "SEARCH", None, 1),
        ("sessions_1", 1, "S2", None, "tv", 0),
        ("sessions_1", 2, "S3", None, None, 1),
    ]


def test_json_is_parsed_strictly_and_rejects_preserve_raw_text(spark):
    document = "[\n" + " ,\n".join(PRODUCT_OBJECTS) + "\n]\n"
    exports = make_exports(spark, products=[document, *MALFORMED_DOCUMENTS])
    records_df = feeds.read_records(exports, [FEEDS["products"]])
    numbered_objects = enumerate(PRODUCT_OBJECTS.items(), start=1)
    assert select_sorted(
        collect_rows(feeds.get_rejected_records(records_df)),
        "record_no",
        "text",
        "reason",
    ) == [
        *[(0, body, "bad_json") for body in sorted(MALFORMED_DOCUMENTS)],
        *[
            (record_no, text, reason)
            for record_no, (text, reason) in numbered_objects
            if reason
        ],
    ]
    accepted = collect_rows(feeds.get_accepted_records(records_df, FEEDS["products"]))
    assert select_sorted(accepted, "product_id", "cost", "brand") == [
        ("NA", Decimal("1234567890123456.78"), " café {["),
        ("P2", None, None),
    ]


def test_inventory_includes_empty_files_and_missing_feeds(spark):
    exports = make_exports(
        spark,
        users=[None, "", "user_id\n", "user_id\nU1\nU1\nNA"],
        products=["[]", "[", None],
        Users=["user_id\nU9"],
    )
    inventory = index_by("feed", collect_rows(feeds.summarize_feeds(exports)))
    assert set(inventory) == set(FEEDS)
    assert list(inventory["users"].values()) == ["users", 1, 4, 3, 2, 1]
    assert list(inventory["products"].values()) == ["products", 1, 3, 2, 0, 1]
    assert list(inventory["orders"].values()) == ["orders", 0, 0, 0, 0, 0]


def test_record_numbers_are_preserved_across_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marginlens.sources.exports.LINES_PER_BLOCK", 49)
    lines = [f"U{i},{i % 3}" if i % 7 else "" for i in range(1, 400)]
    body = (
        BYTE_ORDER_MARK
        + "\r\n" * 300
        + "\r\n".join(["user_id,city_tier", *lines, "short"])
    )
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "a.csv").write_bytes(body.encode())
    (tmp_path / "users" / "b.csv.gz").write_bytes(gzip.compress(body.encode()))
    (tmp_path / "users" / "c.csv").write_bytes(b"")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")

    def collect_records(exports):
        rows = collect_rows(feeds.read_records(exports, [FEEDS["users"]]))
        return select_sorted(rows, "record_no", "reason", "text", "values")

    export_folder = ExportFolder(small_split_session, str(tmp_path))
    assert collect_records(export_folder) == collect_records(
        make_exports(spark, users=[body, body])
    )
    assert select_sorted(
        collect_rows(export_folder.file_counts()), "feed", "file_count"
    ) == [("users", 3)]


def read_with_stdlib(files):
    """Return the accepted records per feed and the rejects, using Python's csv and json modules."""
    accepted = {name: [] for name in FEEDS}
    rejects = []
    for file in sorted(files, key=lambda file: file["file_name"]):
        feed = FEEDS[file["feed"]]
        for record_no, fields in _parse_with_stdlib(file["body"] or "", feed):
            lineage = {"file_name": file["file_name"], "record_no": record_no}
            row_or_reason = (
                fields if isinstance(fields, str) else _cast_and_validate(fields, feed)
            )
            if isinstance(row_or_reason, str):
                rejects.append({**lineage, "feed": feed.name, "reason": row_or_reason})
            else:
                accepted[feed.name].append({**lineage, **row_or_reason})
    return accepted, rejects


def _parse_with_stdlib(body, feed):
    if feed.file_format == "json":
        try:
            yield from enumerate(json.loads(body or "[]", parse_float=Decimal), start=1)
        except ValueError:
            yield 0, "bad_json"
        return
    lines = list(
        csv.reader(
            filter(None, body.lstrip(BYTE_ORDER_MARK).replace("\r\n", "\n").split("\n"))
        )
    )
    for record_no, fields in enumerate(lines[1:], start=1):
        values = [
            None if f in ("", "NA", "N/A", "NaN", "null", "NULL") else f for f in fields
        ]
        yield record_no, (
            dict(zip(lines[0], values)) if len(fields) == len(lines[0]) else "bad_shape"
        )


def _cast_and_validate(fields, feed):
    try:
        row = {
            name: None if fields.get(name) is None else PARSERS[data_type](fields[name])
            for name, data_type in feed.columns.items()
        }
    except (ValueError, ArithmeticError):
        return "bad_value"
    return "missing_id" if any(row[name] is None for name in feed.id_columns) else row


def deduplicate_keep_first(rows, keys):
    return list(
        {tuple(row[key] for key in keys): row for row in reversed(rows)}.values()
    )


@pytest.fixture(scope="module")
def plainly_read(result, data_dirs):
    query_names = (
        "etl_files_to_facts raw_file_rejects input_inventory load_session_files"
    )
    result.start([*query_names.split(), "load_product_catalog"], "sf0.01")
    return read_with_stdlib(run_duckdb_query("FROM raw_files", data_dirs["sf0.01"]))


def test_rejects_and_inventory_match_reference_parser(result, plainly_read):
    accepted, rejects = plainly_read
    assert_same_rows(result("raw_file_rejects", "sf0.01"), rejects)
    reject_counts = Counter(row["feed"] for row in rejects)
    inventory = result("input_inventory", "sf0.01")
    assert select_sorted(
        inventory, "feed", "accepted_records", "rejected_records"
    ) == sorted((name, len(accepted[name]), reject_counts[name]) for name in FEEDS)


def test_loaded_sessions_and_products_match_reference_parser(result, plainly_read):
    accepted, _ = plainly_read
    first_by_id = index_by(
        "session_id", deduplicate_keep_first(accepted["sessions"], ["session_id"])
    )
    sessions = [
        {**r, "is_first": int(first_by_id[r["session_id"]] is r)}
        for r in accepted["sessions"]
    ]
    assert_same_rows(result("load_session_files", "sf0.01"), sessions)
    columns = [*schemas.PRODUCTS, "file_name", "record_no"]
    products = deduplicate_keep_first(accepted["products"], ["product_id"])
    assert select_sorted(
        result("load_product_catalog", "sf0.01"), *columns
    ) == select_sorted(products, *columns)


def export_worked_example(export_dir, without=()):
    tables = shops.worked_example()
    export_dir.mkdir()
    for feed in FEEDS.values():
        if feed.file_format == "csv" and feed.name not in without:
            file_stem = "ad_spend_daily" if feed.name == "ad_spend" else feed.name
            with (export_dir / f"{file_stem}.csv").open("w", newline="") as file:
                writer = csv.DictWriter(file, list(feed.columns), extrasaction="ignore")
                writer.writeheader()
                writer.writerows(tables.get(feed.table, []))
                file.write("cut off\n")
    products = [{n: row.get(n) for n in schemas.PRODUCTS} for row in tables["products"]]
    (export_dir / "products.json").write_text(
        json.dumps(products, indent=1, default=float)
    )
    return str(export_dir)


def test_export_text_is_not_shuffled_with_auto_broadcast_disabled(spark, tmp_path):
    lines = "".join(f"U{i},{i % 3}\n" for i in range(5000))
    (tmp_path / "users.csv").write_text(f"user_id,city_tier\n{lines}")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def read_exports():
        records_df = feeds.read_records(
            ExportFolder(session, str(tmp_path)), [FEEDS["users"]]
        )
        assert len(collect_rows(records_df)) == 5000

    assert (
        0
        < sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, read_exports)
        )
        < 50
    )


def test_loaded_tables_preserve_export_order_across_files(spark, data_dirs, tmp_path):
    export_dir = export_worked_example(tmp_path / "in")
    tables_dir = str(tmp_path / "tables")
    (tmp_path / "in" / "sessions_later.csv").write_text("session_id,user_id\nS6,U9\n")
    load_tables(spark, export_dir, tables_dir, date(2025, 7, 8), after_line_no=100)

    shop = Shop.open(spark, tables_dir)
    loaded = select_sorted(
        collect_rows(shop.raw("web_sessions")), "line_no", "session_id"
    )
    assert loaded == list(enumerate("S1 S1 S2 S3 S4 S5 S6 S6".split(), start=101))
    expected = run_sql_definition("fact_sessions", data_dirs["worked"])
    assert_same_rows(collect_rows(shop.fact_sessions), expected)
    with pytest.raises(FileExistsError):
        load_tables(spark, export_dir, tables_dir, date(2025, 7, 9))


def test_etl_reports_missing_feeds_and_writes_no_output(spark, tmp_path):
    export_dir = export_worked_example(tmp_path / "in", without=["orders", "campaigns"])
    with pytest.raises(feeds.MissingFeedError, match="orders, campaigns"):
        etl.run_etl(spark, export_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
