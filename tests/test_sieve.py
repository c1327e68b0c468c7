"""Tests that BitmapFilter has no false negatives, even when saturated."""

from pyspark.sql.functions import col

from marginlens import Shop
from marginlens.jobs.refresh import FactStore, classify_session_fact_changes
from marginlens.operators import sieve
from tests.helpers import assert_same_rows, run_sql_definition, collect_rows


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(10_000)
    candidates, unmatched = sieve.BitmapFilter(df.filter("id % 10 = 0")).split(df)
    candidates, unmatched = [
        [row.id for row in split_df.collect()] for split_df in (candidates, unmatched)
    ]
    assert sorted(candidates + unmatched) == list(range(10_000))
    assert set(candidates) >= set(range(0, 10_000, 10))
    assert len(candidates) < 1010


def test_saturated_bitmap_filter_returns_exact_matches(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BLOCKS", 1)
    df = spark.range(20_000)
    matched_df = sieve.BitmapFilter(df.filter("id % 2 = 0")).matching(df)
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 20_000, 2))


def test_merge_preserves_false_positive_rows(spark, data_dirs, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "BLOCKS", 1)
    shop = Shop.open(spark, data_dirs["messy"])
    store = FactStore(spark, str(tmp_path))
    store.merge(shop.delivered(col("line_no") % 5 != 0))
    before_df = store.fact_sessions.read()
    late_batch = shop.delivered(col("line_no") % 5 == 0)
    store.merge(late_batch)
    after_df = store.fact_sessions.read()
    assert_same_rows(
        collect_rows(after_df), run_sql_definition("fact_sessions", data_dirs["messy"])
    )
    status_df = classify_session_fact_changes(
        before_df, after_df, store.sessions_named_by(late_batch)
    )
    assert_same_rows(
        collect_rows(status_df),
        collect_rows(classify_session_fact_changes(before_df, after_df)),
    )
