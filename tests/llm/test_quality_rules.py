import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from marginlens.llm.quality_rules import LikelihoodRatio, QualityThresholds, apply_rules
from tests.helpers import select_sorted, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    junk,
    prose,
    with_extra_columns,
)

NEUTRAL_MODEL = LikelihoodRatio((0,))
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b#\n", "b#\r\n"], k=size)) for size in range(80)
    ]
    boundary_text = " ".join(map(str, [*range(85), *range(15)]))
    long_text = f"{prose(1, 60_000)}\n{prose(1, 9000)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        *map(junk, range(8)),
        "a " * 8,
        "a " * 9,
        boundary_text,
        long_text,
    ]
    rows = collect_rows(apply_rules(documents(spark, texts), NEUTRAL_MODEL))
    assert select_sorted(rows, "doc_id", *METRIC_COLUMNS) == [
        (n, *reference_metrics(t or "")) for n, t in enumerate(texts)
    ]
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_log_ratio_matches_hand_computed_example(spark):
    # Each one-word text has two n-grams: a unigram and a bigram with the start-of-text marker.
    corpus_df = documents(spark, ["good", "good", "bad", "bad", None])
    model = LikelihoodRatio.fit(
        corpus_df, documents(spark, ["good", "good"]), pseudo_count=1
    )
    result_df = apply_rules(
        documents(spark, ["good", "bad", "unseen", "", "bad unseen"]), model
    )
    expected = [math.log(3 / 2), math.log(1 / 2), 0, 0, math.log(1 / 2) / 2]
    assert column(result_df, "log_ratio") == pytest.approx(expected, abs=1e-4)


def test_rejects_low_quality_text_and_keeps_prose_outside_trusted_set(spark):
    texts = [*map(prose, range(400)), *map(junk, range(1000, 1080))]
    docs_df = documents(spark, texts)
    result_df = apply_rules(
        docs_df, LikelihoodRatio.fit(docs_df, docs_df.filter("doc_id < 150"))
    )
    assert column(result_df, "kept") == [True] * 400 + [False] * 80


def test_fit_within_matches_fit_on_trusted_subset(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *map(prose, range(40)), *map(junk, range(10))]
    )
    is_trusted = when(col("doc_id") < 40, col("doc_id") % 2 == 0)
    model = LikelihoodRatio.fit_within(
        with_extra_columns(docs_df, "token", "is_raw"), is_trusted
    )
    assert model == LikelihoodRatio.fit(docs_df, docs_df.filter(is_trusted))
    assert min(model.weights) < 0 < max(model.weights)


def test_empty_trusted_set_keeps_all_documents_with_zero_log_ratio(spark):
    docs_df = documents(spark, [prose(1), junk(1)])
    result_df = apply_rules(
        docs_df,
        LikelihoodRatio.fit(docs_df, docs_df.limit(0)),
        QualityThresholds(min_log_ratio=0),
    )
    assert (
        select_sorted(collect_rows(result_df), "log_ratio", "kept") == [(0, True)] * 2
    )


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs_df = with_extra_columns(
        documents(spark, [prose(1)] * 3, [None, 1, 1]), "KEPT", "ngrams", "x"
    )
    rows = collect_rows(apply_rules(docs_df, LikelihoodRatio.fit(docs_df, docs_df)))
    assert (
        select_sorted(rows, "n_words", "kept", "x", "odd.name")
        == [(120, True, "extra", "extra")] * 3
    )


def test_quality_filter_runs_in_one_pass_without_udfs_or_shuffles(spark):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "repeat('a ', int(id)) AS text")
    plan = (
        apply_rules(docs_df, NEUTRAL_MODEL)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("array_join") == 1
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        collect_rows(apply_rules(docs_df, LikelihoodRatio.fit(docs_df, docs_df))) == []
    )
