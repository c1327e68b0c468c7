import numpy as np
import pytest

from marginlens.llm.quality_ranking import (
    QualityRanker,
    build_preference_pairs,
    strength_to_score,
)
from marginlens.sources import scratch
from tests.helpers import select_sorted, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    junk,
    make_labels_df,
    prose,
    with_extra_columns,
)


def make_mixed_quality_texts(seeds):
    return [junk(seed // 5) if seed % 5 == 0 else prose(seed) for seed in seeds]


def scores(ranker, docs_df, reject_share=None):
    ranked_df = scratch.stage(
        ranker.with_strength(docs_df).select("doc_id", "strength")
    )
    scored_df = ranked_df.withColumn(
        "score", strength_to_score(ranker.cut(ranked_df, reject_share), 0.3)
    )
    return np.array(column(scored_df, "score"))


@pytest.fixture(scope="module")
def ranker(spark):
    labels_df = make_labels_df(
        spark, range(200), [int(seed % 5 > 0) for seed in range(200)]
    )
    return QualityRanker.fit(
        documents(spark, make_mixed_quality_texts(range(200))),
        build_preference_pairs(labels_df),
    )


def test_classifies_held_out_documents(spark, ranker):
    passed = (
        scores(ranker, documents(spark, make_mixed_quality_texts(range(1000, 1300))))
        >= 0.3
    )
    assert passed.tolist() == [seed % 5 > 0 for seed in range(1000, 1300)]


def test_rejects_only_requested_fraction_of_clean_corpus(spark, ranker):
    docs_df = documents(spark, [prose(seed) for seed in range(1000, 1200)])
    assert (scores(ranker, docs_df) < 0.3).sum() == 0
    assert (scores(ranker, docs_df, reject_share=0.25) < 0.3).sum() == 50


def test_learns_ranking_from_graded_preferences(spark):
    texts = [f"{prose(seed, 100)} {'#' * 20 * (seed % 10)}" for seed in range(100)]
    pairs = [(a, b) for a in range(80) for b in range(80) if a % 10 + 1 == b % 10]
    preferences_df = spark.createDataFrame(
        [*pairs, (1, None), (1, 999)], "winner long, loser long"
    )
    docs_df = documents(spark, texts)
    held_out_strengths = column(
        QualityRanker.fit(docs_df, preferences_df).with_strength(docs_df), "strength"
    )[90:]
    assert held_out_strengths == sorted(held_out_strengths, reverse=True)


def test_preference_pairs_are_bounded_and_skip_invalid_labels(spark):
    ids = [*range(50), 50, 50, 51, 52, None]
    labels_df = make_labels_df(spark, ids, [0] * 10 + [1] * 40 + [0, 1, None, 7, 1])
    pairs = select_sorted(
        collect_rows(build_preference_pairs(labels_df, opponents=3)), "winner", "loser"
    )
    assert len(pairs) == 120 and all(
        10 <= winner < 50 and loser < 10 for winner, loser in pairs
    )
    capped_pairs = build_preference_pairs(labels_df, max_documents=20).toArrow()
    assert (
        len({*capped_pairs["winner"].to_pylist(), *capped_pairs["loser"].to_pylist()})
        == 20
    )


def test_scores_edge_case_and_long_texts(spark, ranker):
    actual = scores(
        ranker, documents(spark, [*EDGE_CASE_TEXTS, junk(2, 60_000), prose(1, 60_000)])
    )
    assert (
        ((0 <= actual) & (actual <= 1)).all()
        and actual[0] == actual[1]
        and actual[-2] < actual[-1]
    )


def test_single_class_training_scores_all_documents_at_threshold(spark):
    docs_df = documents(spark, make_mixed_quality_texts(range(10)))
    model = QualityRanker.fit(
        docs_df, build_preference_pairs(make_labels_df(spark, [1, 2], [1, 1]))
    )
    assert scores(model, docs_df).tolist() == [0.3] * 10


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs_df = documents(spark, [prose(1)] * 3 + [junk(2)], [None, 1, 1, 2])
    docs_df = with_extra_columns(docs_df, "strength", "measures")
    model = QualityRanker.fit(
        docs_df, build_preference_pairs(make_labels_df(spark, [1, 1, 2], [1, 1, 0]))
    )
    good_strength, duplicate_strength, bad_strength, null_id_strength = column(
        model.with_strength(docs_df), "strength"
    )
    assert good_strength == duplicate_strength == null_id_strength > bad_strength


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    model = QualityRanker.fit(
        docs_df, build_preference_pairs(make_labels_df(spark, [1, 2], [1, 0]))
    )
    assert len(scores(model, docs_df)) == 0
