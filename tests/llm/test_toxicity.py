import math
import random

import numpy as np
import pytest

from marginlens.llm.ftrl import Ftrl, FtrlSettings
from marginlens.llm.toxicity import ToxicityModel, TrainingConfig
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    make_labels_df,
    prose,
    with_extra_columns,
)

# Synthetic insults. The two words in the last template are non-toxic when far apart.
INSULTS = ["Grobnik, snarfle!", "snarfle (wumpus)", "wumpus GROBNIK", "soggy {} turnip"]


def text_of(seed):
    """Generate a text that is toxic when the seed is a multiple of four."""
    if seed % 4:
        return f"soggy {prose(seed, 40)} turnip {prose(-seed, 20)}"
    insult = random.Random(seed).choice(INSULTS).format(f"filler{seed}")
    return f"{prose(seed, 40)} {insult} {prose(seed + 1, 20)}"


def make_training_set(spark, size):
    labels = make_labels_df(
        spark, range(size), [int(seed % 4 == 0) for seed in range(size)]
    )
    return documents(spark, [text_of(seed) for seed in range(size)]), labels


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.fit(*make_training_set(spark, 1200))


def test_ftrl_matches_two_hand_computed_updates():
    learner = Ftrl(2, FtrlSettings(alpha=0.5, beta=1, l1=0.2, l2=1))
    learner.learn(np.array([0, 1]), np.array([2.0, 0.2]), 1)
    assert learner.weights().tolist() == pytest.approx([0.8 / 5, 0])
    learner.learn(np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.16))
    sqrt_n = math.hypot(1, gradient)
    z = -1 + gradient - (sqrt_n - 1) / 0.5 * 0.16
    assert learner.weights()[0] == pytest.approx((-z - 0.2) / ((1 + sqrt_n) / 0.5 + 1))


def test_sparse_model_classifies_held_out_texts(spark, model):
    seeds = range(5000, 5400)
    scores = column(model.with_score(documents(spark, [*map(text_of, seeds)])), "score")
    assert [score >= 0.7 for score in scores] == [seed % 4 == 0 for seed in seeds]
    assert len(model.weights) < 100


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = "the a of it " * 30_000
    docs = documents(spark, [long_text + INSULTS[0], long_text, *EDGE_CASE_TEXTS])
    scores = column(model.with_score(docs), "score")
    assert scores[0] >= 0.7 and all(0 <= score < 0.5 for score in scores[1:])


def test_model_is_independent_of_partitioning(spark):
    docs, labels = make_training_set(spark, 300)
    config = TrainingConfig(max_documents=200)
    first = ToxicityModel.fit(docs, labels, config)
    second = ToxicityModel.fit(docs.repartition(5), labels.repartition(4), config)
    assert (
        np.array_equal(first.weights, second.weights)
        and first.intercept == second.intercept
    )


def test_sample_byte_limit_keeps_whole_texts_and_skips_oversized_ones(spark):
    docs, labels = make_training_set(spark, 1200)
    config = TrainingConfig(max_toxic_bytes=200 * len(text_of(0)))
    first = ToxicityModel.fit(docs, labels, config)
    oversized = documents(spark, [text_of(0) * 201], [9000]), make_labels_df(
        spark, [9000], [1]
    )
    second = ToxicityModel.fit(
        docs.union(oversized[0]), labels.union(oversized[1]), config
    )
    assert len(first.weights) and np.array_equal(first.weights, second.weights)
    assert not len(
        ToxicityModel.fit(docs, labels, TrainingConfig(max_toxic_bytes=600)).weights
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs = documents(spark, [INSULTS[0]] * 3 + [None, prose(1)], [None, 1, 1, 2, 3])
    docs = with_extra_columns(docs, "score", "label", "found")
    labels = make_labels_df(spark, [None, 1, 1, 2, 3, 3, 4], [1, 1, 1, 0, None, 0, 1])
    rows = collect_rows(ToxicityModel.fit(docs, labels).with_score(docs))
    assert len(rows) == 5 and all(
        0 < row["score"] < 1 and row["label"] == "extra" for row in rows
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = ToxicityModel.fit(*make_training_set(spark, 0))
    assert column(
        untrained.with_score(documents(spark, [prose(1), None])), "score"
    ) == [0.5, 0.5]
    assert collect_rows(untrained.with_score(documents(spark, []))) == []
