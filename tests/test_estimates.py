"""Test sketches, Markov attribution and propensity scores against exact or brute-force results."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from marginlens import Shop
from marginlens.operators import facts, markov, propensity
from tests.helpers import index_by, select_sorted, collect_rows

QUERIES = ["approx_margin_fence", "markov_attribution"]


def reference_conversion_probability(transitions, removed_channel=None):
    """Compute conversion probability by propagating mass from the start state until absorbed."""
    outgoing_counts = Counter()
    for (source, _), count in transitions.items():
        outgoing_counts[source] += count
    mass, converted = {"<start>": 1.0}, 0.0
    while sum(mass.values()) > 1e-15:
        next_mass = Counter()
        for (source, target), count in transitions.items():
            next_mass[target] += mass.get(source, 0) * count / outgoing_counts[source]
        converted += next_mass["<conversion>"]
        mass = {
            state: m
            for state, m in next_mass.items()
            if state in outgoing_counts and state != removed_channel
        }
    return converted


@pytest.mark.parametrize(("size", "block_states"), [(40, 16), (3000, 1024)])
def test_blockwise_removal_effects_match_iterative_reference(spark, size, block_states):
    rng = np.random.default_rng(0)
    channels = np.arange(size).astype(str)
    transition_counts = rng.integers(1, 9, (size, size)) * (
        rng.random((size, size)) < 5 / size
    )
    starts = transition_counts.sum(axis=1) + 5
    conversions = rng.integers(0, 5, size)
    sources, targets = np.nonzero(transition_counts)
    transitions = {
        "source": [None] * size + channels[sources].tolist(),
        "channel": [*channels, *channels[targets]],
        "visits": [*starts, *transition_counts[sources, targets]],
        "conversions": [*conversions] + [0] * len(sources),
    }
    effects = markov.compute_removal_effects(
        spark.createDataFrame(pa.table(transitions)), block_states
    )
    actual = index_by("channel", collect_rows(effects))
    assert len(actual) == size

    touches = starts + transition_counts.sum(axis=0)
    transition_probs = transition_counts / touches[:, None]
    for removed_idx in (0, 17, size - 1):
        mass, converted = starts.astype(float), 0.0
        while mass.sum() > 1e-9:
            mass[removed_idx] = 0
            mass, converted = mass @ transition_probs, converted + mass @ (
                conversions / touches
            )
        expected = 1 - converted / conversions.sum()
        assert actual[channels[removed_idx]]["removal_effect"] == pytest.approx(
            expected
        )


def test_propensity_model_fits_high_cardinality_device_feature(spark):
    feature_counts = spark.range(5000).selectExpr(
        "'train' AS split",
        *(
            f"{'id' if name == 'device' else 'NULL'} AS {name}"
            for name in propensity.FEATURES
        ),
        "1000 AS sessions",
        "IF(id % 2 = 0, 10, 300) AS purchases",
    )
    for row in collect_rows(propensity.with_scores(feature_counts)):
        assert row["score"] == pytest.approx(row["purchases"] / 1000, abs=0.025)


def test_scores_ignore_test_labels_and_handle_unseen_categories(spark, data_dirs):
    outcomes = facts.fact_to_outcomes(
        Shop.open(spark, data_dirs["worked"]).fact_sessions
    )
    is_test_day = col("session_date") == "2025-07-07"

    def compute_scores(purchased, sessions=outcomes):
        labelled = sessions.withColumn("order_count", purchased.cast("int"))
        return select_sorted(
            collect_rows(propensity.score_sessions(labelled)), "session_id", "score"
        )

    is_first_session = col("session_id") == "S1"
    baseline = compute_scores(is_first_session)
    assert len(baseline) == 6 and all(0 < score < 1 for _, score in baseline)
    assert compute_scores(is_first_session | is_test_day) == [
        pytest.approx(row) for row in baseline
    ]
    assert all(0 < score < 0.5 for _, score in compute_scores(is_test_day))
    assert {
        score
        for _, score in compute_scores(is_first_session, outcomes.filter(is_test_day))
    } == {None}
