"""A quality classifier trained on pairwise document preferences (the Bradley-Terry model).

Each document's *strength* is a linear function of its text features. The probability that one
document is preferred to another is the logistic function of their difference in strength.
Documents below a strength quantile are rejected.
"""

import string
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, exp

from marginlens.llm import batches, tables
from marginlens.llm.words import Words, distinct
from marginlens.operators.quantiles import exact_quantiles

MAX_LABELLED_DOCUMENTS = 20_000
MAX_PREFERENCES = 100_000
OPPONENTS_PER_DOCUMENT = 5

# Byte classes whose relative frequencies are used as text features.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:",
    b"!?",
    b"#*$%&",
    b"|<>\\^~",
    b"()[]{}\"'`",
    b"+-=/_@",
)
# Bin edges for word length in bytes; each is the inclusive lower bound of the next bin.
WORD_SIZE_STEPS = (3, 5, 9, 15)
REPEATED_NGRAM_SIZES = (1, 2, 5)

_L2_PENALTY = 1.0
_CALIBRATION_PENALTY = 0.01
_MIN_SPREAD = 0.05
_MAX_NEWTON_STEPS = 100
_TEXT_INDEX_SHIFT = 40


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Features are the square roots of the relative frequencies of byte classes, word length bins,
    consecutive repeated words and repeated n-grams.
    """
    data, offsets = batches.to_bytes_and_offsets(texts)
    histogram = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    byte_counts = [
        histogram[:, list(byte_class)].sum(axis=1) for byte_class in BYTE_CLASSES
    ]

    words = Words.of(texts)
    length_bins = np.digitize(words.sizes, WORD_SIZE_STEPS)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    text_indices = [
        words.owners[length_bins == i] for i in range(len(WORD_SIZE_STEPS) + 1)
    ]
    text_indices.append(words.owners[1:][repeats_previous])
    text_indices.extend(
        _find_repeated_ngram_text_indices(words, size) for size in REPEATED_NGRAM_SIZES
    )
    word_counts = [
        np.bincount(indices, minlength=len(texts)) for indices in text_indices
    ]

    byte_frequencies = np.array(byte_counts) / np.maximum(np.diff(offsets), 1)
    word_frequencies = np.array(word_counts) / np.maximum(words.counts, 1)
    return np.ascontiguousarray(
        np.sqrt(np.vstack([byte_frequencies, word_frequencies])).T
    )


def build_preference_pairs(
    labels: DataFrame,
    max_documents: int = MAX_LABELLED_DOCUMENTS,
    opponents: int = OPPONENTS_PER_DOCUMENT,
) -> DataFrame:
    """Build `winner, loser` pairs from a sample of at most `max_documents` `doc_id, label` rows.

    A document labelled 1 is preferred to one labelled 0. Each majority-class document is paired
    with `opponents` minority-class documents. Returns no pairs if only one class is present.
    """
    sample = tables.sample_labels(labels, max_documents).toArrow()
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["label"].to_numpy() == 1
    positives = ids[is_positive]
    negatives = ids[~is_positive]
    pairs_per_round = (
        max(len(positives), len(negatives)) if len(positives) and len(negatives) else 0
    )
    rng = np.random.default_rng(0)
    winners, losers = (
        np.concatenate(
            [
                np.resize(rng.permutation(side), pairs_per_round)
                for _ in range(opponents)
            ]
        )
        for side in (positives, negatives)
    )
    pairs = pa.table({"winner": winners, "loser": losers})
    return labels.sparkSession.createDataFrame(pairs, "winner long, loser long")


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model with a calibration from strength to the log-odds of being a winner."""

    weights: np.ndarray
    odds_slope: float
    odds_intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_preferences: int = MAX_PREFERENCES,
    ) -> Self:
        """Fit the model by minimising logistic loss on at most `max_preferences` sampled pairs.

        `winner` and `loser` reference `doc_id`; pairs with a null or unknown id are ignored. For
        duplicate ids, the row whose feature vector sorts first is used. With no valid pairs, all
        documents get the same strength and none is expected to lose.
        """
        non_null_pairs = preferences.select("winner", "loser").dropna()
        sample = tables.sample_by_hash(non_null_pairs, max_preferences).toArrow()
        pairs = np.column_stack([column.to_numpy() for column in sample.columns])
        ids, features = _collect_features(docs, distinct(pairs.ravel()))
        winners, losers = ids.searchsorted(pairs[np.isin(pairs, ids).all(axis=1)]).T
        if not len(winners):
            return cls(np.zeros(1), 0.0, np.inf)

        scale = np.maximum(features.std(axis=0), _MIN_SPREAD)
        weights = (
            _fit_logistic_regression(
                (features[winners] - features[losers]) / scale, _L2_PENALTY
            )
            / scale
        )
        strengths = features @ weights
        midpoint = (strengths[winners].mean() + strengths[losers].mean()) / 2
        wins, losses = (
            np.bincount(side, minlength=len(ids)) for side in (winners, losers)
        )
        design_matrix = np.column_stack([strengths - midpoint, np.ones(len(ids))])
        slope, intercept = _fit_logistic_regression(
            np.sign(wins - losses)[:, None] * design_matrix, _CALIBRATION_PENALTY
        )
        return cls(weights, float(slope), float(intercept - slope * midpoint))

    def with_strength(self, docs: DataFrame) -> DataFrame:
        """Add a `strength` column computed from the full `text`, without a shuffle.

        Null or empty texts have strength 0. Duplicate rows are each scored, and empty input gives
        empty output. An existing `strength` column is replaced; other columns pass through.
        """

        def compute_strength(texts: pa.Array) -> batches.Columns:
            return [(extract_text_features(texts) * self.weights).sum(axis=1)]

        return batches.with_computed_columns(
            docs, col("text"), compute_strength, "strength double"
        )

    def cut(
        self, scored_docs: DataFrame, reject_fraction: float | None = None
    ) -> float:
        """Return the rejection threshold: the exact `reject_fraction` quantile of `strength`.

        `scored_docs` should be materialized. `reject_fraction` defaults to the expected fraction of
        losers, so a clean corpus does not lose a fixed percentage of its documents. Returns 0 for
        empty input.
        """
        if reject_fraction is None:
            log_odds = col("strength") * self.odds_slope + self.odds_intercept
            n_rows, expected_losers = scored_docs.agg(
                count("*"), F.sum(1 / (1 + exp(log_odds)))
            ).first()
            midpoint_fraction = (round(expected_losers or 0) - 0.5) / max(n_rows - 1, 1)
            reject_fraction = min(max(midpoint_fraction, 0.0), 1.0)
        return (
            exact_quantiles(scored_docs, ["strength"], [reject_fraction])["strength"][0]
            or 0.0
        )


def strength_to_score(threshold: float, passing_score: float) -> Column:
    """Map `strength` to a 0-1 score that equals `passing_score` at `threshold`; ties pass."""
    return passing_score / (
        passing_score + (1 - passing_score) * exp(threshold - col("strength"))
    )


def _find_repeated_ngram_text_indices(words: Words, ngram_size: int) -> np.ndarray:
    """Return the text index of each n-gram that repeats an earlier one in the same text."""
    hashes, text_indices = words.grams(*range(ngram_size))
    keys = np.sort(
        text_indices << _TEXT_INDEX_SHIFT
        | (hashes >> (64 - _TEXT_INDEX_SHIFT)).view(np.int64)
    )
    return keys[1:][keys[1:] == keys[:-1]] >> _TEXT_INDEX_SHIFT


def _collect_features(
    docs: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and feature matrix for the `doc_ids` that exist in `docs`."""
    id_lookup = docs.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
    doc_features = batches.with_computed_columns(
        docs.select("doc_id", "text").join(broadcast(id_lookup), "doc_id", "left_semi"),
        col("text"),
        lambda texts: [batches.to_list_array(extract_text_features(texts))],
        "measures array<double>",
    )
    collected = (
        doc_features.groupBy("doc_id")
        .agg(F.min("measures").alias("measures"))
        .toArrow()
    )
    collected = collected.sort_by("doc_id")
    features = (
        batches.to_matrix(collected["measures"].combine_chunks())
        if len(collected)
        else np.empty(0)
    )
    return collected["doc_id"].to_numpy(), features


def _fit_logistic_regression(features: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit L2-regularised logistic regression with Newton's method.

    Returns the weights that minimise `sum(log(1 + exp(-features @ w))) + l2_penalty * w @ w / 2`.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -features @ weights).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, features @ weights))
        hessian = (
            features.T * error_probs * (1 - error_probs)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ error_probs - l2_penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
