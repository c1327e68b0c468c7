"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Features record presence rather than counts, so a few insults are not diluted by a long document.
A feature's value is the amount by which its log-count ratio between toxic and non-toxic texts
exceeds a threshold (after Wang and Manning, "Baselines and Bigrams", 2012). The counts are
aggregated in Spark, and thresholding leaves only a few non-zero features per training example.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
    xxhash64,
)

from marginlens.llm import batches, tables
from marginlens.llm.ftrl import Ftrl, FtrlSettings
from marginlens.llm.words import WHITESPACE, Words, distinct
from marginlens.sources import scratch

# Relative word positions and scale factor for each feature kind: unigrams, bigrams, and skip-grams
# over one or two words. Pairs are down-weighted: there are many, so more correlate by chance.
FEATURE_KINDS = {(0,): 1.0, (0, 1): 0.3, (0, 2): 0.3, (0, 3): 0.3}

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_KIND_BITS = 2
_FILTER_MASK = (1 << 22) - 1
_PRIOR_TEXTS = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample holds at most `max_documents` full texts, and is cut off before its toxic texts
    exceed `max_toxic_bytes`. Every feature in at least `min_toxic_texts` of those is a candidate.
    Each word yields up to four features and takes at least two bytes, so the byte limit also
    bounds the model size. Each epoch drops a `dropout` fraction of every example's features, so
    that detecting one insult does not depend on it co-occurring with another.
    """

    max_documents: int = 20_000
    max_toxic_bytes: int = 8 << 20
    min_toxic_texts: int = 2
    min_log_ratio: float = 1.5
    epochs: int = 8
    dropout: float = 0.4
    ftrl: FtrlSettings = FtrlSettings()


@dataclass(frozen=True)
class FeatureSet:
    """Feature hashes in ascending order."""

    keys: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        bitmap = np.zeros(_FILTER_MASK + 1, bool)
        bitmap[self.keys & _FILTER_MASK] = True
        return bitmap

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) matches, sorted by text index."""
        keys, text_indices = _extract_features(texts)
        is_candidate = self._may_hold[keys & _FILTER_MASK]
        keys = keys[is_candidate]
        text_indices = text_indices[is_candidate]
        feature_indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        pairs = distinct(
            (text_indices << 32 | feature_indices)[self.keys[feature_indices] == keys]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    """The features retained by L1 regularization, their log-odds weights and the intercept."""

    features: FeatureSet
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on the texts for a sample of `labels` (`doc_id, label`, where 1 means toxic).

        Null, conflicting and unmatched labels are ignored. Texts are deduplicated, and the minimum
        text is used for duplicate ids. With no training examples every text scores 0.5.
        """
        sampled_labels = broadcast(tables.sample_labels(labels, config.max_documents))
        by_id = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .groupBy("doc_id", "label")
        )
        with scratch.scope():
            texts = by_id.agg(F.min("text").alias("text")).drop("doc_id").distinct()
            sample = _sample_within_byte_limit(texts, config.max_toxic_bytes)
            features, feature_values = _select_features(sample, config)
            examples = _build_training_examples(sample, features)
        weights = _fit_weights(examples, feature_values, config)
        is_nonzero = weights[:-1] != 0
        log_odds = (weights[:-1] * feature_values)[is_nonzero]
        return cls(FeatureSet(features.keys[is_nonzero]), log_odds, float(weights[-1]))

    def with_score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full `text` is toxic, without a shuffle.

        Null or empty text scores the same as any text with no known features. Duplicate rows are
        scored independently, and empty input gives empty output. Other columns pass through
        unless named `score`.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)
        return batches.with_computed_columns(
            docs,
            col("text"),
            lambda texts: [model_broadcast.value.probabilities(texts)],
            "score double",
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_indices, feature_indices = self.features.found_in(texts)
        log_odds = self.intercept + np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature occurrence's key and text index. A key's top bits encode its kind."""
    words = Words.of(texts, _SEPARATORS)
    keys, text_indices = [], []
    for kind, positions in enumerate(FEATURE_KINDS):
        hashes, ngram_text_indices = words.grams(*positions)
        keys.append(hashes >> _KIND_BITS | np.uint64(kind << (64 - _KIND_BITS)))
        text_indices.append(ngram_text_indices)
    return np.concatenate(keys).view(np.int64), np.concatenate(text_indices)


def _iter_text_batches(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        texts
        for batch in record_batches
        for texts in batches.split_by_bytes(batch["text"])
    )


def _sample_within_byte_limit(texts: DataFrame, max_toxic_bytes: int) -> DataFrame:
    """Stage the texts and take them in hash order (`turn`) up to `max_toxic_bytes` of toxic text.

    A toxic text that exceeds the limit on its own is skipped, so it cannot truncate the sample.
    """
    toxic_bytes = when(col("label") == 1, octet_length("text"))
    sampling_cols = {
        "turn": xxhash64("text", "label"),
        "toxic_bytes": coalesce(toxic_bytes, lit(0)),
    }
    sample = scratch.stage(
        texts.withColumns(sampling_cols).filter(col("toxic_bytes") <= max_toxic_bytes)
    )
    sort_keys, sizes = sample.select(*sampling_cols).toArrow().sort_by("turn").columns
    keys_over_limit = sort_keys.to_numpy()[sizes.to_numpy().cumsum() > max_toxic_bytes]
    return (
        sample.filter(col("turn") < int(keys_over_limit[0]))
        if len(keys_over_limit)
        else sample
    )


def _select_features(
    sample: DataFrame, config: TrainingConfig
) -> tuple[FeatureSet, np.ndarray]:
    """Return the features whose log-count ratio exceeds `min_log_ratio`, and their values."""
    toxic_df, non_toxic_df = (
        sample.filter(col("label") == label).select("text") for label in (1, 0)
    )
    candidates, toxic_counts = _find_frequent_features(toxic_df, config)
    non_toxic_counts = _count_document_frequencies(non_toxic_df, candidates)
    num_texts, num_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    toxic_rate = (num_toxic + 1) / (num_texts + 2)
    ratio = (toxic_counts / toxic_rate + _PRIOR_TEXTS) / (
        non_toxic_counts / (1 - toxic_rate) + _PRIOR_TEXTS
    )
    kinds = candidates.keys.view(np.uint64) >> (64 - _KIND_BITS)
    feature_values = (np.log(ratio) - config.min_log_ratio) * np.array(
        [*FEATURE_KINDS.values()]
    )[kinds]
    return (
        FeatureSet(candidates.keys[feature_values > 0]),
        feature_values[feature_values > 0],
    )


def _find_frequent_features(
    texts: DataFrame, config: TrainingConfig
) -> tuple[FeatureSet, np.ndarray]:
    """Return the features in at least `min_toxic_texts` texts, and their document frequencies."""

    def count_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for batch in _iter_text_batches(record_batches):
            by_key = pa.table(_extract_features(batch), ["key", "owner"]).group_by(
                "key", use_threads=False
            )
            counts = by_key.aggregate([("owner", "count_distinct")])
            yield [
                counts[name].combine_chunks()
                for name in ("key", "owner_count_distinct")
            ]

    frequent = (
        batches.map_batches(texts, count_features, "key long, texts long")
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"))
        .filter(col("texts") >= config.min_toxic_texts)
        .toArrow()
        .sort_by("key")
    )
    return FeatureSet(frequent["key"].to_numpy()), frequent["texts"].to_numpy()


def _count_document_frequencies(texts: DataFrame, features: FeatureSet) -> np.ndarray:
    """Count the texts that contain each feature."""

    def count_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        counts = np.zeros(len(features.keys), np.int64)
        for batch in _iter_text_batches(record_batches):
            np.add.at(counts, features.found_in(batch)[1], 1)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = batches.map_batches(
        texts, count_features, "feature long, texts long"
    )
    feature_indices, totals = (
        partial_counts.groupBy("feature").sum("texts").toArrow().columns
    )
    return np.bincount(
        feature_indices.to_numpy(), totals.to_numpy(), len(features.keys)
    )


def _build_training_examples(
    sample: DataFrame, features: FeatureSet
) -> list[tuple[np.ndarray, int]]:
    """Collect each text's feature indices and label, in deterministic hash order."""

    def find_feature_indices(texts: pa.Array) -> batches.Columns:
        text_indices, feature_indices = features.found_in(texts)
        return [
            pa.ListArray.from_arrays(
                text_indices.searchsorted(np.arange(len(texts) + 1)), feature_indices
            )
        ]

    examples = batches.with_computed_columns(
        sample, col("text"), find_feature_indices, "found array<int>"
    )
    examples = examples.select("found", "label", "turn").toArrow().sort_by("turn")
    return list(zip(examples["found"].to_numpy(), examples["label"].to_pylist()))


def _fit_weights(
    examples: list[tuple[np.ndarray, int]],
    feature_values: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Train with FTRL and return one weight per feature, followed by the intercept."""
    intercept_index = len(feature_values)
    feature_values = np.append(feature_values, 1.0)
    learner = Ftrl(len(feature_values), config.ftrl)
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for example_index in rng.permutation(len(examples)):
            indices, label = examples[example_index]
            active_indices = np.append(
                indices[rng.random(len(indices)) >= config.dropout], intercept_index
            )
            learner.learn(active_indices, feature_values[active_indices], label)
    return learner.weights()
