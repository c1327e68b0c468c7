"""Int8 scalar quantization of unit vectors, with per-vector error bounds.

The *quantization error* is the distance between a vector and its normalized int8 code. By the
triangle inequality, the distance between two vectors differs from that between their codes by at
most the sum of their errors. The codes therefore determine exactly whether a cosine similarity
meets a threshold, unless it is very close to that threshold.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from marginlens.llm.multi_index import normalize_rows

_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class QuantizedVectors:
    """A non-empty batch of vectors, each stored as an int8 row and its quantization error."""

    rows: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> Self:
        codes = np.rint(
            unit_vectors
            / np.abs(unit_vectors).max(axis=1, keepdims=True)
            * np.iinfo(np.int8).max
        )
        errors = (
            np.linalg.norm(unit_vectors - normalize_rows(codes), axis=1)
            + _ROUNDING_MARGIN
        )
        return cls(codes.astype(np.int8), errors.astype(np.float32))

    def hopeful(self, other: Self, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Return a fast prefilter mask per side, marking vectors that may match at `min_cosine`."""
        max_distance = (
            _cosine_to_distance(min_cosine)
            + float(self.errors.max())
            + float(other.errors.max())
        )
        threshold = 1 - max_distance**2 / 2 - _ROUNDING_MARGIN
        is_candidate = (
            normalize_rows(self.rows) @ normalize_rows(other.rows).T >= threshold
        )
        return is_candidate.any(axis=1), is_candidate.any(axis=0)

    def compare(self, other: Self, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the pairs that definitely meet `min_cosine` and of the ambiguous pairs.

        All sums are over integer values, so a pair's result does not depend on its batch.
        """
        left = self.rows.astype(np.float64)
        right = other.rows.astype(np.float64)
        cosines = (
            left
            @ right.T
            / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
        )
        excess_distance = np.sqrt(np.maximum(2 - 2 * cosines, 0)) - _cosine_to_distance(
            min_cosine
        )
        error_bound = self.errors[:, None] + other.errors
        return excess_distance < -error_bound, np.abs(excess_distance) <= error_bound


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)
