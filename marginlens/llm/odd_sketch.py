"""Computes shingle sets, MinHash LSH bands and odd sketches for near-duplicate detection.

An odd sketch flips one bit per MinHash sample (Mitzenmacher, Pagh and Pham, "Efficient Estimation
for High Similarities using Odd Sketches", 2014). Samples shared by two sets cancel in the XOR of
their sketches, so the Hamming distance depends only on the samples that differ. The estimate is
therefore most precise for highly similar sets.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from marginlens.llm.words import GOLDEN_GAMMA, Words, distinct, mix64

_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class Sketcher:
    """Defines the near-duplicate threshold and computes the signatures used to find candidates.

    Two sets are near duplicates if their Jaccard similarity is at least `min_similarity_pct`. They
    become candidates if they agree on any of `bands` bands of `band_samples` MinHash values, and
    pass the prefilter if their sketch distance is at most `margin_sigmas` standard deviations above
    that expected at the threshold. With the defaults, the false negative rate is about 3 in
    100,000 at the threshold and 1 in ten million at 80% similarity.
    """

    shingle_words: int = 5
    min_similarity_pct: int = 75
    bands: int = 40
    band_samples: int = 5
    samples: int = 256
    sketch_bits: int = 1024
    margin_sigmas: float = 4.5

    def __post_init__(self):
        if self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")
        if not 0 < self.min_similarity_pct <= 100:
            raise ValueError("min_similarity_pct must be above 0 and at most 100")

    @cached_property
    def max_differing_bits(self) -> int:
        """The largest plausible Hamming distance between the sketches of near duplicates."""
        similarity = self.min_similarity_pct / 100
        n_bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - similarity)
        parity_bias = math.exp(-2 * expected_flips / n_bits)
        sampling_variance = (
            4 * self.samples * similarity * (1 - similarity) * parity_bias**2
        )
        collision_variance = (
            n_bits / 4 * (1 - parity_bias**2 * (1 + 4 * expected_flips / n_bits))
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(n_bits / 2 * (1 - parity_bias) + self.margin_sigmas * stddev)

    def similarity(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distances / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than `shingle_words` yields one shingle, or none if it has no words.
        """
        words = Words.of(texts)
        hashes, text_indices = words.grams(*range(self.shingle_words))
        shingle_sets = [
            *map(
                distinct,
                np.split(hashes, text_indices.searchsorted(np.arange(1, len(texts)))),
            )
        ]
        for i in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            shingle_sets[i] = _ordered_hash(
                words.hashes[None, slice(*words.offsets[i : i + 2])]
            )
        return shingle_sets

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per band for each shingle set."""
        signatures = _compute_min_hashes(shingle_sets, self.bands * self.band_samples)
        return (
            signatures.reshape(len(shingle_sets), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the odd sketch of each shingle set, packed into 64-bit words.

        Each bit is the parity of the number of MinHash samples that map to it.
        """
        signatures = _compute_min_hashes(shingle_sets, self.samples)
        n_rows = len(shingle_sets)
        n_bits = self.sketch_bits
        bit_indices = (signatures % n_bits).view(np.int64) + n_bits * np.arange(n_rows)[
            :, None
        ]
        parity = np.zeros(n_rows * n_bits, np.uint8)
        np.add.at(parity, bit_indices.ravel(), np.uint8(1))
        return np.packbits(parity & 1).view(np.int64).reshape(n_rows, -1)


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a shingle set for exact deduplication."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every left sketch and every right sketch."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_word, right_word in zip(
        left.view(np.uint64).T, right.view(np.uint64).T.copy()
    ):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances


def _compute_min_hashes(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return each set's MinHash signature, with each value salted by its permutation's seed."""
    seeds = _generate_seeds(n_permutations)
    multipliers = (seeds | 1).astype(np.uint32)
    min_hashes = np.full(
        (len(shingle_sets), n_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            chunk = shingles[start : start + _SHINGLES_PER_STEP, None].astype(np.uint32)
            np.minimum(row, (chunk * multipliers).min(axis=0), out=row)
    return mix64(min_hashes + seeds)


def _generate_seeds(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def _ordered_hash(rows: np.ndarray) -> np.ndarray:
    return mix64(rows + _generate_seeds(rows.shape[1])).sum(axis=1)
