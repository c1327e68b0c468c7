"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from marginlens.llm.batches import sizes_to_offsets, to_bytes_and_offsets

WHITESPACE = b" \t\n\v\f\r"

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than `numpy.unique` on hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. The words of text `i` start at `offsets[i]`."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Self:
        """Lower-case A-Z, split the texts on the given ASCII separators and hash each word."""
        data, text_offsets = to_bytes_and_offsets(texts)
        lowered = data.tobytes().lower()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(lowered.translate(is_word_byte), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            _hash_spans(lowered, starts, sizes),
            sizes,
            starts.searchsorted(text_offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def grams(self, *positions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each n-gram at these ascending relative positions.

        Positions (0, 1) give bigrams, and (0, 2) give skip-grams that skip one word.
        """
        count = max(len(self.hashes) - positions[-1], 0)
        hashes = np.zeros(count, np.uint64)
        for position in positions:
            hashes = mix64(
                hashes + self.hashes[position : position + count] + np.uint64(position)
            )
        text_indices = self.owners[:count]
        within_text = text_indices == self.owners[positions[-1] :]
        return hashes[within_text], text_indices[within_text]


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunk hashes, salted with their distance to its end."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    chunk_counts = (sizes + 7) >> 3
    chunk_offsets = sizes_to_offsets(chunk_counts)
    byte_offsets = np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    ) + 8 * np.arange(chunk_offsets[-1])
    remaining_bytes = np.repeat(starts + sizes, chunk_counts) - byte_offsets
    chunks = uint64_view[byte_offsets] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes.view(np.uint64)), chunk_offsets[:-1]
    )
