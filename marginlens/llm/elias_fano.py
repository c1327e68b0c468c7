"""Elias-Fano encoding of a non-decreasing sequence, with a sampled select index."""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

SELECT_STRIDE = 256

_HEADER = struct.Struct("<IB")
_SAMPLE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """Stores `count` values up to `u` in about `2 + log2(u / count)` bits each. Values may repeat.

    The `width` low bits of each value are bit-packed. The high bits are unary-coded: value `i`
    sets bit `i + (value >> width)` of `high`. `samples` stores the position of every
    `SELECT_STRIDE`-th set bit, so a lookup only scans the bits between two samples.
    """

    count: int
    width: int
    samples: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be ascending")
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(width, dtype=np.uint64) & 1).astype(bool)
        set_bits = (values >> width).astype(np.int64) + np.arange(count)
        high = np.zeros((max_value >> width) + count, bool)
        high[set_bits] = True
        return cls(
            count,
            width,
            set_bits[::SELECT_STRIDE].astype(_SAMPLE),
            _pack_bits(low),
            _pack_bits(high),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        count, width = _HEADER.unpack_from(data)
        samples = np.frombuffer(data, _SAMPLE, -(-count // SELECT_STRIDE), _HEADER.size)
        bits = np.frombuffer(data, np.uint8)[_HEADER.size + samples.nbytes :]
        return cls(count, width, samples, *np.split(bits, [-(-count * width // 8)]))

    def to_bytes(self) -> bytes:
        parts = (self.samples, self.low, self.high)
        return _HEADER.pack(self.count, self.width) + b"".join(
            part.tobytes() for part in parts
        )

    def select(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values with rank in `[start, stop)` as unsigned 64-bit integers."""
        stop = self.count if stop is None else stop
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"ranks {start} to {stop} of {self.count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        sample_idx, offset = divmod(start, SELECT_STRIDE)
        later_samples = self.samples[-(-stop // SELECT_STRIDE) :]
        first_bit = int(self.samples[sample_idx])
        last_bit = int(later_samples[0]) if len(later_samples) else 8 * len(self.high)
        set_bits = (
            np.flatnonzero(_unpack_bits(self.high, first_bit, last_bit)) + first_bit
        )
        upper = set_bits[offset : offset + stop - start] - np.arange(start, stop)
        low = _unpack_bits(self.low, start * self.width, stop * self.width)
        lower = low.reshape(stop - start, self.width) << np.arange(
            self.width, dtype=np.uint64
        )
        return upper.astype(np.uint64) << self.width | lower.sum(axis=1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
