"""Matches many glob patterns at once with a bit-parallel Shift-And automaton."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from marginlens.llm.batches import to_bytes_and_offsets

# The transition masks take 64 bytes per state and are serialized to every task.
MAX_STATES = 1 << 20

_STATE_WORDS_PER_STEP = 1 << 16
_STEPS_PER_SETTLED_CHECK = 16

_BYTES = np.arange(256)
_ANY, _NONE = _BYTES >= 0, _BYTES < 0
_NOT_SLASH = _BYTES != ord("/")
_CONTINUATION = _BYTES >> 6 == 0b10


class GlobAutomaton:
    """Multi-pattern glob matcher.

    `?` matches one character and `*` any sequence of characters, both excluding `/`. `**` matches
    any sequence, including `/`.

    Each glob has one start state plus one state per literal byte or `?`, packed as bits into
    64-bit words. For each input byte, an active state transitions to the next if the `advance`
    mask allows it, and stays active if the `stay` mask does. Matching therefore takes one step per
    byte regardless of the number of wildcards, with no backtracking.
    """

    def __init__(self, globs: Sequence[str]):
        if sum(len(glob.encode()) + 1 for glob in globs) > MAX_STATES:
            raise ValueError(f"the globs need more than {MAX_STATES} states")
        states = [
            (glob_index, *state)
            for glob_index, glob in enumerate(globs)
            for state in _compile_states(glob)
        ]
        glob_indices, entry_masks, loop_masks = zip(*states or [(-1, _NONE, _NONE)])
        self._owners = np.array(glob_indices)
        self._advance = _pack_words(np.array(entry_masks).T)
        self._stay = _pack_words(np.array(loop_masks).T)
        self._start = _pack_words(np.diff(self._owners, prepend=-1) != 0)
        self._accept = _pack_words(np.diff(self._owners, append=-1) != 0)
        self._undecided = ~(self._accept & np.bitwise_and.reduce(self._stay))

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, _STATE_WORDS_PER_STEP // len(self._start))
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self._accept
            )
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            matches[start : start + batch_size] = np.where(
                bits.any(1), self._owners[bits.argmax(1)], -1
            )
        return matches

    def _final_states(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(texts)
        length_order = np.argsort(np.diff(offsets))
        starts = offsets[length_order]
        lengths = np.diff(offsets)[length_order]
        states = np.tile(self._start, (len(texts), 1))
        for position in range(lengths[-1]):
            n_finished = lengths.searchsorted(position, "right")
            active = states[n_finished:]
            byte = data[starts[n_finished:] + position]
            if (
                position % _STEPS_PER_SETTLED_CHECK == 0
                and not (active & self._undecided).any()
            ):
                break
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._advance[byte] | active & self._stay[byte]
        return states[np.argsort(length_order)]


def _compile_states(glob: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte masks for the incoming transition and the self-loop of each glob state."""
    entry_mask, loop_mask = _NONE, _NONE
    for token in re.findall(rb"(?s)\*+|.", glob.encode()):
        if token.startswith(b"*"):
            loop_mask = _NOT_SLASH if token == b"*" else _ANY
            continue
        yield entry_mask, loop_mask
        if token == b"?":
            entry_mask = _NOT_SLASH & ~_CONTINUATION
            loop_mask = _CONTINUATION
        else:
            entry_mask, loop_mask = _BYTES == token[0], _NONE
    yield entry_mask, loop_mask


def _pack_words(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")
