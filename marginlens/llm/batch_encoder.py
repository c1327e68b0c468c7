"""Tokenize Arrow text batches with a word-level cache, exactly matching the tokenizer's output.

A byte-level BPE tokenizer pre-tokenizes text with a regex before merging bytes. Splitting where
that regex always splits gives segments that encode to the same ids as the full text. Each batch
is therefore split into segments, only distinct uncached segments are sent to the tokenizer, and
very long texts are processed one chunk of segments at a time. Other tokenizers get unsplit texts.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise, product

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marginlens.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
)
from marginlens.llm.vocabulary import UNICODE_SPACES

RUN_BYTES = 2 << 20
# The tokenizer uses about 1 KB of memory per segment in a call.
PIECES_PER_CALL = 512
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_BYTES = 48

TOKEN_ID = np.dtype("<u4")


class SafeBoundaries:
    """Positions where the pre-tokenizer regex always ends a match, regardless of context."""

    def __init__(self, added_tokens: list[str]):
        is_boundary = np.zeros((256, 256), bool)
        ascii_spaces = list(string.whitespace.encode())
        is_boundary[ord(" ") + 1 :, ascii_spaces] = True
        for letter, punct in product(
            string.ascii_letters.encode(), string.punctuation.encode()
        ):
            is_boundary[letter, punct] = True
        for token in added_tokens:
            for pair in pairwise(token.encode()):
                is_boundary[pair] = False
        is_space_suffix = np.zeros((256, 256), bool)
        for space in UNICODE_SPACES:
            if not space.isascii():
                is_space_suffix[tuple(space.encode()[-2:])] = True
        self._cuts_between = is_boundary.ravel()
        self._ends_a_space = is_space_suffix.ravel()

    def within(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which a UTF-8 buffer can be split safely."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        candidates = np.flatnonzero(self._cuts_between[pairs[1:]])
        return candidates[~self._ends_a_space[pairs[candidates]]] + 2


class BatchEncoder:
    """Computes token ids or counts without adding special tokens, truncating or padding."""

    def __init__(
        self,
        encode_batch: Callable[[list[str]], list[list[int]]],
        boundaries: SafeBoundaries | None,
    ):
        self._encode_all = encode_batch
        self._boundaries = boundaries
        self._known: dict[bytes, bytes] = {}

    def count(self, texts: pa.Array, chunk_bytes: int = RUN_BYTES) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for _, chunk_counts in self._runs(texts, chunk_bytes):
            counts += chunk_counts
        return counts

    def encode(
        self, texts: pa.Array, chunk_bytes: int = RUN_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids = [np.empty(0, TOKEN_ID)]
        counts = np.zeros(len(texts), np.int64)
        for segments, chunk_counts in self._runs(texts, chunk_bytes):
            ids.append(
                to_bytes_and_offsets(segments.dictionary_decode())[0].view(TOKEN_ID)
            )
            counts += chunk_counts
        return np.concatenate(ids), sizes_to_offsets(counts)

    def _runs(
        self, texts: pa.Array, size: int
    ) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
        """Yield per-segment token ids and per-text counts for each chunk of about `size` bytes."""
        data, offsets = to_bytes_and_offsets(texts)
        for splits in self._cuts(data, offsets, size):
            segments = to_binary_array(data, splits).dictionary_encode()
            ids = pa.array(
                self._look_up(segments.dictionary.to_numpy(False)), pa.large_binary()
            )
            lengths = np.diff(to_bytes_and_offsets(ids)[1]) // TOKEN_ID.itemsize
            token_offsets = sizes_to_offsets(lengths[segments.indices.to_numpy()])
            first_segments = splits.searchsorted(offsets.clip(splits[0], splits[-1]))
            encoded = pa.DictionaryArray.from_arrays(segments.indices, ids)
            yield encoded, np.diff(token_offsets[first_segments])

    def _cuts(
        self, data: np.ndarray, offsets: np.ndarray, size: int
    ) -> Iterator[np.ndarray]:
        """Yield the segment boundary offsets for each chunk."""
        start = 0
        for window_start in range(0, len(data), size):
            window = data[window_start : window_start + size]
            is_split = np.zeros(len(window) + 1, bool)
            is_split[
                offsets[(offsets > window_start) & (offsets <= window_start + size)]
                - window_start
            ] = True
            if self._boundaries:
                is_split[self._boundaries.within(window)] = True
            if is_split.any():
                splits = np.concatenate(
                    [[start], np.flatnonzero(is_split) + window_start]
                )
                start = splits[-1]
                yield splits

    def _look_up(self, segments: np.ndarray) -> list[bytes]:
        """Return packed token ids for distinct segments, tokenizing only the cache misses."""
        if len(self._known) > MAX_CACHED_PIECES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), MAX_CACHED_PIECES // 2))
        packed = list(map(self._known.get, segments))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        batches = np.split(
            segments[misses], range(PIECES_PER_CALL, len(misses), PIECES_PER_CALL)
        )
        encoded = (
            self._encode_all([segment.decode() for segment in batch])
            for batch in batches
        )
        for i, ids in zip(misses, chain.from_iterable(encoded)):
            packed[i] = np.array(ids, TOKEN_ID).tobytes()
            if len(segments[i]) <= MAX_CACHED_PIECE_BYTES:
                self._known[segments[i]] = packed[i]
        return packed


@lru_cache(maxsize=1)
def encoder_for(file: bytes) -> BatchEncoder:
    """Load an encoder from `tokenizers` JSON or a SentencePiece model, cached across tasks."""
    if not file.startswith(b"{"):
        processor = SentencePieceProcessor(model_proto=file)
        return BatchEncoder(lambda texts: processor.encode(texts, num_threads=1), None)

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return BatchEncoder(encode_batch, _get_safe_boundaries(json.loads(file)))


def _get_safe_boundaries(config: dict) -> SafeBoundaries | None:
    """Return safe boundaries if preprocessing uses only the split regex and plain added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    can_split = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    return (
        SafeBoundaries([token["content"] for token in added_tokens])
        if can_split
        else None
    )
