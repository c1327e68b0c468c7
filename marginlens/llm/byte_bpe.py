"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into binary values as little-endian uint32, so a trainer can memory-map them
directly. Each operator adds columns without a shuffle. Duplicate rows are preserved, empty input
gives empty output, and other columns pass through unless they share a name with an output column.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from marginlens.llm import batches, vocabulary
from marginlens.llm.vocabulary import SPLIT_PATTERN, UNICODE_SPACES

CHUNK_CHARS = 16_384

_TOKEN_ID = np.dtype("<u4")
_SPACE = f"[{UNICODE_SPACES}]"
_NON_SPACE = f"[^{UNICODE_SPACES}]"
# The split pattern always ends a match where whitespace begins, and where a letter is followed by
# a digit or punctuation.
_SAFE_BOUNDARY = re.compile(rf"(?<={_NON_SPACE}){_SPACE}|(?<=[A-Za-z])[!-@]")
# A single match of the split pattern that is long enough to overflow tiktoken's regex stack.
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{CHUNK_CHARS},}})(?!{_NON_SPACE})"
)


class RankCodec:
    """BPE codec for a vocabulary of `<base64 token> <rank>` lines, without special tokens."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = self._splitting_by(SPLIT_PATTERN)

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> bytes:
        """Encode the full text to packed token ids, in chunks of about `chunk_chars`."""
        return b"".join(
            map(self._encode_chunk, split_at_safe_boundaries(text, chunk_chars))
        )

    def decode(self, ids: bytes) -> bytes | None:
        """Decode packed ids to bytes, or return None if they are truncated or out of vocabulary."""
        if len(ids) % _TOKEN_ID.itemsize:
            return None
        try:
            return self._encoding.decode_bytes(np.frombuffer(ids, _TOKEN_ID).tolist())
        except KeyError:
            return None

    def _encode_chunk(self, chunk: str) -> bytes:
        parts = (
            _LONG_WHITESPACE_RUN.split(chunk)
            if len(chunk) > 2 * CHUNK_CHARS
            else [chunk]
        )
        return b"".join(
            _encode_to_bytes(self._unsplit_encoding if i % 2 else self._encoding, part)
            for i, part in enumerate(parts)
        )

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return self._splitting_by(r"(?s).+")

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add an `ids` column with the token ids of `text`, without truncation.

    Null or empty text produces empty ids. Invalid UTF-8 is encoded as replacement characters.
    """

    def encode_batch(codec: RankCodec, texts: list[str]) -> batches.Columns:
        return [list(map(codec.encode, texts))]

    return _with_codec_columns(
        docs, make_valid_utf8("text"), ranks_path, encode_batch, "ids binary"
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a `decoded` column with the raw bytes for `ids`, which may start or end mid-character.

    Null or empty ids decode to empty bytes. Truncated or out-of-vocabulary ids decode to null.
    """

    def decode_batch(codec: RankCodec, ids: list[bytes]) -> batches.Columns:
        return [list(map(codec.decode, ids))]

    return _with_codec_columns(
        df, col("ids"), ranks_path, decode_batch, "decoded binary"
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply `encode` then `decode` in a single pass through the Python workers."""

    def round_trip_batch(codec: RankCodec, texts: list[str]) -> batches.Columns:
        ids = list(map(codec.encode, texts))
        return [ids, list(map(codec.decode, ids))]

    text = make_valid_utf8("text")
    return _with_codec_columns(
        docs, text, ranks_path, round_trip_batch, "ids binary, decoded binary"
    )


def _with_codec_columns(
    df: DataFrame,
    input_col: Column,
    ranks_path: str,
    compute: Callable[[RankCodec, list], batches.Columns],
    schema: str,
) -> DataFrame:
    ranks_broadcast = vocabulary.broadcast_file(df.sparkSession, ranks_path)

    def apply_codec(values: pa.Array) -> batches.Columns:
        return compute(_get_codec(ranks_broadcast.value), values.to_pylist())

    return batches.with_computed_columns(df, input_col, apply_codec, schema)


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> RankCodec:
    return RankCodec(rank_file)


def _encode_to_bytes(encoding: tiktoken.Encoding, text: str) -> bytes:
    if not text:
        return b""
    return (
        encoding.encode_to_numpy(text, disallowed_special=())
        .astype(_TOKEN_ID)
        .tobytes()
    )
