import base64
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.llm import byte_bpe, recipe
from marginlens.llm.vocabulary import SPLIT_PATTERN, UNICODE_SPACES
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    prose,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def ranks_path(tokenizer_file):
    return tokenizer_file(recipe.MULTILINGUAL_RANKS_FILE)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return byte_bpe.RankCodec(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def whole(ranks_path):
    """Return a reference encoder that maps a text to packed token IDs in one tiktoken call."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(st.text(UNICODE_SPACES + "  aZsrel't.1!éß日\x1c\x00"), st.integers(1, 8))
def test_chunked_encoding_matches_unchunked(codec, whole, text, chunk_chars):
    assert codec.encode(text, chunk_chars) == whole(text)


@pytest.mark.parametrize("ending", ["", "word", "\nword"])
def test_encodes_long_whitespace_runs(codec, whole, ending):
    assert codec.encode("a" + " \n" * 20_000 + ending) == whole(
        "a" + " \n" * 20_000 + ending
    )
    text_over_regex_limit = "a" + " " * 1_200_000 + ending
    assert (
        codec.decode(codec.encode(text_over_regex_limit))
        == text_over_regex_limit.encode()
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks_path, whole):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2, 60_000)]
    docs_df = documents(spark, texts)
    two_step_df = byte_bpe.decode(byte_bpe.encode(docs_df, ranks_path), ranks_path)
    for result_df in (byte_bpe.round_trip(docs_df, ranks_path), two_step_df):
        table = result_df.toArrow().sort_by("doc_id")
        assert table["ids"].to_pylist() == [*map(whole, texts)]
        assert table["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_decode_returns_raw_bytes_or_null(spark, ranks_path, whole):
    character = "\N{LINEAR B SYLLABLE B008 A}"
    ids = [whole(character)[:4], None, b"\x01\x00", (60_000).to_bytes(4, "little")]
    encoded_df = spark.createDataFrame(enumerate(ids), "doc_id long, ids binary")
    partial_bytes, *rest = column(byte_bpe.decode(encoded_df, ranks_path), "decoded")
    assert 0 < len(partial_bytes) < 4 and character.encode().startswith(partial_bytes)
    assert rest == [b"", None, None]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark, ranks_path):
    docs_df = with_extra_columns(
        documents(spark, ["a b"] * 3, [None, 1, 1]), "ids", "decoded"
    )
    rows = collect_rows(byte_bpe.round_trip(docs_df, ranks_path))
    assert [(row["decoded"], row["odd.name"]) for row in rows] == [
        (b"a b", "extra")
    ] * 3


def test_handles_empty_input(spark, ranks_path):
    assert collect_rows(byte_bpe.round_trip(documents(spark, []), ranks_path)) == []
