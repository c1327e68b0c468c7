from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marginlens.llm import batch_encoder, batches
from marginlens.llm.token_counts import with_token_counts
from marginlens.llm.vocabulary import UNICODE_SPACES
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    prose,
    with_extra_columns,
)

FRAGMENTS = [*UNICODE_SPACES, *"  aZs't.1!<|éàß日\x1c\x7f\x00", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return batch_encoder.encoder_for(Path(tokenizer_path).read_bytes())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5),
    st.integers(1, 60),
)
def test_chunked_encoding_matches_unchunked(encoder, library_ids, texts, chunk_bytes):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), chunk_bytes)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        *map(library_ids, texts)
    ]


def test_full_cache_does_not_affect_counts(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(batch_encoder, "MAX_CACHED_PIECES", 10)
    text = prose(1, 2000)
    assert encoder.count(pa.array([text]), 500).tolist() == [len(library_ids(text))]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 10] * 30 + [None, "y" * 500] + ["z"] * 200)
    slices = list(batches.split_by_bytes(texts, 100))
    assert [len(batch) for batch in slices] == [10, 10, 10, 2, 100, 100]
    assert pa.concat_arrays(slices) == texts.fill_null("")


def test_counts_match_reference_tokenizer(spark, tokenizer_path, library_ids):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2, 60_000)]
    counts_df = with_token_counts(
        documents(spark, texts), tokenizer_path, batch_bytes=4096
    )
    table = counts_df.toArrow().sort_by("doc_id")
    assert table["n_tokens"].to_pylist() == [len(library_ids(text)) for text in texts]
    assert table["n_bytes"].to_pylist() == [
        len((text or "").encode()) for text in texts
    ]


def test_skips_chunking_for_tokenizers_without_safe_boundaries(spark, tokenizer_file):
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, prose(3, 2000))]
    sentencepiece_path = tokenizer_file("piece_bpe_32k.model")
    word_bpe_path = tokenizer_file("word_bpe_49k.json")
    expected = {
        sentencepiece_path: SentencePieceProcessor(
            model_file=sentencepiece_path
        ).encode(texts),
        word_bpe_path: Tokenizer.from_file(word_bpe_path).encode_batch(
            texts, add_special_tokens=False
        ),
    }
    for path, encoded in expected.items():
        counts_df = with_token_counts(documents(spark, texts), path, batch_bytes=256)
        assert np.array_equal(column(counts_df, "n_tokens"), [*map(len, encoded)])


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark, tokenizer_path):
    docs_df = with_extra_columns(
        documents(spark, ["a b"] * 3, [None, 1, 1]), "N_TOKENS", "n_bytes"
    )
    rows = collect_rows(with_token_counts(docs_df, tokenizer_path))
    assert [(r["n_bytes"], r["n_tokens"], r["odd.name"]) for r in rows] == [
        (3, 2, "extra")
    ] * 3


def test_invalid_utf8_counts_as_replacement_characters(
    spark, tokenizer_path, library_ids
):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.range(1).select(lit(b"ab \xff cd").cast("string").alias("text"))
    expected = len(library_ids("ab \N{REPLACEMENT CHARACTER} cd"))
    assert (
        with_token_counts(docs_df, tokenizer_path).select("n_tokens").first()[0]
        == expected
    )


def test_handles_empty_input(spark, tokenizer_path):
    assert collect_rows(with_token_counts(documents(spark, []), tokenizer_path)) == []
