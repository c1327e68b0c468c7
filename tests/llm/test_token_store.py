import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from marginlens.llm.elias_fano import EliasFano
from marginlens.llm.token_store import TokenStore
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_extra_columns


def read_stored_tokens(store, id_range=None):
    rows = sorted(collect_rows(store.documents(id_range)), key=lambda row: row["start"])
    assert all(len(row["ids"]) == 4 * row["n_tokens"] for row in rows)
    return [
        (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows
    ]


def expected_token_layout(sorted_docs, library_ids, end_id):
    rows, start = [], 0
    for doc_id, text in sorted_docs:
        rows.append((doc_id, start, [*library_ids(text), end_id]))
        start += len(rows[-1][2])
    return rows


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)).map(sorted))
def test_elias_fano_round_trip(values):
    assert (
        EliasFano.from_bytes(EliasFano.of(values).to_bytes()).select().tolist()
        == values
    )


def test_elias_fano_selects_rank_ranges():
    values = np.random.default_rng(0).geometric(0.001, 1500).cumsum()
    encoded = EliasFano.of(values)
    for start, stop in [
        (0, 0),
        (0, 1),
        (255, 257),
        (256, 512),
        (700, 701),
        (1499, 1500),
    ]:
        assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        encoded.select(0, 1501)


def test_elias_fano_size_is_near_theoretical_minimum():
    values = np.random.default_rng(0).geometric(0.001, 10_000).cumsum()
    bits_per_value = 8 * len(EliasFano.of(values).to_bytes()) / len(values)
    assert bits_per_value < math.log2(math.e * values[-1] / len(values)) + 0.8


def test_elias_fano_rejects_descending_values():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])


def test_store_returns_all_documents_in_id_order(
    spark, tmp_path, tokenizer_path, library_ids
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 40_000), *map(prose, range(300))]
    ids = (np.random.default_rng(0).permutation(len(texts)) * 7 - 100).tolist()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    store = TokenStore(session, str(tmp_path))
    store.write(documents(session, texts, ids), tokenizer_path, 2, segment_bytes=20_000)

    expected = expected_token_layout(sorted(zip(ids, texts)), library_ids, 2)
    assert (
        store.segments().select("shard").distinct().count()
        == 3
        < store.segments().count()
    )
    assert read_stored_tokens(store) == expected
    assert read_stored_tokens(store, (-3, 900)) == [
        row for row in expected if -3 <= row[0] <= 900
    ]


def test_store_handles_null_duplicate_and_extreme_ids(
    spark, tmp_path, tokenizer_path, library_ids
):
    rows = [*zip([None, None, -(2**63), 5, 5, 5, 2**63 - 1], "abcddef")]
    ids, texts = zip(*reversed(rows))
    store = TokenStore(spark, str(tmp_path))
    store.write(
        with_extra_columns(documents(spark, texts, ids), "shard", "start"),
        tokenizer_path,
        70_000,
    )
    expected = expected_token_layout(rows, library_ids, 70_000)
    assert read_stored_tokens(store) == expected
    assert read_stored_tokens(store, (5, 5)) == expected[3:6]


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path, tokenizer_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), tokenizer_path, 2)
    assert read_stored_tokens(store) == []
    with pytest.raises(AnalysisException):
        store.write(documents(spark, ["later"]), tokenizer_path, 2)
