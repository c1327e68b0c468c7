"""Validate the named queries on shared tables against SQL, reference libraries or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from marginlens.llm import queries
from marginlens.sources.tables import table_path
from tests.helpers import assert_same_rows, index_by, select_sorted, collect_rows


@pytest.fixture(scope="module")
def folder(data_dirs):
    return data_dirs["sf0.01"]


def table(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


@pytest.mark.parametrize("name", ["url_verdicts", "near_duplicate_documents"])
def test_query_matches_sql_definition(spark, folder, name):
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{table_path(folder, view)}'"
            )
        result = connection.sql(queries.definition(name))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(collect_rows(getattr(queries, name)(spark, folder)), expected)


def test_stored_ids_counts_and_packing_match_reference_tokenizer(
    spark, folder, library_ids
):
    tokens_by_doc = {
        n: library_ids(text)
        for n, text in select_sorted(table(folder, "documents"), "doc_id", "text")
    }
    offsets = np.cumsum(
        [0] + [len(token_ids) + 1 for token_ids in tokens_by_doc.values()]
    )
    stored_rows = collect_rows(queries.stored_token_ids(spark, folder))
    assert select_sorted(stored_rows, "doc_id", "start", "ids_crc32") == [
        (n, offset, zlib.crc32(np.array([*tokens_by_doc[n], 2], "<u4")))
        for n, offset in zip(tokens_by_doc, offsets)
    ]
    counts = select_sorted(
        collect_rows(queries.token_counts(spark, folder)),
        "doc_id",
        "n_tokens",
        "over_limit",
    )
    assert counts == [
        (n, len(token_ids), len(token_ids) > 512)
        for n, token_ids in tokens_by_doc.items()
    ]
    pieces = collect_rows(queries.packed_sequences(spark, folder))
    assert sum(piece["n_tokens"] for piece in pieces) == offsets[-1]


def test_byte_bpe_round_trip_is_lossless(spark, folder, tokenizer_path):
    digests = select_sorted(
        collect_rows(queries.byte_bpe_round_trip(spark, folder)),
        "doc_id",
        "decoded_sha256",
    )
    texts = select_sorted(table(folder, "documents"), "doc_id", "text")
    assert digests == [
        (n, hashlib.sha256((text or "").encode()).hexdigest()) for n, text in texts
    ]


@pytest.mark.parametrize(
    "query, label, folds, fold, least",
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 3, 1, 0.9),
    ],
)
def test_held_out_accuracy_per_class(
    spark, data_dirs, query, label, folds, fold, least
):
    scores_by_id = index_by("doc_id", collect_rows(query(spark, data_dirs["sf0.1"])))
    for doc_id, row in scores_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
    labels = table(data_dirs["sf0.1"], "labels")
    held_out = [row for row in labels if scores_by_id[row["doc_id"]]["held_out"]]
    for value in (0, 1):
        predictions = [
            scores_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row[label] == value
        ]
        assert predictions.count(value) >= least * len(predictions)


def test_quality_rules_keep_good_documents_and_drop_most_bad_ones(spark, folder):
    results_by_id = index_by(
        "doc_id", collect_rows(queries.quality_rule_verdicts(spark, folder))
    )
    good_rows, bad_rows = (
        [
            results_by_id[row["doc_id"]]
            for row in table(folder, "labels")
            if row["quality"] == value
        ]
        for value in (1, 0)
    )
    assert all(row["kept"] or row["base_failed"] for row in good_rows)
    assert sum(row["kept"] for row in bad_rows) < 0.1 * len(bad_rows)


def test_embedding_link_counts_match_brute_force(spark, folder):
    ids, vectors = zip(
        *select_sorted(table(folder, "embeddings"), "vec_id", "embedding")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = select_sorted(
        collect_rows(queries.near_duplicate_embeddings(spark, folder)),
        "vec_id",
        "n_links",
    )
    assert actual == [*zip(ids, (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1)]
