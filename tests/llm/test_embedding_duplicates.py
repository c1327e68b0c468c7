import math

import numpy as np
import pyarrow as pa
import pytest

from marginlens.llm.byte_codes import QuantizedVectors
from marginlens.llm.embedding_duplicates import Search, group_near_duplicate_vectors
from marginlens.llm.multi_index import STRIP_CELLS, MultiIndex, normalize_rows
from tests.helpers import select_sorted, collect_rows
from tests.llm.corpus import with_extra_columns
from tests.llm.graphs import reference_component_ids

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def random_unit_vectors(seed, count):
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, 32)))


def perturb_vectors(vectors, cosine, seed):
    orthogonal = random_unit_vectors(seed, len(vectors))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def exact_adjacency_matrix(vectors):
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_nearest_cells_are_ordered_by_distance():
    vectors = random_unit_vectors(1, 500)
    index = MultiIndex.fit(vectors, 500, 4, 0.9, 0.9)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for count in (1, 5, 30, index.grid_cells):
        assert np.array_equal(
            index.nearest_cells(vectors, count), cells_by_distance[:, :count]
        )
    assert 1 < index.probes < index.grid_cells / 4


def test_recall_of_pairs_just_above_threshold(spark):
    base = random_unit_vectors(1, 1000)
    vectors = np.vstack(
        [
            base,
            3 * perturb_vectors(base[:500], 0.901, 2),
            perturb_vectors(base[500:], 0.899, 3),
        ]
    )
    result = (
        group_near_duplicate_vectors(make_embeddings_df(spark, vectors))
        .toArrow()
        .sort_by("vec_id")
    )
    n_links = result["n_links"].to_numpy()
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (n_links <= expected).all() and n_links.sum() >= 0.97 * expected.sum()


@pytest.mark.parametrize("min_cosine", [0.3, 0.9, 1.0])
def test_quantized_comparison_is_correct_and_uncertain_only_near_threshold(min_cosine):
    left = random_unit_vectors(1, 600)
    right = perturb_vectors(
        left, np.linspace(min_cosine - 0.02, min(min_cosine + 0.02, 1), 600)[:, None], 2
    )
    quantized = (QuantizedVectors.of(left), QuantizedVectors.of(right))
    cosines = left @ right.T
    is_match, is_uncertain = quantized[0].compare(quantized[1], min_cosine)
    assert np.array_equal(
        is_match[~is_uncertain], (cosines >= min_cosine)[~is_uncertain]
    )
    max_error = max(side.errors.max() for side in quantized)
    margins = np.sqrt(np.abs(2 - 2 * cosines[is_uncertain])) - math.sqrt(
        2 - 2 * min_cosine
    )
    assert max_error <= math.sqrt(32) / 254 and np.abs(margins).max() <= 4 * max_error
    row_mask, column_mask = quantized[0].hopeful(quantized[1], min_cosine)
    assert np.outer(row_mask, column_mask)[is_match | is_uncertain].all()


def test_borderline_pairs_match_brute_force_on_multi_strip_grid(spark):
    base = random_unit_vectors(1, 600)
    cosines = np.resize([0.9 + 1e-12, 0.9 - 1e-12, 0.95], 600)[:, None]
    vectors = np.vstack(
        [
            base,
            perturb_vectors(base, cosines, 2),
            perturb_vectors(base, cosines[::-1], 3),
        ]
    )
    assert (
        len(MultiIndex.fit(vectors, len(vectors), 1, 0.9, 0.5).codebooks[1])
        > STRIP_CELLS
    )

    search = Search(target_recall=1.0, min_recall=1.0, audit_rows=1800, cell_rows=1)
    result = (
        group_near_duplicate_vectors(make_embeddings_df(spark, vectors), search)
        .toArrow()
        .sort_by("vec_id")
    )
    assert np.array_equal(
        result["n_links"].to_numpy(), exact_adjacency_matrix(vectors).sum(axis=1)
    )


def test_search_expands_when_recall_is_too_low(spark):
    base = random_unit_vectors(1, 400)
    embeddings_df = make_embeddings_df(
        spark, np.vstack([base, perturb_vectors(base, 0.91, 2)])
    )
    rows = collect_rows(
        group_near_duplicate_vectors(embeddings_df, Search(target_recall=0.3))
    )
    assert sum(row["n_links"] for row in rows) >= 0.9 * 800


def test_dense_cluster_matches_brute_force_with_small_tiles(spark):
    centre = np.repeat(random_unit_vectors(1, 1), 400, axis=0)
    cluster = perturb_vectors(centre, np.linspace(0.88, 0.9999, 400)[:, None], 2)
    vectors = np.vstack(
        [random_unit_vectors(3, 300), cluster, cluster[::3], centre[:50]]
    )
    np.random.default_rng(0).shuffle(vectors)
    assert len(MultiIndex.fit(vectors, len(vectors), 16, 0.9, 0.99).balls)

    search = Search(min_recall=1.0, cell_rows=16, block_rows=64)
    rows = collect_rows(
        group_near_duplicate_vectors(make_embeddings_df(spark, vectors), search)
    )
    adjacency = exact_adjacency_matrix(vectors)
    component_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), root, n == root) for n, root in enumerate(component_ids)
    ]
    assert select_sorted(rows, *RESULT_COLUMNS) == expected


def test_handles_invalid_vectors_null_ids_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
    ] * 2 + [[1, 0, 0]]
    vectors = [
        [1, 0],
        [1, 0],
        [1e300, 0],
        [1e-300, -0.0],
        [-1, 0],
        [1, 0],
        *invalid_vectors,
    ]
    ids = [1, 1, 2, 3, 4, None, *range(10, 10 + len(invalid_vectors))]
    embeddings_df = with_extra_columns(
        make_embeddings_df(spark, vectors, ids), "key", "n_links", "cell"
    )
    assert select_sorted(
        collect_rows(group_near_duplicate_vectors(embeddings_df)), *RESULT_COLUMNS
    ) == [
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 3, 1, False),
        *((n, 0, n, True) for n in (4, *ids[6:])),
        (None, 0, None, True),
    ]


def test_vectors_with_uncommon_dimension_are_linked_to_each_other(spark):
    vectors = [[1, 0], [0, 1], [-1, 0], [0, -1], [1, 0, 0], [1, 0.1, 0], [5], [5]]
    rows = collect_rows(
        group_near_duplicate_vectors(make_embeddings_df(spark, vectors))
    )
    assert select_sorted(rows, "vec_id", "n_links", "component_id") == [
        *((n, 0, n) for n in range(4)),
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 6)],
    ]


def test_handles_empty_input_and_single_vector(spark):
    assert (
        collect_rows(group_near_duplicate_vectors(make_embeddings_df(spark, []))) == []
    )
    rows = collect_rows(
        group_near_duplicate_vectors(make_embeddings_df(spark, [[2.0]]))
    )
    assert select_sorted(rows, *RESULT_COLUMNS) == [(0, 0, 0, True)]
