from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack,
    estimate_training_costs,
)
from tests.helpers import select_sorted, collect_rows
from tests.llm.corpus import with_extra_columns

COSTS = estimate_training_costs([16, 32, 64], overhead_tokens=4, attention_tokens=256)


def make_lengths_df(spark, sizes, ids=None):
    ids = range(len(sizes)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "n_tokens": pa.array(sizes, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def assert_contiguous_and_get_sizes(rows, key_column, offset_column):
    """Assert that each key's pieces are contiguous from offset 0 and return the size per key."""
    end_offsets = {}
    for key, pieces in groupby(
        select_sorted(rows, key_column, offset_column, "n_tokens"),
        lambda piece: piece[0],
    ):
        for _, offset, size in pieces:
            assert offset == end_offsets.get(key, 0) and size > 0
            end_offsets[key] = offset + size
    return end_offsets


def test_best_fit_matches_hand_computed_example():
    # Length 32 is cheapest per token. Size 50 needs a 64-token bin, and 12 goes with 20 rather than 50 as the tighter fit.
    assert pack_best_fit([50, 30, 20, 12, 9, 7], COSTS) == (
        [0, 1, 2, 2, 0, 3],
        [0, 0, 0, 20, 50, 0],
        [64, 32, 32, 16],
    )


def test_bins_shrink_to_fit_contents():
    assert pack_best_fit([11, 11], {12: 15, 20: 20}) == ([0, 1], [0, 0], [12, 12])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 64)).map(lambda sizes: sorted(sizes, reverse=True)))
def test_best_fit_matches_linear_scan_of_bins(sizes):
    free_space, expected = [], []
    for i, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            remaining_tokens, candidate_capacities = sum(sizes[i:]), [
                c for c in COSTS if c >= size
            ]
            free_space.append(
                min(
                    candidate_capacities,
                    key=lambda c: COSTS[c] / min(c, remaining_tokens),
                )
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0] == expected


def test_packs_every_token_once_with_low_padding(spark):
    sizes = [*np.random.default_rng(0).geometric(0.05, 3000).tolist(), 64, 128, 100_000]
    plan_df = pack(make_lengths_df(spark, sizes), COSTS, shard_pieces=1000)
    rows = collect_rows(plan_df)
    assert assert_contiguous_and_get_sizes(rows, "doc_id", "doc_start") == dict(
        enumerate(sizes)
    )
    assert len(rows) == sum(-(-size // 64) for size in sizes)

    tokens_per_sequence = assert_contiguous_and_get_sizes(
        rows, "sequence_id", "sequence_start"
    )
    sequences = set(select_sorted(rows, "sequence_id", "sequence_length"))
    assert sequences == {
        (key, min(c for c in COSTS if c >= n)) for key, n in tokens_per_sequence.items()
    }
    assert sum(sizes) > 0.99 * sum(length for _, length in sequences)

    repartitioned_plan_df = pack(
        make_lengths_df(spark, sizes).repartition(7), COSTS, shard_pieces=1000
    )
    assert select_sorted(
        collect_rows(repartitioned_plan_df), *plan_df.columns
    ) == select_sorted(rows, *plan_df.columns)


def test_handles_nulls_duplicate_rows_and_column_collisions(spark):
    docs_df = make_lengths_df(
        spark, [None, 0, -3, 5] + [8] * 900, [1, 2, 3, None] + [4] * 900
    )
    rows = collect_rows(
        pack(
            with_extra_columns(docs_df, "shard", "count", "total"),
            COSTS,
            shard_pieces=100,
        )
    )
    assert select_sorted(rows, "doc_id", "n_tokens") == [(4, 8)] * 900 + [(None, 5)]
    assert np.bincount([row["sequence_id"] >> 32 for row in rows]).max() < 150


def test_filled_sequences_match_packing_plan(spark):
    ids = [np.arange(70), np.arange(100, 105)]
    rows = [(n, token_ids.astype("<u4").tobytes()) for n, token_ids in enumerate(ids)]
    tokens_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    sequences_df = fill_sequences(
        pack(make_lengths_df(spark, [70, 5]), COSTS), tokens_df, pad_id=70_000
    )
    actual = select_sorted(
        collect_rows(sequences_df), "sequence_id", "piece_starts", "ids"
    )
    assert [
        (starts, np.frombuffer(packed, "<u4").tolist()) for _, starts, packed in actual
    ] == [
        ([0], [*range(64)]),
        ([0, 6], [*range(64, 70), *range(100, 105), *[70_000] * 5]),
    ]


def test_handles_empty_input_and_rejects_empty_costs(spark):
    assert collect_rows(pack(make_lengths_df(spark, []), COSTS)) == []
    with pytest.raises(ValueError):
        pack(make_lengths_df(spark, [1]), {})
