import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.llm import odd_sketch, tables
from marginlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from marginlens.llm.odd_sketch import Sketcher
from tests.helpers import select_sorted, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_extra_columns,
    random_words,
)
from tests.llm.graphs import reference_component_ids

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text):
    words = tuple((text or "").encode().lower().split())
    return (
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_deduplicate(texts):
    shingle_sets = [*map(shingles, texts)]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y)) and 100 * overlap >= 75 * (len(x) + len(y) - overlap)
    ]
    component_ids = reference_component_ids(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def apply_random_edits(words, seed, n_edits):
    rng, edited = random.Random(seed), list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{seed}x{position}"
    return edited


def numbered(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aAÉé\x00\xa0  \n\v", max_size=40), min_size=1, max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [
        set(hashes.tolist()) for hashes in Sketcher().shingle_sets(pa.array(texts))
    ]
    for a, x in zip(hashed_sets, map(shingles, texts)):
        assert [len(a & b) for b in hashed_sets] == [
            len(x & y) for y in map(shingles, texts)
        ]


@pytest.mark.parametrize(
    "common, tolerance", [(300, 0.035), (360, 0.025), (392, 0.012)]
)
def test_odd_sketch_error_decreases_with_similarity(common, tolerance):
    sketcher = Sketcher()
    unique_per_side = (400 - common) // 2
    unions = np.random.default_rng(0).integers(0, 2**64, (300, 400), np.uint64)
    sides = [list(unions[:, unique_per_side:]), list(unions[:, :-unique_per_side])]
    distances = odd_sketch.pairwise_hamming_distances(
        *map(sketcher.odd_sketches, sides)
    ).diagonal()
    errors = sketcher.similarity(distances) - common / 400
    assert abs(errors.mean()) < 0.006 and errors.std() < tolerance
    assert distances.max() <= sketcher.max_differing_bits
    assert np.equal(*map(sketcher.band_keys, sides)).any(axis=1).all()


@pytest.mark.parametrize("block_rows", [1024, 8])
def test_groups_match_brute_force(spark, block_rows):
    original = random_words(1, 200)
    boilerplate = random_words(2, 100)
    chain = [random_words(3, 150)]
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], step, 3))
    variants = [
        *(apply_random_edits(original, seed, seed % 8) for seed in range(120)),
        *(boilerplate + random_words(100 + seed, 12 + seed) for seed in range(70)),
        *chain,
        apply_random_edits(random_words(4, 30_000), 0, 0),
        apply_random_edits(random_words(4, 30_000), 0, 200),
    ]
    texts = [*map(" ".join, variants), *EDGE_CASE_TEXTS * 2]
    texts += [prose(5), prose(5).upper(), "ONE", "a b", "b a"]
    random.Random(0).shuffle(texts)
    grouped_df = group_near_duplicates(documents(spark, texts), block_rows=block_rows)
    assert select_sorted(
        collect_rows(grouped_df), *RESULT_COLUMNS
    ) == brute_force_deduplicate(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = [numbered(0, 104), numbered(0, 79), numbered(500, 604), numbered(500, 578)]
    rows = collect_rows(group_near_duplicates(documents(spark, texts)))
    assert select_sorted(rows, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    ids = [None, None, 1, 1, 2, 3, 3, 4]
    texts = [prose(1), prose(1), prose(1), prose(1), prose(2), prose(2), prose(1), None]
    docs_df = with_extra_columns(
        documents(spark, texts, ids), "kept", "bucket", "row", "n_shingles"
    )
    assert select_sorted(
        collect_rows(group_near_duplicates(docs_df)), "doc_id", "component_id", "kept"
    ) == [
        *[(1, 1, True)] * 2,
        (2, 1, False),
        *[(3, 1, False)] * 2,
        (4, 4, True),
        *[(None, None, True)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert select_sorted(collect_rows(deduplicated_df), "doc_id", "kept") == [
        (n, "extra") for n in (1, 4, None, None)
    ]


def test_deduplication_uses_one_shuffle_join_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        " ".join(apply_random_edits(random_words(seed % 20, 200), seed, seed % 3))
        for seed in range(60)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(session, [*texts, texts[0]], [*range(60), 0])
    )
    assert select_sorted(collect_rows(deduplicated_df), "doc_id") == [
        (n,) for n, *_, is_kept in brute_force_deduplicate(texts) if is_kept
    ]
    plan = deduplicated_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == plan.count("BroadcastHashJoin") == 1


def test_handles_empty_input(spark):
    grouped_df = group_near_duplicates(documents(spark, []))
    assert grouped_df.columns == [*RESULT_COLUMNS] and collect_rows(grouped_df) == []
