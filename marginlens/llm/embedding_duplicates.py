"""Group near-duplicate embeddings using multi-index candidates and exact cosine verification.

Each vector is shuffled in quantized form, once per strip of index cells that it probes. Quantized
vectors resolve every pair whose cosine similarity is not within the quantization error of the
threshold. Full-precision vectors are shuffled only for the remaining ambiguous pairs.

Matching pairs are never emitted from a task. Each tile of query and indexed vectors returns only
a match count per vector and enough edges to preserve its connected components.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from marginlens.llm import batches, tables, tiles
from marginlens.llm.byte_codes import QuantizedVectors
from marginlens.llm.components import ConnectedComponents, find_min_reachable_ids
from marginlens.llm.multi_index import MultiIndex, normalize_rows
from marginlens.sources import scratch

log = logging.getLogger(__name__)

_ROWS_PER_STEP = 1024
# When sizing blocks, a full-precision vector counts as this many quantized rows.
_CODES_PER_VECTOR = 8


@dataclass(frozen=True)
class Search:
    """Similarity threshold and recall settings for the near-duplicate search.

    The index is fitted on at most `sample_rows` vectors and tuned to reach `target_recall` for
    pairs right at `min_cosine`. Recall is then measured by brute force on at most `audit_rows`
    vectors, and more cells are probed if it is below `min_recall`. `cell_rows` is the target cell
    size, and `block_rows` limits the rows per task.
    """

    min_cosine: float = 0.9
    target_recall: float = 0.99
    min_recall: float = 0.9
    sample_rows: int = 32_768
    audit_rows: int = 1024
    cell_rows: int = 256
    block_rows: int = 32_768

    def __post_init__(self):
        if not 0 < self.min_cosine <= 1:
            raise ValueError("min_cosine must be above 0 and at most 1")


def group_near_duplicate_vectors(
    vectors: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept` for each input row of `vec_id, embedding`.

    `n_links` counts the other rows found with a double-precision cosine similarity of at least
    `min_cosine`. `component_id` is the smallest id in the connected component, and the vector
    with that id is marked `kept`.

    Null vectors, zero vectors and vectors with a null or non-finite element never match. Rows
    with a null id never match either; they have no component and are kept. Cosine similarity is
    undefined across dimensions, so each dimension is indexed separately. Identical vectors and
    duplicate rows always match each other, and rows with the same id share a component. Empty
    input gives empty output. Other columns are ignored.
    """
    df = vectors.select(col("vec_id").cast("long"), "embedding")

    def build_groups() -> DataFrame:
        keyed = df.withColumn(
            "key", when(_is_valid_vector(), _fingerprint("embedding"))
        )
        points = scratch.stage(_deduplicate_vectors(keyed))
        matches = _find_matches_per_dimension(points, config)
        totals = matches.groupBy("point").agg(F.sum("links").alias("links"))
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        with_counts = points.join(totals, "point", "left").withColumn(
            "n_links", n_links
        )
        per_point = scratch.stage(
            with_counts.selectExpr("key", "vec_id AS anchor", "n_links")
        )
        per_row = scratch.stage(keyed.drop("embedding").join(per_point, "key", "left"))
        edges = per_row.select("vec_id", "anchor").union(
            matches.select("vec_id", "anchor")
        )
        return _build_dedup_results(
            per_row, ConnectedComponents().merged(edges.toDF("a", "b"))
        )

    return tables.materialize_result(vectors.sparkSession, build_groups)


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _fingerprint(column: str) -> Column:
    return struct(xxhash64(column).alias("high"), xxhash64(lit(1), column).alias("low"))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one row per distinct vector, with a `point` id, its smallest id and its row count."""
    return (
        df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            any_value("embedding").alias("embedding"),
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {"point": monotonically_increasing_id(), "length": size("embedding")}
        )
    )


def _build_dedup_results(df: DataFrame, components: ConnectedComponents) -> DataFrame:
    return components.label(df, "vec_id", "component_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).cast("long").alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _find_matches_per_dimension(points: DataFrame, config: Search) -> DataFrame:
    """Return `point, vec_id, links, anchor` rows with a partial match count and a connected id."""
    dimensions = points.groupBy("length").count().filter("count > 1").collect()
    match_dfs = (
        _find_matches_with_recall_check(
            points.filter(points.length == row.length), config
        )
        for row in dimensions
    )
    empty_df = points.selectExpr(
        "point", "vec_id", "copies AS links", "vec_id AS anchor"
    ).limit(0)
    return reduce(DataFrame.union, match_dfs, empty_df)


def _find_matches_with_recall_check(points: DataFrame, config: Search) -> DataFrame:
    """Match points of the same dimension, probing more cells until `min_recall` is met."""
    sample_keys = broadcast(
        tables.sample_by_hash(points.select("key"), config.sample_rows)
    )
    sample = (
        points.join(sample_keys, "key")
        .select("point", "embedding", "key.low")
        .toArrow()
    )
    [sample] = sample.sort_by("low").combine_chunks().to_batches()
    index = MultiIndex.fit(
        _to_unit_vectors(sample),
        points.count(),
        config.cell_rows,
        config.min_cosine,
        config.target_recall,
    )
    audit_sample = sample[: config.audit_rows]
    expected = _count_neighbors_brute_force(points, audit_sample, config.min_cosine)
    while True:
        matches = _find_matches(points, index, config)
        recall = _compute_recall(matches, expected)
        log.info(
            "searched %d of %d cells: recall %.3f",
            index.probes,
            index.grid_cells,
            recall,
        )
        if recall >= config.min_recall or index.probes == index.grid_cells:
            return matches
        index = index.widened()


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(batches.to_matrix(batch["embedding"]))


def _to_quantized_vectors(batch: pa.RecordBatch) -> QuantizedVectors:
    data, _ = batches.to_bytes_and_offsets(batch["code"])
    return QuantizedVectors(
        data.view(np.int8).reshape(len(batch), -1), batch["error"].to_numpy()
    )


def _slice_batches(
    record_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            yield batch[start : start + _ROWS_PER_STEP]


def _count_neighbors_brute_force(
    points: DataFrame, audit_sample: pa.RecordBatch, min_cosine: float
) -> DataFrame:
    """Return exact match counts (`point, expected`) for sampled points that match other points."""
    query_ids = audit_sample["point"].to_numpy().copy()
    queries = _to_unit_vectors(audit_sample)

    def count_neighbors(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        match_counts = np.zeros(len(query_ids), np.int64)
        for batch in _slice_batches(record_batches):
            is_other = query_ids[:, None] != batch["point"].to_numpy()
            is_match = queries @ _to_unit_vectors(batch).T >= min_cosine
            match_counts += (is_match & is_other) @ batch["copies"].to_numpy()
        yield [query_ids[match_counts > 0], match_counts[match_counts > 0]]

    counts = batches.map_batches(
        points.drop("key"), count_neighbors, "point long, links long"
    )
    return counts.groupBy("point").agg(F.sum("links").alias("expected"))


def _compute_recall(matches: DataFrame, expected: DataFrame) -> float:
    """Return the mean recall per audited point, or 1.0 if no matches are expected."""
    ground_truth = dict(expected.collect())
    if not ground_truth:
        return 1.0
    actual = (
        matches.filter(col("point").isin(*ground_truth))
        .groupBy("point")
        .sum("links")
        .collect()
    )
    return sum(count / ground_truth[point] for point, count in actual) / len(
        ground_truth
    )


def _find_matches(points: DataFrame, index: MultiIndex, config: Search) -> DataFrame:
    """Return staged matches from the quantized pass, full-precision rechecks and index balls."""
    assigned = scratch.stage(_assign_cells(points.drop("key"), index))
    probes = assigned.select("*", explode("visits").alias("strip", "wanted")).drop(
        "visits"
    )
    matches = _compare_within_strips(probes, config)
    ambiguous = matches.filter("in_doubt").select("point", "strip")
    if not ambiguous.isEmpty():
        recheck_df = assigned.join(scratch.stage(ambiguous.distinct()), "point")
        recheck_df = recheck_df.withColumn("wanted", col("visits")[col("strip")]).drop(
            "visits"
        )
        with_embeddings = scratch.stage(
            recheck_df.join(points.select("point", "embedding"), "point")
        )
        matches = matches.union(
            _compare_within_strips(with_embeddings, config, _CODES_PER_VECTOR)
        )
    matches = matches.select("point", "vec_id", "links", "anchor")
    return (
        matches.union(_find_matches_within_balls(assigned, index))
        if len(index.balls)
        else matches
    )


def _find_matches_within_balls(assigned: DataFrame, index: MultiIndex) -> DataFrame:
    ball_members = assigned.filter(col("home") >= index.grid_cells)
    # Safe to broadcast: one row per ball, and the index has at most a few hundred balls.
    balls = ball_members.groupBy("home").agg(
        F.sum("copies").alias("rows"), F.min("vec_id").alias("anchor")
    )
    joined = ball_members.join(broadcast(balls), "home")
    return scratch.stage(
        joined.selectExpr("point", "vec_id", "rows - copies AS links", "anchor")
    )


def _assign_cells(points: DataFrame, index: MultiIndex) -> DataFrame:
    """Quantize points and assign their cell (`home`), probes (`searched`) and strips (`visits`)."""

    def assign_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for batch in _slice_batches(record_batches):
            unit_vectors = _to_unit_vectors(batch)
            quantized, (home_cells, probe_cells) = QuantizedVectors.of(
                unit_vectors
            ), index.route(unit_vectors)
            offsets = batches.sizes_to_offsets((probe_cells >= 0).sum(axis=1))
            yield [
                *batch.select(["point", "vec_id", "copies"]).columns,
                [row.tobytes() for row in quantized.rows],
                quantized.errors,
                home_cells,
                index.strips_of(home_cells),
                pa.ListArray.from_arrays(offsets, probe_cells[probe_cells >= 0]),
                _visits(home_cells, probe_cells, index),
            ]

    schema = """point long, vec_id long, copies long, code binary, error float,
        home int, home_strip long, searched array<int>, visits map<long, long>"""
    return batches.map_batches(points, assign_partition, schema)


def _visits(
    home_cells: np.ndarray, probe_cells: np.ndarray, index: MultiIndex
) -> pa.Array:
    """For each point, map every strip it belongs to or probes to a bitmask of probed cells."""
    query_idx = np.nonzero(probe_cells >= 0)[0]
    probed = probe_cells[probe_cells >= 0]
    point_idx = np.concatenate([query_idx, np.arange(len(home_cells))])
    strips = index.strips_of(np.concatenate([probed, home_cells]))
    keys, key_idx = np.unique(point_idx << 32 | strips, return_inverse=True)
    probe_masks = np.zeros(len(keys), np.int64)
    np.bitwise_or.at(
        probe_masks, key_idx[: len(probed)], 1 << (probed - strips[: len(probed)])
    )
    return pa.MapArray.from_arrays(
        batches.find_run_offsets(keys >> 32), keys & 0xFFFFFFFF, probe_masks
    )


def _compare_within_strips(
    probes: DataFrame, config: Search, row_weight: int = 1
) -> DataFrame:
    """Compare each strip's queries with the members of their probed cells and stage the result."""
    side_flags = {
        "is_left": col("wanted") != 0,
        "is_right": col("strip") == col("home_strip"),
    }
    df = probes.withColumns(side_flags).drop("home_strip")
    matches = tiles.map_tiles(
        df.withColumn("searched", when(col("is_right"), col("searched"))),
        "strip",
        "point",
        config.block_rows,
        lambda queries, members: _find_tile_matches(
            queries, members, config.min_cosine
        ),
        "point long, vec_id long, strip long, links long, anchor long, in_doubt boolean",
        row_weight,
    )
    return scratch.stage(matches)


def _find_tile_matches(
    queries: pa.RecordBatch, members: pa.RecordBatch, min_cosine: float
) -> batches.Columns:
    matches = []
    for pair in _iter_cell_batch_pairs(queries, members):
        candidate_masks = _to_quantized_vectors(pair[0]).hopeful(
            _to_quantized_vectors(pair[1]), min_cosine
        )
        if candidate_masks[0].any():
            left, right = (
                batch.filter(mask) for batch, mask in zip(pair, candidate_masks)
            )
            matches.append(_match_batch_pair(left, right, min_cosine))
    return [*map(np.concatenate, zip(*matches))] if matches else [[]]


def _iter_cell_batch_pairs(
    queries: pa.RecordBatch, members: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield size-bounded (query batch, member batch) pairs for each cell."""
    cell_offsets = members["home"].to_numpy() - members["strip"].to_numpy()
    probe_masks = queries["wanted"].to_numpy()
    for offset in np.unique(cell_offsets):
        cell_queries = queries.filter((probe_masks >> offset) & 1 == 1)
        cell_members = members.filter(cell_offsets == offset)
        yield from product(
            _slice_batches([cell_queries]), _slice_batches([cell_members])
        )


def _match_batch_pair(
    queries: pa.RecordBatch, members: pa.RecordBatch, min_cosine: float
) -> batches.Columns:
    """Find definite quantized matches or, given full embeddings, resolve only ambiguous pairs."""

    def get_column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return queries[name].to_numpy(), members[name].to_numpy()

    # Count a pair found in both directions only once, where the query has the lower point id.
    query_ids, member_ids = get_column_pair("point")
    should_count = (query_ids[:, None] < member_ids) | ~_is_reciprocal_probe(
        queries, members
    )
    is_definite, is_ambiguous = _to_quantized_vectors(queries).compare(
        _to_quantized_vectors(members), min_cosine
    )
    is_match = is_definite & should_count
    needs_recheck = is_ambiguous & should_count
    if "embedding" in queries.column_names:
        is_match = needs_recheck & (
            _to_unit_vectors(queries) @ _to_unit_vectors(members).T >= min_cosine
        )

    query_copies, member_copies = get_column_pair("copies")
    query_counts = np.einsum("vm,m->v", is_match, member_copies)
    member_counts = np.einsum("vm,v->m", is_match, query_copies)
    match_counts = np.concatenate([query_counts, member_counts])
    roots = find_min_reachable_ids(is_match, *get_column_pair("vec_id"))
    recheck_mask = np.concatenate(
        [needs_recheck.any(axis=1), needs_recheck.any(axis=0)]
    )
    id_columns = [
        np.concatenate(get_column_pair(name)) for name in ("point", "vec_id", "strip")
    ]
    return [
        column[(match_counts > 0) | recheck_mask]
        for column in (*id_columns, match_counts, roots, recheck_mask)
    ]


def _is_reciprocal_probe(
    queries: pa.RecordBatch, members: pa.RecordBatch
) -> np.ndarray:
    """Return a query-by-member mask that is true where the member probes the query's home cell."""
    home_cells, home_idx = np.unique(queries["home"].to_numpy(), return_inverse=True)
    probe_cells = members["searched"].flatten().to_numpy()
    member_idx = np.repeat(
        np.arange(len(members)), members["searched"].value_lengths().to_numpy()
    )
    is_home = np.isin(probe_cells, home_cells)
    is_probed = np.zeros((len(home_cells), len(members)), bool)
    is_probed[home_cells.searchsorted(probe_cells[is_home]), member_idx[is_home]] = True
    return is_probed[home_idx]
