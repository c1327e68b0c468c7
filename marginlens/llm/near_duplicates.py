"""Groups near-duplicate texts using MinHash LSH, an odd sketch prefilter and exact Jaccard checks.

The pairs in an LSH bucket are never fully materialized. An edge only matters if it connects
different components, so cheap edges are added first and only unconnected documents are compared:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's pivot, its shortest text. This connects most
   near duplicates with one comparison each, regardless of bucket size.
3. If a bucket still spans several components, documents outside the largest one are compared with
   the bucket's members by sketch, in tiles. Components with similar sketches form candidate groups.
4. Step 3 is repeated within each candidate group using the full shingle sets. These are shuffled
   once per document rather than once per pair or band, and each tile emits only the edges needed
   to merge its components.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_intersect,
    bit_count,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    size,
    struct,
    zip_with,
)

from marginlens.llm import batches, odd_sketch, tables, tiles
from marginlens.llm.components import ConnectedComponents, find_min_reachable_ids
from marginlens.llm.odd_sketch import Sketcher
from marginlens.sources import scratch

BLOCK_ROWS = 512

# When sizing blocks, a full shingle set counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 4096

_PairPredicate = Callable[[pa.RecordBatch, pa.RecordBatch, Sketcher], np.ndarray]


def group_near_duplicates(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for each `doc_id, text` row.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and are never truncated.
    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. The similarity threshold is inclusive. `block_rows` limits the rows per task and does
    not affect the result.

    A text that is null or has no words has no shingles and no edges. A row with a null id has no
    edges or component, and is kept. Rows with the same id are treated as one document that can
    match on any of its texts, and each gets an output row. Empty input gives empty output. Other
    columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")

    def assign_components() -> DataFrame:
        banded = scratch.stage(_compute_lsh_bands(texts, sketcher))
        eligible = banded.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = scratch.stage(_deduplicate_by_fingerprint(eligible))
        duplicate_edges = eligible.select("fingerprint", col("doc_id").alias("b")).join(
            representatives.select("fingerprint", col("doc_id").alias("a")),
            "fingerprint",
        )
        components = _BucketSearch(
            texts, representatives, sketcher, block_rows
        ).components(duplicate_edges)
        shingle_counts = banded.select("doc_id", "n_shingles")
        labelled = components.label(shingle_counts, "doc_id", "component_id")
        return labelled.withColumn(
            "kept", col("doc_id").eqNullSafe(col("component_id"))
        )

    return tables.materialize_result(docs.sparkSession, assign_components)


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` marks `kept`, with all columns.

    For duplicate ids, only the row whose text sorts first is kept. All rows with null ids are kept.
    """
    labelled = group_near_duplicates(docs, sketcher).filter("doc_id IS NOT NULL")
    id_counts = labelled.groupBy("doc_id", "kept").count()
    affected_ids = tables.build_id_lookup(id_counts.filter("NOT kept OR count > 1"))
    rows = tables.wrap_row_in_struct(docs)
    unaffected = rows.join(affected_ids, "doc_id", "left_anti")
    # Duplicate ids are rare even when near duplicates are too many to broadcast: size separately.
    duplicate_id_rows = rows.join(
        tables.build_id_lookup(affected_ids.filter("kept")), "doc_id", "left_semi"
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        min_by("row", struct("text")).alias("row")
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def _compute_lsh_bands(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    def compute_bands(batch: pa.Array) -> batches.Columns:
        shingle_sets = sketcher.shingle_sets(batch)
        buckets = batches.to_list_array(sketcher.band_keys(shingle_sets))
        return [
            list(map(len, shingle_sets)),
            list(map(odd_sketch.fingerprint, shingle_sets)),
            buckets,
        ]

    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    return batches.with_computed_columns(
        texts, col("text"), compute_bands, schema
    ).drop("text")


def _deduplicate_by_fingerprint(banded: DataFrame) -> DataFrame:
    shared_columns = [any_value(name).alias(name) for name in ("n_shingles", "buckets")]
    return banded.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), *shared_columns
    )


class _BucketSearch:
    """Connects near-duplicate documents that share an LSH bucket.

    Edges are rows of two ids, `a` and `b`. The `team` column is the grouping key for comparisons:
    an LSH bucket or a candidate group. The `outsiders` column counts the group's members outside
    its largest component.
    """

    def __init__(
        self,
        texts: DataFrame,
        representatives: DataFrame,
        sketcher: Sketcher,
        block_rows: int,
    ):
        self.sketcher = sketcher
        self.block_rows = block_rows
        entries = representatives.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(
                count("*").alias("size"), min_by("doc_id", "n_shingles").alias("pivot")
            )
            .filter("size > 1")
            .drop("size")
        )
        members = entries.drop("n_shingles").join(
            tables.build_id_lookup(shared_buckets), "bucket"
        )
        self.members = scratch.stage(members)
        candidate_ids = tables.build_id_lookup(self.members.select("doc_id").distinct())
        self.profiles = scratch.stage(
            self._profiles(texts.join(candidate_ids, "doc_id", "left_semi"))
        )

    def components(self, known_edges: DataFrame) -> ConnectedComponents:
        non_pivots = self.members.filter("doc_id <> pivot")
        pivot_pairs = non_pivots.selectExpr("doc_id AS a", "pivot AS b").distinct()
        pivot_edges = self._confirmed(self._verified(pivot_pairs))
        components = ConnectedComponents().merged(
            pivot_edges.union(known_edges.select("a", "b"))
        )

        bucket_members = non_pivots.selectExpr("doc_id", "bucket AS team")
        unresolved = self._unsettled(
            components.label(bucket_members, "doc_id", "component")
        )
        candidate_groups = ConnectedComponents().merged(
            self._links_within(unresolved, _passes_prefilter, with_sets=False)
        )
        if candidate_groups.roots is None:
            return components
        candidates = unresolved.select("doc_id", "component").distinct()
        unresolved = self._unsettled(
            candidate_groups.label(candidates, "component", "team")
        )
        return components.merged(
            self._links_within(unresolved, _meets_similarity_threshold, with_sets=True)
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each document's shingle count, odd sketch and full shingle set.

        Shingle sets are larger than the texts, so only documents that share a bucket store one.
        """
        sketcher = self.sketcher

        def compute_profiles(batch: pa.Array) -> batches.Columns:
            shingle_sets = sketcher.shingle_sets(batch)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            sketches = batches.to_list_array(sketcher.odd_sketches(shingle_sets))
            hashes = np.concatenate(shingle_sets).view(np.int64)
            return [
                sizes,
                sketches,
                pa.ListArray.from_arrays(batches.sizes_to_offsets(sizes), hashes),
            ]

        schema = "n_shingles long, sketch array<long>, shingles array<long>"
        return batches.with_computed_columns(
            texts, col("text"), compute_profiles, schema
        ).drop("text")

    def _with_ends(self, pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the profile columns of both endpoints as `<column>_a` and `<column>_b`.

        `b` is joined last because it may be a skewed key.
        """
        for endpoint in ("a", "b"):
            aliased = [col(column).alias(f"{column}_{endpoint}") for column in columns]
            pairs = pairs.join(
                self.profiles.select(col("doc_id").alias(endpoint), *aliased), endpoint
            )
        return pairs

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose odd sketches are within the Hamming distance threshold."""
        popcounts = zip_with(
            "sketch_a", "sketch_b", lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        hamming_distance = aggregate(popcounts, lit(0), lambda acc, x: acc + x)
        is_close = hamming_distance <= self.sketcher.max_differing_bits
        return self._with_ends(pairs, ["sketch"]).filter(is_close).select("a", "b")

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        intersection_size = size(array_intersect("shingles_a", "shingles_b")).cast(
            "long"
        )
        total_size = col("n_shingles_a") + col("n_shingles_b")
        min_pct = self._pct
        # Rearranged with union = total - intersection so the intersection is computed only once.
        is_similar = (100 + min_pct) * intersection_size >= min_pct * total_size
        return (
            self._with_ends(pairs, ["n_shingles", "shingles"])
            .filter(is_similar)
            .select("a", "b")
        )

    @property
    def _pct(self) -> Column:
        return lit(self.sketcher.min_similarity_pct)

    def _links_within(
        self, unresolved: DataFrame, predicate: _PairPredicate, with_sets: bool
    ) -> DataFrame:
        """Return enough edges to merge a group's components wherever a pair passes `predicate`."""
        sketcher = self.sketcher

        def find_edges(left: pa.RecordBatch, right: pa.RecordBatch) -> batches.Columns:
            component_ids = [side["component"].to_numpy() for side in (left, right)]
            matches = predicate(left, right, sketcher)
            ids = np.concatenate(component_ids)
            roots = find_min_reachable_ids(matches, *component_ids)
            return [ids[ids != roots], roots[ids != roots]]

        profiles = self.profiles if with_sets else self.profiles.drop("shingles")
        rows = unresolved.join(profiles, "doc_id").withColumn("is_right", lit(True))
        weight = 1 + col("n_shingles") / _SHINGLES_PER_ROW if with_sets else 1
        schema = "a long, b long"
        return tiles.map_tiles(
            rows, "team", "doc_id", self.block_rows, find_edges, schema, weight
        )

    def _unsettled(self, labelled: DataFrame) -> DataFrame:
        """Return the rows of groups (`team`) that span multiple components.

        Rows outside their group's largest component are marked `is_left`.
        """
        unresolved_groups = (
            labelled.groupBy("team", "component")
            .count()
            .groupBy("team")
            .agg(
                max_by("component", "count").alias("largest"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
            .filter("outsiders > 0")
        )
        unresolved = labelled.join(tables.build_id_lookup(unresolved_groups), "team")
        flagged = unresolved.withColumn("is_left", col("component") != col("largest"))
        return self._without_hopeless(scratch.stage(flagged)).drop(
            "largest", "outsiders"
        )

    def _without_hopeless(self, unresolved: DataFrame) -> DataFrame:
        """Prune groups inflated by unrelated texts with shared boilerplate, without losing edges.

        A document can only match another component if enough of its shingles occur outside its
        own. Checking this takes one aggregation per shingle instead of pairwise comparisons.
        """
        is_oversized = col("outsiders") > self.block_rows
        oversized = unresolved.filter(is_oversized)
        if oversized.isEmpty():
            return unresolved
        profiles = (
            oversized.select("doc_id", "component")
            .distinct()
            .join(self.profiles, "doc_id")
        )
        doc_shingles = profiles.withColumn("shingle", explode("shingles"))
        spans_components = (F.min("component") < F.max("component")).alias("is_common")
        shared_shingles = (
            doc_shingles.groupBy("shingle")
            .agg(spans_components)
            .filter("is_common")
            .select("shingle")
        )
        candidates = (
            doc_shingles.join(
                tables.build_id_lookup(shared_shingles), "shingle", "left_semi"
            )
            .groupBy("doc_id", "n_shingles")
            .count()
            .filter(100 * col("count") >= self._pct * col("n_shingles"))
        )
        pruned = oversized.join(candidates, "doc_id", "left_semi")
        return scratch.stage(unresolved.filter(~is_oversized).unionByName(pruned))


def _passes_prefilter(
    left: pa.RecordBatch, right: pa.RecordBatch, sketcher: Sketcher
) -> np.ndarray:
    """Return a mask of cross-component pairs that pass the set size and sketch distance filters."""

    def get_pairwise_operands(column: str) -> tuple[np.ndarray, np.ndarray]:
        return left[column].to_numpy()[:, None], right[column].to_numpy()

    sketches = [batches.to_matrix(side["sketch"]) for side in (left, right)]
    sizes = get_pairwise_operands("n_shingles")
    return (
        (
            odd_sketch.pairwise_hamming_distances(*sketches)
            <= sketcher.max_differing_bits
        )
        & (100 * np.minimum(*sizes) >= sketcher.min_similarity_pct * np.maximum(*sizes))
        & np.not_equal(*get_pairwise_operands("component"))
    )


def _meets_similarity_threshold(
    left: pa.RecordBatch, right: pa.RecordBatch, sketcher: Sketcher
) -> np.ndarray:
    """Return a mask of prefiltered pairs whose exact Jaccard similarity meets the threshold."""
    matches = _passes_prefilter(left, right, sketcher)
    min_pct = sketcher.min_similarity_pct
    right_sizes = right["n_shingles"].to_numpy()
    right_hashes = right["shingles"].flatten().to_numpy()
    vocabulary, shingle_ids = np.unique(right_hashes, return_inverse=True)
    right_sets = np.split(shingle_ids, batches.sizes_to_offsets(right_sizes)[1:-1])
    for row in np.flatnonzero(matches.any(axis=1)):
        left_set, candidates = left["shingles"][row].values.to_numpy(), np.flatnonzero(
            matches[row]
        )
        positions = np.minimum(vocabulary.searchsorted(left_set), len(vocabulary) - 1)
        in_left_set = np.zeros(len(vocabulary), bool)
        in_left_set[positions[vocabulary[positions] == left_set]] = True
        overlaps = np.array(
            [
                np.count_nonzero(in_left_set[right_sets[candidate]])
                for candidate in candidates
            ]
        )
        matches[row, candidates] = 100 * overlaps >= min_pct * (
            len(left_set) + right_sizes[candidates] - overlaps
        )
    return matches
