"""Packs documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Chunks are hash-partitioned into shards of bounded size, and each
shard is packed independently, which costs at most one partly filled sequence per shard and length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from marginlens.llm import batches
from marginlens.sources import scratch

SHARD_PIECES = 8192

_SHARD_SHIFT = 32
_ID_BYTES = 4
_PLAN_SCHEMA = """doc_id long, doc_start long, n_tokens long,
    sequence_id long, sequence_start long, sequence_length long"""


def estimate_training_costs(
    lengths: Sequence[int],
    overhead_tokens: float = 128,
    attention_tokens: float = 32_768,
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of one sequence of each length.

    Each sequence has a fixed overhead. Attention doubles the per-token cost at `attention_tokens`.
    """
    return {
        length: overhead_tokens + length * (1 + length / attention_tokens)
        for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list, list, list]:
    """Pack items into bins, returning each item's bin and offset, and each bin's length.

    `sizes` must be sorted in descending order. Each item goes into the open bin with the least
    remaining capacity that fits it, regardless of bin length. If none fits, a new bin is opened
    with the length that has the lowest cost per token, given the tokens left to pack. Finally,
    each bin shrinks to the cheapest length that holds its contents. Ties go to the earlier bin and
    the shorter length.
    """

    def choose_bin_length(min_length: int, available_tokens: int) -> int:
        candidates = (length for length in costs if length >= min_length)
        return min(
            candidates,
            key=lambda length: (costs[length] / min(length, available_tokens), length),
        )

    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, bin_loads = [], [], []
    remaining_tokens = sum(sizes)
    for size in sizes:
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space = choose_bin_length(size, remaining_tokens)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
    return bin_ids, offsets, [choose_bin_length(load, load) for load in bin_loads]


def pack(
    doc_lengths: DataFrame, costs: Mapping[int, float], shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Build a packing plan for `doc_id, n_tokens` rows, using the sequence lengths in `costs`.

    Returns one row per chunk: `n_tokens` tokens from offset `doc_start` of `doc_id` are placed at
    offset `sequence_start` of `sequence_id`, whose length is `sequence_length`. The plan covers
    every token and is independent of input partitioning. Equal-length chunks are placed in id order.

    Documents with a null or zero length produce no chunks. Rows with null or duplicate ids are each
    packed. Empty input gives empty output. Other columns are ignored.
    """
    if not costs or min(costs) <= 0:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    batches.ship_library(doc_lengths.sparkSession)
    costs, max_length = dict(costs), max(costs)
    token_counts = doc_lengths.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS total"
    )
    docs = scratch.stage(token_counts).filter("total > 0")
    n_chunks = docs.agg(F.sum(ceil(col("total") / max_length))).first()[0] or 1
    n_shards = -(-n_chunks // shard_pieces)

    chunk_starts = sequence(lit(0), col("total") - 1, lit(max_length))
    chunks = _with_duplicate_index(docs).withColumn("doc_start", explode(chunk_starts))
    sharded = chunks.select(
        pmod(xxhash64("doc_id", "total", "copy", "doc_start"), n_shards).alias("shard"),
        "doc_id",
        "doc_start",
        least(col("total") - col("doc_start"), lit(max_length)).alias("n_tokens"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("doc_start", "ascending"),
        ]
        shard_ids, *chunk_columns = shard.sort_by(sort_keys).columns
        bin_ids, offsets, bin_lengths = map(
            np.array, pack_best_fit(chunk_columns[-1].to_pylist(), costs)
        )
        names = [
            *shard.column_names[1:],
            "sequence_id",
            "sequence_start",
            "sequence_length",
        ]
        sequence_ids = shard_ids[0].as_py() << _SHARD_SHIFT | bin_ids
        return pa.table(
            [*chunk_columns, sequence_ids, offsets, bin_lengths[bin_ids]], names
        )

    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLAN_SCHEMA)


def fill_sequences(plan: DataFrame, tokens: DataFrame, pad_id: int) -> DataFrame:
    """Build padded sequences from a packing plan, returning `sequence_id, piece_starts, ids`.

    `tokens` must have one `doc_id, ids` row per planned document. Token ids are little-endian
    unsigned 32-bit integers. `piece_starts` holds the chunk boundaries for attention masking.
    """
    chunk_tokens = substr(
        "ids", col("doc_start") * _ID_BYTES + 1, col("n_tokens") * _ID_BYTES
    )
    chunks = sort_array(
        collect_list(struct("sequence_start", chunk_tokens.alias("ids")))
    )
    sequences = (
        plan.join(tokens.select("doc_id", "ids"), "doc_id")
        .groupBy("sequence_id", "sequence_length")
        .agg(chunks.alias("pieces"))
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded = rpad(
        concatenated, (col("sequence_length") * _ID_BYTES).cast("int"), padding
    )
    chunk_starts = col("pieces.sequence_start").alias("piece_starts")
    return sequences.select("sequence_id", chunk_starts, padded.alias("ids"))


def _with_duplicate_index(docs: DataFrame) -> DataFrame:
    """Add a zero-based `copy` index to identical rows, as a salt to spread them across shards."""
    last_index = col("count") - 1
    range_starts = sequence(lit(0), last_index, lit(SHARD_PIECES))
    duplicate_indices = sequence(
        "run", least(col("run") + SHARD_PIECES - 1, last_index)
    )
    index_ranges = (
        docs.groupBy(*docs.columns).count().withColumn("run", explode(range_starts))
    )
    return index_ranges.select(*docs.columns, explode(duplicate_indices).alias("copy"))
