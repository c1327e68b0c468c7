"""Tiled pairwise comparison within groups, with bounded task size even for skewed groups."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marginlens.llm import batches
from marginlens.sources import scratch


def map_tiles(
    df: DataFrame,
    group_col: str,
    id_col: str,
    block_rows: int,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], batches.Columns],
    schema: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Apply `compare` per tile, covering each (`is_left`, `is_right`) row pair in a group once.

    A row may be on both sides, and counts as `weight` rows. Each side of a group is
    hash-partitioned on `id_col` into blocks of about `block_rows`. A *tile* pairs one block from
    each side, and tiles are distributed across the cluster. `df` is read twice, so it should be
    materialized.
    """
    block_counts = [
        ceil(F.sum(when(col(f"is_{side}"), weight)) / block_rows).alias(
            f"{side}_blocks"
        )
        for side in ("left", "right")
    ]
    large_groups = (
        df.groupBy(group_col)
        .agg(*block_counts)
        .filter("left_blocks > 1 OR right_blocks > 1")
    )
    height, width = (coalesce(f"{side}_blocks", lit(1)) for side in ("left", "right"))
    left_block, right_block = (
        pmod(xxhash64(id_col), count) for count in (height, width)
    )
    first_tile = left_block * width
    last_tile = (left_block + 1) * width - 1
    left_tiles = sequence(first_tile, last_tile)
    right_tiles = sequence(right_block, height * width - 1, width)
    tile_ids = array_union(
        when(col("is_left"), left_tiles).otherwise(array()),
        when(col("is_right"), right_tiles).otherwise(array()),
    )
    tiled_df = (
        df.join(scratch.stage(large_groups), group_col, "left")
        .withColumn("tile", explode(tile_ids))
        .withColumn(
            "is_left", col("is_left") & col("tile").between(first_tile, last_tile)
        )
        .withColumn("is_right", col("is_right") & (col("tile") % width == right_block))
        .select(*df.columns, "tile")
        .repartition(group_col, "tile")
        .sortWithinPartitions(group_col, "tile")
    )

    def compare_tiles(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for _, parts in groupby(
            _runs(sorted_batches, group_col, "tile"), itemgetter(0)
        ):
            tile = pa.concat_batches([part for _, part in parts])
            left = tile.filter(tile["is_left"])
            right = tile.filter(tile["is_right"])
            if len(left) and len(right) and len((result := compare(left, right))[0]):
                yield result

    return batches.map_batches(tiled_df, compare_tiles, schema)


def _runs(
    record_batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Yield the key and rows of each run of consecutive equal keys within a batch."""
    for batch in record_batches:
        keys = [batch[name].to_numpy() for name in key_cols]
        for start, end in pairwise(batches.find_run_offsets(*keys)):
            yield [key[start] for key in keys], batch[start:end]
