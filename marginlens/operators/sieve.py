"""Pre-filter rows that cannot match a join, to avoid shuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

from marginlens.sources import scratch

# 2^28 bits in total, which caps the broadcast at about 50 MB regardless of the number of keys.
BLOCKS = 2**17
_WORDS_PER_BLOCK = 32


class BitmapFilter:
    """A single-hash Bloom filter built from `keys`, whose columns form the join key.

    There are no false negatives, but false positives occur (4% at ten million keys), so candidate
    rows still need an exact join. A saturated bitmap affects performance, never correctness.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        key_hash = xxhash64(*keys.columns)
        self._block = shiftright(key_hash, 32).bitwiseAND(BLOCKS - 1)
        self._word = (
            shiftright(key_hash, 6).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("tinyint")
        )
        self._bit = _bit_mask(key_hash.bitwiseAND(63))
        self._bitmap = scratch.checkpoint(
            keys.groupBy(self._block.alias("_block"), self._word.alias("word"))
            .agg(bit_or(self._bit).alias("bits"))
            .groupBy("_block")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("_words"))
        )

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the boolean column `name`, which is false only for rows that cannot match a key."""
        bits = coalesce(try_element_at("_words", self._word), lit(0))
        return (
            rows.join(broadcast(self._bitmap), self._block == col("_block"), "left")
            .withColumn(name, bits.bitwiseAND(self._bit) != 0)
            .drop("_block", "_words")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into candidate matches and definite non-matches."""
        flagged_df = self.mark(rows, "_caught")
        return flagged_df.filter("_caught").drop("_caught"), flagged_df.filter(
            "NOT _caught"
        ).drop("_caught")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, removing false positives with a semi join."""
        candidates_df, _ = self.split(rows)
        return candidates_df.join(self.keys, self.keys.columns, "left_semi")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
