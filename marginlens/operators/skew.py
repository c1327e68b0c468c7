"""Detect hot keys and mitigate join skew by salting.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle.
Most joins here have an aggregate on one side, so hot keys are salted explicitly. The hot key list,
sorted by descending frequency, affects only partitioning and never changes the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marginlens.functions.numbers import ColumnOrName, as_column
from marginlens.sources.tables import estimate_task_count

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000

_SALT = "_salt"
_SAMPLES_PER_HOT_KEY = 500
_RANKS_PER_TIER = 4


def find_hot_keys(df: DataFrame, key: ColumnOrName) -> list:
    """The most frequent values of `key` with about `spark.marginlens.hotKeyRows` rows or more.

    Frequencies are estimated from a sample, so the search shuffles next to nothing. A key
    left off a full list holds less than `1 / MAX_HOT_KEYS` of the rows.
    """
    min_rows = int(
        df.sparkSession.conf.get("spark.marginlens.hotKeyRows", str(HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_counts_df = (
        df.sample(fraction, seed=0).groupBy(as_column(key).alias("key")).count()
    )
    hot_keys_df = key_counts_df.filter(
        col("key").isNotNull() & (col("count") >= min_rows * fraction)
    )
    return [
        row.key
        for row in hot_keys_df.orderBy(desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .collect()
    ]


def repartition_for_grouping(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by the grouping `key` if it is too large for the session's partition count.

    Skipped when there is a hot key, so that its rows are partially aggregated before the shuffle.
    """
    tasks = estimate_task_count(df)
    return df.repartition(tasks, key) if tasks and not find_hot_keys(df, key) else df


def max_salt_buckets(df: DataFrame) -> int:
    """Return the hottest keys' salt bucket count: several per partition, to even out collisions."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_buckets_per_key(df: DataFrame, key: str, hot_keys: Sequence[str]) -> Column:
    """Return each key's salt bucket count.

    Counts decrease with rank because the n-th hottest key has at most `1 / n` of the rows.
    """
    tier_exprs, tier_start = [], 0
    while tier_start < len(hot_keys):
        tier_end = _RANKS_PER_TIER * max(tier_start, 1)
        num_buckets = -(-max_salt_buckets(df) // max(tier_start, 1))
        tier_exprs.append(
            when(col(key).isin(*hot_keys[tier_start:tier_end]), num_buckets)
        )
        tier_start = tier_end
    return coalesce(*tier_exprs, lit(1))


def _with_salt(df: DataFrame, num_buckets: Column, salt_by: Sequence[str]) -> DataFrame:
    # Use a hash rather than a random number: a retried task must partition rows the same way.
    return df.withColumn(_SALT, pmod(xxhash64(*salt_by), num_buckets).cast("int"))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Left or inner join `df` to `lookup_df`, salting the `hot_keys` of the first join column.

    Hot-key rows are salted with a hash of `salt_by`, and their few lookup rows are replicated for
    each salt. `tasks` gives the join more partitions than the session's setting does.
    """
    join_keys = list(on)
    if hot_keys:
        num_buckets = _salt_buckets_per_key(df, on[0], hot_keys)
        lookup_df = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), num_buckets - 1))
        )
        df = _with_salt(df, num_buckets, salt_by)
        join_keys = [*on, _SALT]
    if tasks:
        df = df.repartition(tasks, *join_keys)
        lookup_df = lookup_df.repartition(tasks, *join_keys)
    return df.join(lookup_df, join_keys, how).drop(_SALT)


def salted_child_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    hot_keys: Sequence[str],
    salt_by: Sequence[str],
) -> DataFrame:
    """Left join `parents` to `children`, salting `hot_keys` that have a large share of children.

    A hot parent is replicated only for the salts its children actually use, so an unmatched
    replica never adds a spurious row of nulls.
    """
    if not hot_keys:
        return parents.join(children, key, "left")
    is_hot = col(key).isin(*hot_keys)
    children = _with_salt(
        children, _salt_buckets_per_key(children, key, hot_keys), salt_by
    )
    salts_in_use = children.filter(is_hot).select(key, _SALT).distinct()
    salted_parents = parents.join(salts_in_use, key, "left").fillna({_SALT: 0})
    return salted_parents.join(children, [key, _SALT], "left").drop(_SALT)
