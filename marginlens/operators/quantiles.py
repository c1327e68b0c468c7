"""Exact quantiles without a global sort or collecting a column's values in a single task.

Spark's `percentile` keeps every distinct value in a single buffer. This module instead builds a
log-scale histogram to find the bin containing each target rank, then subdivides only those bins
in later passes. Two or three passes are enough for billions of rows, each pass shuffles only bin
counts, and a bin containing a single repeated value resolves immediately.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from marginlens.functions.numbers import to_double

Number = float | Decimal

BINS_PER_LOG_UNIT = 128
CELLS_PER_REFINEMENT = 100_000

_RANK_ROUNDING_FUNCS = (math.floor, math.ceil)


@dataclass(frozen=True)
class _Bin:
    """A histogram bin with its value range, its rank range and the column's maximum rank."""

    column: str
    low: Number
    high: Number
    first_rank: int
    last_rank: int
    top_rank: int

    def ranks_needed(self, probabilities: Sequence[Decimal]) -> set[int]:
        """Return the ranks in this bin that are needed to interpolate the quantiles."""
        ranks = {
            round_fn(p * self.top_rank)
            for p in probabilities
            for round_fn in _RANK_ROUNDING_FUNCS
        }
        return {rank for rank in ranks if self.first_rank <= rank <= self.last_rank}

    def value_at(self, rank: int) -> Number | None:
        """Return the value at `rank`, or None if the bin's bounds do not determine it."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.last_rank else None


@dataclass(frozen=True)
class _BinSpec:
    """A binning scheme for a range of a column's values.

    `cell_no` is the bin index. It is non-decreasing in the value and null outside the range. A
    spec without a `top_rank` covers the whole column.
    """

    column: str
    cell_no: Column
    first_rank: int = 0
    top_rank: int | None = None


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Number | None]]:
    """Return each column's quantiles, interpolated at rank `p * (n - 1)` of its non-null values.

    The columns must be finite and share one numeric type; decimals are interpolated exactly.
    Quantiles of an empty or all-null column are None. `rows` is scanned several times, so it
    should be cached or materialized.
    """
    decimal_probs = [Decimal(str(p)) for p in probabilities]
    if not all(0 <= p <= 1 for p in decimal_probs):
        raise ValueError(f"a quantile must lie between 0 and 1: {probabilities}")
    values: dict[tuple[str, int], Number | None] = {}
    max_ranks: dict[str, int] = {}
    bin_specs = [_build_log_bin_spec(column) for column in columns]
    while bin_specs:
        bins = _find_quantile_bins(decimal_probs, rows, bin_specs)
        bin_specs = []
        for bin_ in bins:
            bin_values = {
                (bin_.column, r): bin_.value_at(r)
                for r in bin_.ranks_needed(decimal_probs)
            }
            values |= bin_values
            max_ranks[bin_.column] = bin_.top_rank
            if None in bin_values.values():
                bin_specs.append(_subdivide_bin(bin_))

    def interpolate(column: str, probability: Decimal) -> Number | None:
        if column not in max_ranks:
            return None
        position = probability * max_ranks[column]
        lower, upper = [
            values[column, round_fn(position)] for round_fn in _RANK_ROUNDING_FUNCS
        ]
        weight = position % 1 if isinstance(lower, Decimal) else float(position % 1)
        return lower + (upper - lower) * weight

    return {
        column: [interpolate(column, p) for p in decimal_probs] for column in columns
    }


def _build_log_bin_spec(column: str) -> _BinSpec:
    value = to_double(column)
    return _BinSpec(
        column, floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    )


def _subdivide_bin(bin_: _Bin) -> _BinSpec:
    value = col(bin_.column)
    offset = to_double(value - lit(bin_.low)) / float(bin_.high - bin_.low)
    bin_index = when(
        value.between(bin_.low, bin_.high), floor(offset * CELLS_PER_REFINEMENT)
    )
    return _BinSpec(bin_.column, bin_index, bin_.first_rank, bin_.top_rank)


def _find_quantile_bins(
    probabilities: Sequence[Decimal], rows: DataFrame, bin_specs: Sequence[_BinSpec]
) -> list[_Bin]:
    """Find the bins containing the target ranks in a single pass over `rows`.

    Returns at most two bins per column and probability.
    """
    bin_structs = [
        struct(lit(index), spec.cell_no, col(spec.column).alias("value"))
        for index, spec in enumerate(bin_specs)
    ]
    histogram = (
        rows.select(inline(array(*bin_structs)).alias("grid", "cell_no", "value"))
        .filter("cell_no IS NOT NULL")
        .groupBy("grid", "cell_no")
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    spec_window = Window.partitionBy("grid")
    rank_offset = lit([spec.first_rank for spec in bin_specs])[col("grid")]
    known_max_rank = lit([spec.top_rank for spec in bin_specs])[col("grid")]
    next_rank = rank_offset + F.sum("size").over(spec_window.orderBy("cell_no"))
    ranked_bins = histogram.select(
        "grid",
        "low",
        "high",
        (next_rank - col("size")).alias("first_rank"),
        (next_rank - 1).alias("last_rank"),
        coalesce(known_max_rank, F.sum("size").over(spec_window) - 1).alias("top_rank"),
    )

    def contains_target_rank(probability: Column) -> Column:
        position = probability * col("top_rank")
        return (position > col("first_rank") - 1) & (position < col("last_rank") + 1)

    target_bins = ranked_bins.filter(
        exists(lit(list(probabilities)), contains_target_rank)
    )
    return [
        _Bin(bin_specs[index].column, *stats) for index, *stats in target_bins.collect()
    ]
