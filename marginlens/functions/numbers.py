"""Sums, ratios, flags and rounding with consistent null handling.

Money is summed as a decimal, so totals do not depend on partitioning. An empty sum is 0,
an undefined ratio is null, and a comparison with null is treated as false.
"""

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    rint,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

from marginlens.sources.schemas import MONEY

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money(value: ColumnOrName) -> Column:
    return as_column(value).cast(MONEY.simpleString())


def to_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def sum_money(value: ColumnOrName) -> Column:
    """Sum with `total` and cast the result to the money type."""
    return to_money(total(value))


def sum_as(column: str, alias: str, data_type: DataType) -> Column:
    """Return a column's `total`, cast and aliased. Uses SQL so it takes only one JVM call."""
    return expr(
        f"CAST(coalesce(sum({column}), 0) AS {data_type.simpleString()}) AS {alias}"
    )


def sum_columns(columns: Mapping[str, DataType]) -> list[Column]:
    """Build sum aggregates for count and money columns, preserving their names and types."""
    return [sum_as(name, name, data_type) for name, data_type in columns.items()]


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if positive, else null. Guards divisors where a credit is meaningless."""
    value = as_column(value)
    return when(value > 0, value)


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null if an operand is null or the divisor is 0."""
    return try_divide(to_double(numerator), to_double(divisor))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return safe_divide(as_column(part) * 100, whole)


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    return percent(as_column(value) - as_column(base), base)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def exceeds(value: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Check whether a double exceeds a threshold by more than floating-point error."""
    return as_column(value) - as_column(threshold) > 1e-14 * F.abs(threshold)


def round_half_even(value: ColumnOrName, digits: int = 0) -> Column:
    scale = 10**digits
    return rint(to_double(value) * scale) / scale


def share_pct(value: ColumnOrName, *partition_by: str) -> Column:
    """Return a value as a percentage of the sum over its window partition.

    Each partition is processed by one task, so use this on summaries by label or calendar
    period, never on tables that grow with the input.
    """
    return percent(value, F.sum(value).over(Window.partitionBy(*partition_by)))


def global_row_number(*order_by: ColumnOrName) -> Column:
    """Number a small summary's rows from 1. For large tables, use `ranking.with_group_row_number`."""
    return row_number().over(Window.orderBy(*order_by))
