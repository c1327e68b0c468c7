"""Calendar expressions. None of them depends on the session's time zone."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, date_add, datediff, expr, lit, pmod, trunc

from marginlens.functions.numbers import ColumnOrName, as_column

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def week_start(day: ColumnOrName) -> Column:
    """The Monday of a date's week."""
    return trunc(day, "week")


def week_label(monday: ColumnOrName) -> Column:
    """A week as `Monday/Sunday`, both written yyyy-MM-dd."""
    monday = as_column(monday)
    return concat(monday.cast("string"), lit("/"), date_add(monday, 6).cast("string"))


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def days_since_first(day: ColumnOrName) -> Column:
    """Calendar days since the earliest date of a daily summary."""
    return datediff(day, F.min(day).over(Window.partitionBy()))


def clock_micros(time: ColumnOrName) -> Column:
    """A zoneless timestamp as microseconds since 1970, for exact integer arithmetic."""
    elapsed = as_column(time) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def period_start(micros: Column, length: int) -> Column:
    """The start of the period that holds a time, when time is cut into equal lengths."""
    return micros - pmod(micros, lit(length))
