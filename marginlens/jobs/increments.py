"""Split historical data into incremental batches in arrival order."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Default cutoff: data loaded up to this date counts as already processed. Queries can override it.
LAST_CLOSE_DATE = date(2026, 3, 31)


def split_into_batches(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split all rows into ascending, equal-width ranges of a non-null date or integer column."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return [df] * num_batches
    bounds: list[date | int] = [
        min_value + (max_value - min_value) * i // num_batches
        for i in range(num_batches)
    ]
    value = col(column)
    predicates = [(value >= start) & (value < end) for start, end in pairwise(bounds)]
    return [df.filter(predicate) for predicate in [*predicates, value >= bounds[-1]]]
