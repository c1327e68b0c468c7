"""Helpers for combining intermediate DataFrames into a single report."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding each one's label in a leading `label_col` column."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_by_name(aggregates)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
