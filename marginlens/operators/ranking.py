"""Top-N selection and row numbering for tables too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from marginlens.functions.numbers import ColumnOrName, global_row_number
from marginlens.sources import scratch


def top_n(df: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first `n` rows by `order_by`, ranked in `place`.

    Each task emits only its local top `n` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(global_row_number(*order_by).alias("place"), "*")
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a 1-based row number within each group, using a distributed sort.

    `order_by` must have no ties, and rows with a null group key are dropped. A row's number is
    its position within its group and partition plus the group's row count in earlier partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable across both reads.
    sorted_df = scratch.checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    running_total = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    offsets = (
        sorted_df.groupBy(*group_cols, "_part")
        .agg(count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .select(
            *group_cols, "_part", (running_total - col("_last_row")).alias("_offset")
        )
    )
    row_number = (col("_row") + col("_offset")).alias(output_col)
    return sorted_df.join(offsets, [*group_cols, "_part"]).select(
        *df.columns, row_number
    )
