"""Persistent spend table that supports out-of-order corrections and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marginlens.functions.dates import week_start
from marginlens.operators.assembly import union_by_name
from marginlens.operators.cleaning import get_latest_restatements
from marginlens.sources import schemas
from marginlens.sources.partitioned import PartitionOverwriteTable


class SpendLedger:
    """Spend table with one row per campaign-day, taken from the highest `change_no`.

    A voided day is retained as a tombstone with the `change_no` that voided it, so a
    late-arriving older change cannot restore it.
    """

    def __init__(self, spark: SparkSession, location: str):
        columns = {
            **schemas.AD_SPEND,
            "change_no": schemas.COUNT,
            "is_void": schemas.BOOLEAN,
        }
        self.table = PartitionOverwriteTable(
            spark, f"{location}/ad_spend", columns, week_start("date")
        )

    def start_from(self, spend: DataFrame) -> None:
        """Initialize the ledger from the cleaned spend report, unless it already exists."""
        if not self.table.folders():
            default_columns = {
                "change_no": lit(None).cast("bigint"),
                "is_void": lit(False),
            }
            self.table.replace(
                self.table.parts_of(spend), spend.withColumns(default_columns)
            )

    def apply(self, changes: DataFrame) -> None:
        """Idempotently upsert restatements into their week partitions."""
        weeks = self.table.parts_of(changes)
        self.table.replace(
            weeks,
            get_latest_restatements(union_by_name([self.table.read(weeks), changes])),
        )

    def read(self) -> DataFrame:
        """Return the current, non-voided spend. `change_no` is null for rows never restated."""
        return self.table.read().filter(~col("is_void")).drop("is_void")
