"""Filter and deduplicate the `documents` table, then build a sequence packing plan.

Each stage takes `(spark, docs, sf_dir)`, processes the full output of the previous stage, and
reads `labels` from `sf_dir` if needed. All stages but the last preserve the columns of `docs`,
whatever their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginlens.llm import near_duplicates, recipe, tables
from marginlens.sources import scratch


def keep_well_ranked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality classifier's threshold.

    Null text is scored as empty text. Ties at the threshold are kept, so all rows pass if there
    are no usable labels. Duplicate rows and rows with a null id are scored like any other.
    """
    ranker = recipe.train_quality_ranker(docs, tables.read(spark, sf_dir, "labels"))
    # Rescoring the texts for the filter is cheaper than shuffling them to join with their scores.
    scored_df = ranker.with_strength(tables.wrap_row_in_struct(docs))
    threshold = ranker.cut(scratch.stage(scored_df.select("strength")))
    return scored_df.filter(col("strength") >= threshold).select("row.*")


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or dissimilar to the trusted documents.

    Null and empty texts count as too short. Duplicate rows and rows with a null id are evaluated
    on their text like any other.
    """
    flagged_df = recipe.apply_quality_rules(
        tables.wrap_row_in_struct(docs), tables.read(spark, sf_dir, "labels")
    )
    return flagged_df.filter("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. Null or empty text yields only EOS."""
    return recipe.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_well_ranked),
    ("quality_rules", keep_within_rules),
    ("near_dedup", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages in turn, storing each result as Parquet under `spark.checkpoint.dir`."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs
