"""Queries that run each corpus operator on a full input table with its production settings.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `pages` (page_id,
url) and `embeddings` (vec_id, embedding). Tokenizer files are loaded from `tokenizer_dir`, which
defaults to the `TOKENIZER_DIR` environment variable.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from marginlens.llm import byte_bpe, quality_ranking, recipe, tables, vocabulary
from marginlens.llm.embedding_duplicates import group_near_duplicate_vectors
from marginlens.llm.near_duplicates import group_near_duplicates
from marginlens.llm.token_counts import with_token_counts
from marginlens.llm.token_store import TokenStore
from marginlens.llm.toxicity import ToxicityModel
from marginlens.llm.url_filter import apply_url_rules
from marginlens.sources import scratch


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and return each document's offset, length and checksum."""
    store = TokenStore(spark, scratch.resolve_output_dir(spark, output_dir))
    tokenizer_path = vocabulary.path_of(recipe.TOKENIZER_FILE, tokenizer_dir)
    store.write(
        tables.read(spark, data_dir, "documents"), tokenizer_path, recipe.END_ID
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the rule that determined it."""
    verdicts = apply_url_rules(tables.read(spark, data_dir, "pages"), recipe.URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(tables.read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training folds."""
    docs = tables.read(spark, data_dir, "documents")
    task = recipe.TOXICITY
    model = ToxicityModel.fit(
        docs, task.training_labels(tables.read(spark, data_dir, "labels"))
    )
    return task.report(model.with_score(docs))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's multilingual BPE token ids and of the decoded text."""
    ranks_path = vocabulary.path_of(recipe.MULTILINGUAL_RANKS_FILE, tokenizer_dir)
    return byte_bpe.round_trip(
        tables.read(spark, data_dir, "documents"), ranks_path
    ).select(
        "doc_id",
        expr("length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether deduplication keeps it."""
    return group_near_duplicate_vectors(tables.read(spark, data_dir, "embeddings"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, log-likelihood ratio and pass/fail flags."""
    docs, labels = (
        tables.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = recipe.apply_quality_rules(docs, labels)
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document's tokens and end token in the training sequences."""
    return recipe.build_packing_plan(
        tables.read(spark, data_dir, "documents"), tokenizer_dir
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the shortest sequence length."""
    tokenizer_path = vocabulary.path_of(recipe.TOKENIZER_FILE, tokenizer_dir)
    counts = with_token_counts(
        tables.read(spark, data_dir, "documents"), tokenizer_path
    )
    over_limit = col("n_tokens") > min(recipe.SEQUENCE_LENGTHS)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a ranker fitted on preference pairs from the training folds."""
    docs, labels = (
        tables.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    ranker = recipe.train_quality_ranker(docs, labels)
    strengths = scratch.stage(ranker.with_strength(docs).select("doc_id", "strength"))
    score = quality_ranking.strength_to_score(
        ranker.cut(strengths), recipe.QUALITY.pass_mark
    )
    return recipe.QUALITY.report(strengths.withColumn("score", score))


def definition(name: str) -> str:
    """Load a query's reference DuckDB SQL from `sql/`, which the tests compare it against."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
