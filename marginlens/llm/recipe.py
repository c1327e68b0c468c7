"""Production settings for the corpus operators, shared by the queries and the pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from marginlens.llm import packing, tables, vocabulary
from marginlens.llm.quality_ranking import QualityRanker, build_preference_pairs
from marginlens.llm.quality_rules import LikelihoodRatio, apply_rules
from marginlens.llm.token_counts import with_token_counts
from marginlens.llm.url_filter import ALLOW, BLOCK, UrlRule

TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


@dataclass(frozen=True)
class LabelledTask:
    """A binary classification task: its label column, held-out fold and decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    pass_mark: float

    def is_held_out(self) -> Column:
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, labels: DataFrame) -> DataFrame:
        return labels.filter(~self.is_held_out()).select(
            "doc_id", col(self.label).alias("label")
        )

    def report(self, scored: DataFrame) -> DataFrame:
        predicted = (col("score") >= self.pass_mark).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


QUALITY = LabelledTask("quality", folds=5, held_out_fold=0, pass_mark=0.3)
TOXICITY = LabelledTask("toxic", folds=3, held_out_fold=1, pass_mark=0.7)


def train_quality_ranker(docs: DataFrame, labels: DataFrame) -> QualityRanker:
    """Train a ranker to prefer documents labelled good over those labelled bad."""
    return QualityRanker.fit(
        docs, build_preference_pairs(QUALITY.training_labels(labels))
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the quality rules, using the documents labelled good as the trusted text."""
    trusted_ids = (
        labels.filter("quality = 1").selectExpr("doc_id", "true AS is_good").distinct()
    )
    flagged_docs = docs.select("doc_id", "text").join(
        tables.build_id_lookup(trusted_ids), "doc_id", "left"
    )
    return apply_rules(docs, LikelihoodRatio.fit_within(flagged_docs, col("is_good")))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document's tokens, followed by the end token, to training sequences."""
    counts = with_token_counts(docs, vocabulary.path_of(TOKENIZER_FILE, tokenizer_dir))
    lengths = counts.select("doc_id", (col("n_tokens") + 1).alias("n_tokens"))
    return packing.pack(lengths, packing.estimate_training_costs(SEQUENCE_LENGTHS))
