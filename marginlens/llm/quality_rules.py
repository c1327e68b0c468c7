"""Quality rules in built-in Spark expressions: repetition metrics and a likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted text
and one on the raw corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Text whose n-grams occur only in the raw corpus scores far below zero.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode_outer,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

BUCKETS = 1 << 14
PSEUDO_COUNT = 20.0

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
# Punctuation runs are separate tokens and case is preserved, since both signal low-quality text.
_TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
# Weights are fixed-point integers, so scores are deterministic across runs and machines.
_WEIGHT_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. `min_log_ratio` is in nats per n-gram."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_pct: int = 30
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratio of trusted text to the raw corpus for each n-gram hash bucket."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        trusted: DataFrame,
        num_buckets: int = BUCKETS,
        pseudo_count: float = PSEUDO_COUNT,
    ) -> Self:
        """Fit on all n-grams in `text` of both tables. Each task emits only one row per bucket.

        Trusted counts are smoothed by `pseudo_count`, and raw counts in proportion, so rare
        buckets get near-zero weights. Without trusted text all weights are zero.
        """
        raw_texts = corpus.selectExpr("text", "true AS is_raw", "false AS is_trusted")
        texts = raw_texts.union(trusted.selectExpr("text", "false", "true"))
        return cls._counted(texts, num_buckets, pseudo_count)

    @classmethod
    def fit_within(
        cls,
        corpus: DataFrame,
        is_trusted: Column,
        num_buckets: int = BUCKETS,
        pseudo_count: float = PSEUDO_COUNT,
    ) -> Self:
        """Like `fit`, but for a trusted subset of the corpus, so text is read and tokenized once.

        Rows where `is_trusted` is null are treated as untrusted.
        """
        flag_cols = [lit(True).alias("is_raw"), is_trusted.alias("is_trusted")]
        return cls._counted(
            corpus.select("text", *flag_cols), num_buckets, pseudo_count
        )

    @classmethod
    def _counted(cls, texts: DataFrame, num_buckets: int, pseudo_count: float) -> Self:
        # Explode to one row per token so hashing uses codegen, which it would not inside a lambda.
        prev_tokens = array_prepend("token", lit(None).cast("string")).alias("before")
        prev_hash = when(col("before").isNotNull(), xxhash64("before"))
        ngrams = array(*_ngram_buckets(prev_hash, xxhash64("token"), num_buckets))
        flag_cols = ("is_raw", "is_trusted")
        bucket_counts = (
            texts.select(*flag_cols, _tokenize().alias("token"))
            # A non-outer generator would add a filter that tokenizes the text a second time.
            .select(*flag_cols, inline_outer(arrays_zip("token", prev_tokens)))
            .filter("token IS NOT NULL")
            .select(*flag_cols, explode_outer(ngrams).alias("bucket"))
            .groupBy("bucket")
            .agg(*map(count_if, flag_cols))
            .collect()
        )
        scale = sum(row[2] for row in bucket_counts) / max(
            sum(row[1] for row in bucket_counts), 1
        )
        weights = [0] * num_buckets
        for bucket, corpus_count, trusted_count in bucket_counts:
            ratio = (trusted_count + pseudo_count) / (
                corpus_count * scale + pseudo_count
            )
            weights[bucket] = round(math.log(ratio) * _WEIGHT_UNITS_PER_NAT)
        return cls(tuple(weights))

    def per_ngram(self) -> Column:
        """Return the mean log-likelihood ratio per n-gram of `text`, or 0 if it has no n-grams."""
        # Constant-folded into one array, which is far cheaper to plan than a literal per weight.
        weights = split(lit(",".join(map(str, self.weights))), ",").cast("array<int>")

        def mean_weight(tokens: Column) -> Column:
            def token_weight(token: Column, index: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    get(tokens, index - 1), token, len(self.weights)
                )
                return weights[unigram] + weights[bigram]

            total = aggregate(
                transform(tokens, token_weight),
                _long_literal(0),
                lambda acc, x: acc + x,
            )
            return total / greatest(2 * size(tokens), lit(1)) / _WEIGHT_UNITS_PER_NAT

        return _let(_hash_elements(_tokenize()), mean_weight)


def apply_rules(
    docs: DataFrame,
    ratio: LikelihoodRatio,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for each full `text` and a `kept` flag, without a shuffle.

    n_words, word_chars  words delimited by ASCII whitespace, and their total code points
    n_symbols            characters in `#*$%&|<>`
    n_dup_lines          non-blank lines that duplicate an earlier line
    n_repeat_words       words covered by a word window that occurs more than once in the text
    base_failed          too few words, or too many repeated words
    kept                 not `base_failed`, and `log_ratio` is at or above the threshold

    Null or empty text gets 0 for every metric and fails. Cost is O(n log n) in the text length.
    Duplicate rows are evaluated independently, and empty input gives empty output. Other columns
    pass through unless their names collide with an output column.
    """
    text = _text_or_empty()

    def compute_metrics(words: Column) -> Column:
        return struct(
            _long_literal(size(words)).alias("n_words"),
            _long_literal(length(array_join(words, ""))).alias("word_chars"),
            _long_literal(regexp_count(text, lit(_SYMBOL))).alias("n_symbols"),
            _long_literal(_count_duplicate_lines(text)).alias("n_dup_lines"),
            _long_literal(_count_repeated_words(words, thresholds.repeat_window)).alias(
                "n_repeat_words"
            ),
            ratio.per_ngram().alias("log_ratio"),
        )

    def with_verdict(metrics: Column) -> Column:
        too_repetitive = (
            100 * metrics.n_repeat_words > thresholds.max_repeat_pct * metrics.n_words
        )
        failed = (metrics.n_words < thresholds.min_words) | too_repetitive
        is_kept = ~failed & (metrics.log_ratio >= thresholds.min_log_ratio)
        return metrics.withField("base_failed", failed).withField("kept", is_kept)

    # A generator produces all output columns from one evaluation, even with a downstream filter.
    words = regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0)
    results = inline(array(_let(_let(words, compute_metrics), with_verdict)))
    return docs.drop(*docs.select(results).columns).select("*", results)


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _long_literal(value: Column | int) -> Column:
    return lit(value).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda references it."""
    return transform(array(value), body)[0]


def _hash_elements(items: Column) -> Column:
    return transform(items, lambda item: xxhash64(item))


def _tokenize() -> Column:
    return regexp_extract_all(_text_or_empty(), lit(_TOKEN), 0)


def _ngram_buckets(
    prev_hash: Column, token_hash: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. `prev_hash` is null for the first token."""
    return pmod(token_hash, num_buckets), pmod(
        xxhash64(prev_hash, token_hash), num_buckets
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
    )
    return _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by a repeated window. Windows are compared by 64-bit hash."""

    def hash_windows(hashes: Column) -> Column:
        starts = sequence(lit(0), size(hashes) - window_size)
        return transform(
            starts, lambda i: xxhash64(*(hashes[i + k] for k in range(window_size)))
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            previous = get(sorted_windows, index - 1)
            following = get(sorted_windows, index + 1)
            return (window.key == previous.key) | (window.key == following.key)

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(window_size))

        return aggregate(
            transform(starts, non_overlapping_length), lit(0), lambda acc, x: acc + x
        )

    def count_repeats(keys: Column) -> Column:
        windows = transform(
            keys, lambda key, i: struct(key.alias("key"), i.alias("start"))
        )
        repeat_count = _let(
            _let(sort_array(windows), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(keys)) < size(keys), repeat_count).otherwise(0)

    return when(
        size(words) > window_size,
        _let(_let(_hash_elements(words), hash_windows), count_repeats),
    ).otherwise(0)
