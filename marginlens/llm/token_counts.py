"""Token counts for full texts. The Python workers return only the counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from marginlens.llm import batches, vocabulary
from marginlens.llm.batch_encoder import RUN_BYTES, encoder_for


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = RUN_BYTES
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for `text`, using a `tokenizers` or SentencePiece file.

    Batches hold about `batch_bytes` of text regardless of document length, and longer texts are
    split at boundaries that no token can span. No special tokens are added; special-token strings
    in a text are counted as the tokenizer library counts them. No shuffle is required.

    Null and empty texts have no tokens. Invalid UTF-8 is counted as replacement characters.
    Duplicate rows are counted independently, and empty input gives empty output. Other columns
    pass through unless their names collide with an output column.
    """
    tokenizer_broadcast = vocabulary.broadcast_file(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> batches.Columns:
        return [encoder_for(tokenizer_broadcast.value).count(texts, 2 * batch_bytes)]

    sized_docs = docs.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("long")
    )
    text = make_valid_utf8("text")
    return batches.with_computed_columns(
        sized_docs, text, count_tokens, "n_tokens long", batch_bytes
    )
