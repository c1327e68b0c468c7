"""Storage for a tokenized corpus: one concatenated id array with Elias-Fano document boundaries.

The array is in ascending `doc_id` order. Each task writes one *shard* of it, as *segments* of a
few megabytes that hold whole documents. Segments are stored as Parquet, so Spark can commit them
on any file system and prune those outside a requested document range.

`<path>/segments`, one row per segment:
    shard, start_in_shard      position of the segment in the array
    first_doc_id, last_doc_id  its document id range
    doc_ids                    Elias-Fano: the non-null ids, relative to `first_doc_id`
    boundaries                 Elias-Fano: each document's start offset, then the final end offset
    id_bytes, tokens           the token ids, little-endian, in 2 bytes each if all fit, else 4
`<path>/shards`, one row per shard, written last: `shard, shard_start`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    spark_partition_id,
    when,
)

from marginlens.llm import batches, vocabulary
from marginlens.llm.batch_encoder import RUN_BYTES, TOKEN_ID, BatchEncoder, encoder_for
from marginlens.llm.elias_fano import EliasFano

_SEGMENT_SCHEMA = """start_in_shard long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids binary, boundaries binary, id_bytes int, tokens binary"""

# Rows are megabytes long, so sizes are checked after each one and row groups are kept small.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in the directory `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        segment_bytes: int = RUN_BYTES,
    ) -> None:
        """Tokenize each `text`, append `end_id` and write the ids. The store must not exist yet.

        A segment holds about `segment_bytes` of text, or more to fit a very long document.
        A null or empty text is stored as just `end_id`. Every row is stored: null ids sort first,
        and rows with duplicate ids are ordered by text. Empty input gives an empty store.
        Columns other than `doc_id` and `text` are ignored.
        """
        tokenizer_broadcast = vocabulary.broadcast_file(self.spark, tokenizer_path)

        def encode_segments(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[batches.Columns]:
            start = 0
            for batch in record_batches:
                doc_ids = batch["doc_id"]
                for texts in batches.split_by_bytes(batch["text"], segment_bytes):
                    token_ids, boundaries = _encode_with_end_id(
                        encoder_for(tokenizer_broadcast.value), texts, end_id
                    )
                    fields = (
                        start,
                        len(token_ids),
                        *_encode_segment(doc_ids[: len(texts)], token_ids, boundaries),
                    )
                    yield [[field] for field in fields]
                    start = start + len(token_ids)
                    doc_ids = doc_ids[len(texts) :]

        # Shuffle text rather than ids: it is no larger, and range partitioning reads input twice.
        sorted_docs = (
            docs.select(
                col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
            )
            .repartitionByRange("doc_id", when(col("doc_id").isNull(), col("text")))
            .sortWithinPartitions("doc_id", "text")
        )
        encoded = batches.map_batches(sorted_docs, encode_segments, _SEGMENT_SCHEMA)
        sharded = encoded.withColumn("shard", spark_partition_id())
        sharded.write.options(**_FILE_OPTIONS).parquet(f"{self.path}/segments")

        shard_sizes = (
            self.segments().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        )
        start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        shard_sizes.select("shard", start.alias("shard_start")).write.parquet(
            f"{self.path}/shards"
        )

    def segments(self) -> DataFrame:
        return self.spark.read.schema(f"{_SEGMENT_SCHEMA}, shard int").parquet(
            f"{self.path}/segments"
        )

    def documents(self, doc_id_range: tuple[int, int] | None = None) -> DataFrame:
        """Read `doc_id, start, n_tokens, ids` for all documents, or for an inclusive id range.

        `start` is the document's offset in the whole array. `ids` holds little-endian unsigned
        32-bit integers, including the end token.
        """
        segments = self.segments()
        if doc_id_range:
            overlaps = (col("last_doc_id") >= doc_id_range[0]) & (
                col("first_doc_id") <= doc_id_range[1]
            )
            segments = segments.filter(overlaps)
        # Small enough to broadcast: one row per task that wrote the store.
        shards = broadcast(self.spark.read.parquet(f"{self.path}/shards"))

        def decode_segments(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[batches.Columns]:
            for batch in record_batches:
                for segment in batch.to_struct_array():
                    yield _decode_segment(segment.as_py(), doc_id_range)

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return batches.map_batches(
            segments.join(shards, "shard"), decode_segments, schema
        )


def _encode_with_end_id(
    encoder: BatchEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, offsets = encoder.encode(texts, 2 * RUN_BYTES)
    return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _encode_segment(
    doc_ids: pa.Array, token_ids: np.ndarray, boundaries: np.ndarray
) -> tuple:
    non_null_ids = doc_ids.drop_null().to_numpy()
    id_bytes = 2 if token_ids.max() < 1 << 16 else 4
    return (
        *(non_null_ids[[0, -1]] if len(non_null_ids) else (None, None)),
        EliasFano.of((non_null_ids - non_null_ids[:1]).view(np.uint64)).to_bytes(),
        EliasFano.of(boundaries).to_bytes(),
        id_bytes,
        token_ids.astype(f"<u{id_bytes}").tobytes(),
    )


def _decode_segment(
    segment: dict, doc_id_range: tuple[int, int] | None
) -> batches.Columns:
    boundaries = EliasFano.from_bytes(segment["boundaries"])
    relative_ids = EliasFano.from_bytes(segment["doc_ids"]).select().view(np.int64)
    non_null_ids = relative_ids + (segment["first_doc_id"] or 0)
    start, end = 0, boundaries.count - 1
    null_count = end - len(non_null_ids)
    if doc_id_range:
        start = null_count + int(non_null_ids.searchsorted(doc_id_range[0]))
        end = max(
            start, null_count + int(non_null_ids.searchsorted(doc_id_range[1], "right"))
        )
    offsets = boundaries.select(start, end + 1).astype(np.int64)
    token_ids = np.frombuffer(segment["tokens"], f"<u{segment['id_bytes']}")[
        offsets[0] : offsets[-1]
    ]
    return [
        pa.concat_arrays([pa.nulls(null_count, pa.int64()), pa.array(non_null_ids)])[
            start:end
        ],
        segment["shard_start"] + segment["start_in_shard"] + offsets[:-1],
        np.diff(offsets),
        batches.to_binary_array(token_ids.astype(TOKEN_ID), offsets - offsets[0]),
    ]
