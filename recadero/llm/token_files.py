"""Compressed storage for token ids, ordered by document id.

A token store is a directory with two Parquet tables, so it works on any storage Spark supports:

- ``frames``: one file per *shard* (a range of document ids). Each row is a *frame* of consecutive
  whole documents: their ``doc_ids`` and ``lengths``, and their token ids as range-coded ``blocks``.
- ``shards``: the global token offset at which each shard starts.

A frame is the unit of work for reads; a block is the unit of checksumming and random access.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from recadero.llm.batches import (
    batch_slices,
    to_binary_array,
    bounded_slices,
    sizes_to_offsets,
    add_package_to_worker_path,
    to_list_array,
)
from recadero.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from recadero.llm.tokens import TextEncoder
from recadero.operators.keys import RANGE_ID, IdRanges
from recadero.operators.sizing import (
    MAX_PARTITIONS,
    broadcast_if_small,
    estimated_bytes,
)

IDS_PER_BLOCK = 2048
IDS_PER_FRAME = 3 << 20
SHARD_BYTES = 32 << 20

_FRAMES_SCHEMA = (
    "ids_before long, n_ids long, vocabulary long, "
    "doc_ids array<long>, lengths array<long>, blocks array<binary>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_BATCH = 1 << 20
_MIN_SHARD_BYTES, _MIN_SHARD_ROWS = 512 << 10, 8

# Frames are few, large and already compressed. Each becomes a row group that one task can read.
_FRAME_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    store_path: str,
    encoder: TextEncoder,
    block_ids: int = IDS_PER_BLOCK,
    frame_ids: int = IDS_PER_FRAME,
) -> None:
    """Tokenize the ``text`` column and write a new token store in ascending ``doc_id`` order.

    A null or empty text is stored as just the end-of-text id, and a long text spans as many blocks
    as it needs. Every row is written: null ``doc_id`` values sort first, and duplicates are ordered
    by ``text``. Other columns are ignored. An empty DataFrame produces an empty store.
    """
    add_package_to_worker_path()

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        vocab_size = encoder.vocabulary_size()
        for doc_ids, lengths, ids in _tokenize_batches(batches, encoder, frame_ids):
            blocks = pa.array(encode_blocks(ids, block_ids, vocab_size))
            list_columns = {"doc_ids": doc_ids, "lengths": lengths, "blocks": blocks}
            yield pa.record_batch(
                {
                    "ids_before": [token_offset],
                    "n_ids": [len(ids)],
                    "vocabulary": [vocab_size],
                }
                | {
                    name: to_list_array(values, [0, len(values)])
                    for name, values in list_columns.items()
                }
            )
            token_offset += len(ids)

    frames_df = (
        _partition_into_shards(docs)
        .mapInArrow(encode_frames, _FRAMES_SCHEMA)
        .withColumn("shard", spark_partition_id())
    )
    frames_df.write.options(**_FRAME_OPTIONS).parquet(f"{store_path}/frames")

    # The unpartitioned window has only one row per shard. This table is written last, so it also
    # marks the store as complete.
    shard_sizes = (
        _read_frames(docs.sparkSession, store_path)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{store_path}/shards"
    )


def read_token_files(spark: SparkSession, store_path: str) -> DataFrame:
    """Read and decode a token store. A checksum mismatch in any block fails the job.

    Returns one row per document: ``doc_id``, ``start`` (the token count of all preceding
    documents), ``n_tokens``, and ``ids`` as little-endian 32-bit integers.
    """
    add_package_to_worker_path()
    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{store_path}/shards")
    )
    return (
        _read_frames(spark, store_path)
        .join(shards, "shard")
        .mapInArrow(_decode_frames, _DOCUMENTS_SCHEMA)
    )


def _partition_into_shards(docs: DataFrame) -> DataFrame:
    """Range-partition documents by ``doc_id`` into one sorted partition per shard.

    Boundaries are computed from the ids alone, so the ``text`` column is read only once.
    """
    df = docs.select(col("doc_id").cast("long"), "text")
    df = df.withColumn("place", coalesce(col("doc_id").cast("double"), lit(-math.inf)))
    size_bytes = estimated_bytes(docs)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    target_shards = max(
        min(parallelism, size_bytes // _MIN_SHARD_BYTES), size_bytes // SHARD_BYTES + 1
    )
    num_shards = min(target_shards, df.count() // _MIN_SHARD_ROWS + 1, MAX_PARTITIONS)
    boundaries = df.approxQuantile(
        "place", [i / num_shards for i in range(num_shards)], 0.05 / num_shards
    )[1:]
    ranges = IdRanges("place", sorted(set(boundaries) - {-math.inf}))
    partitioned_df = ranges.assign(df).repartitionById(len(ranges), RANGE_ID)
    return partitioned_df.select("doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )


def _read_frames(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(f"{_FRAMES_SCHEMA}, shard int").parquet(
        f"{store_path}/frames"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, frame_ids: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, lengths and token ids, flushing once ``frame_ids`` tokens are buffered."""
    id_dtype = np.min_scalar_type(encoder.vocabulary_size() - 1)
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    for batch in batches:
        for row_slice in batch_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            buffer.append(
                (batch["doc_id"][row_slice], np.diff(offsets), ids.astype(id_dtype))
            )
            if sum(len(ids) for _, _, ids in buffer) >= frame_ids:
                yield flush()
    if buffer:
        yield flush()


def _decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (frame,) = batch.slice(row_index, 1).to_pylist()
            ids = decode_blocks(frame["blocks"], frame["vocabulary"])
            lengths = np.array(frame["lengths"])
            offsets = sizes_to_offsets(frame["lengths"])
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    f"a frame of shard {frame['shard']} lacks ids or has too many"
                )
            for doc_slice in bounded_slices(lengths, _IDS_PER_BATCH):
                slice_ids = ids[
                    offsets[doc_slice.start] : offsets[doc_slice.stop]
                ].astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(frame["doc_ids"][doc_slice], pa.int64()),
                        "start": frame["shard_start"]
                        + frame["ids_before"]
                        + offsets[doc_slice],
                        "n_tokens": lengths[doc_slice],
                        "ids": to_binary_array(
                            slice_ids, sizes_to_offsets(lengths[doc_slice])
                        ),
                    }
                )
