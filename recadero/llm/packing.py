"""Best-fit packing of documents into training sequences, with a bound on the optimality gap.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing (Ding
et al., "Fewer Truncations Improve Language Modeling", 2024). Dual feasible functions give a lower
bound on a partition's sequence count; a partition that meets its bound is provably optimal and
final. The underfilled sequences of the other partitions are reshuffled and repacked.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from recadero.llm.batches import (
    batch_slices,
    to_binary_array,
    add_package_to_worker_path,
    ranges,
)
from recadero.llm.tokens import TextEncoder
from recadero.session import materialize

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKED_SCHEMA = (
    ", ".join(f"{name} long" for name in ("item", "length", *PLACEMENT_COLUMNS))
    + ", loose boolean"
)
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20
_TEXT_BYTES_PER_BATCH = 1 << 20


def chunk_documents(docs: DataFrame, encoder: TextEncoder, capacity: int) -> DataFrame:
    """Tokenize ``text`` and split only the documents longer than ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` within the document,
    ``length`` and ``ids`` as little-endian 32-bit integers. All pieces but a document's first are
    full. A null or empty text yields one piece with just the end-of-document token. Every row is
    processed, even with a null or duplicate id.
    """
    add_package_to_worker_path()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    *encoder.encode(batch["text"][rows]),
                    capacity,
                )
                pa.default_memory_pool().release_unused()

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, _PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame, capacity: int, partition_pieces: int = 32_768, exchanges: int = 3
) -> DataFrame:
    """Assign each row of ``pieces`` to a sequence, based on its ``length`` of 1 to ``capacity``.

    Adds ``sequence_id``, ``offset`` and the ``partition`` that last packed the piece, along with
    that partition's sequence count (``partition_sequences``) and the lower bound on that count
    (``partition_bound``). Existing columns with these names are replaced; the rest are preserved
    and shuffled only once. Duplicate rows are packed separately, empty input gives empty output,
    and an out-of-range length raises ``ValueError``.

    Partitions above their lower bound reshuffle pieces for up to ``exchanges`` extra rounds. A
    round never increases the sequence count, and every piece is assigned however many rounds run.
    """
    add_package_to_worker_path()
    pieces = pieces.drop(*PLACEMENT_COLUMNS)
    # Materialize so that the generated ids stay stable across task retries.
    indexed_df = materialize(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            col("length").cast("long"),
            struct("*").alias("row"),
        )
    )
    num_pieces, num_valid = indexed_df.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )

    pending_df = indexed_df.selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset"
    )
    final_dfs, first_partition = [], 0
    for round_idx in range(exchanges + 1):
        num_partitions = max(1, math.ceil(num_pieces / partition_pieces))
        partition = first_partition + pmod(
            xxhash64("sequence_id", lit(round_idx)), num_partitions
        )
        grouped = pending_df.withColumn("partition", partition).groupBy("partition")
        packed_df = materialize(
            grouped.applyInArrow(
                lambda rows: _repack_partition(rows, capacity), _PACKED_SCHEMA
            )
        )
        final_dfs.append(packed_df.filter(~col("loose")))
        pending_df = packed_df.filter("loose")
        first_partition = first_partition + num_partitions
        num_pieces, num_pending_partitions = pending_df.agg(
            count("*"), count_distinct("partition")
        ).first()
        if num_pending_partitions < 2:
            break
    placements_df = reduce(DataFrame.union, final_dfs, pending_df).select(
        "item", *PLACEMENT_COLUMNS
    )
    return indexed_df.join(placements_df, "item").select("row.*", *PLACEMENT_COLUMNS)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into training rows: ``sequence_id``, ``ids``, ``doc_ids``, ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, into the fullest bin that fits it.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    placements = []
    for item, length in enumerate(lengths.tolist()):
        free_size, bin_id = capacity, item
        if (best_fit_idx := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        placements.append((bin_id, capacity - free_size))
        if remaining := free_size - length:
            if not bins_by_free_size[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_size[remaining].append(bin_id)
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps sizes so that any items that fit in a bin still do, so the mapped
    total also gives a bound. This tries the identity and the staircase functions, each composed
    with every threshold function, which maps items below the threshold to zero and items that leave
    less free space than the threshold to a full bin (Fekete and Schepers, 2001).
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    num_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(mapped_sizes: np.ndarray) -> int:
        prefix_sums = np.cumsum(mapped_sizes * counts)
        mapped_capacity = mapped_sizes[capacity]
        totals = (
            num_large * mapped_capacity
            + prefix_sums[capacity - thresholds]
            - prefix_sums[thresholds - 1]
        )
        return int(-(-totals.max() // mapped_capacity))

    def apply_staircase(steps: int) -> np.ndarray:
        level, remainder = np.divmod((steps + 1) * sizes, capacity)
        return np.where(remainder == 0, steps * sizes, level * capacity)

    return max(
        map(
            compute_bound,
            [sizes, *map(apply_staircase, range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1))],
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = ranges(0, piece_counts)
    piece_offsets = np.append(
        0, doc_offsets[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(token_ids, piece_offsets),
        }
    )


def _repack_partition(rows: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing packing if it uses fewer sequences."""
    rows = rows.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, sequence_ids, offsets = (
        rows[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = pack_best_fit(lengths, capacity)
    if np.sum(new_offsets == 0) <= np.sum(offsets == 0):
        sequence_ids = items[bin_ids]
        offsets = new_offsets
    unique_ids, sequence_idx = np.unique(sequence_ids, return_inverse=True)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "partition": rows["partition"],
            "partition_sequences": np.full(len(items), len(unique_ids)),
            "partition_bound": np.full(len(items), lower_bound),
            "loose": (len(unique_ids) > lower_bound)
            & (np.bincount(sequence_idx, lengths) < capacity)[sequence_idx],
        }
    )
