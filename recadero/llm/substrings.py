"""Substring deduplication: remove passages that already appear in an earlier document.

A *window* is a fixed number of consecutive words. It is repeated if a document with a smaller id
contains the same words. If the earlier document is split into non-overlapping *blocks* of half a
window, every repeated window contains one complete block. The algorithm has three steps:

1. **Anchor.** Index the blocks of all documents, and probe the index with the rolling hash at every
   word. A block that is matched from another document is an anchor.
2. **Extend.** Extend each match left and right to every window that contains it, and find the
   earliest document with the same window. All occurrences of an anchor are extended at once using
   128-bit window fingerprints, so even a passage in a million documents needs no pairwise
   comparisons.
3. **Cut.** Merge the confirmed windows into maximal repeated spans and remove them from the text.

The texts are shuffled once, into *shards* of a few megabytes. Each shard emits each distinct hash
once, regardless of how many of its documents contain it, so common passages do not create hot keys.
Hashes are shuffled as packed arrays (*packets*), one per shard and index *bucket*, at four bytes
per probe.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from recadero.llm.batches import (
    to_binary_array,
    add_package_to_worker_path,
    flatten_to_bytes,
    to_list_array,
    run_offsets,
)
from recadero.llm.words import WordBatch, find, window_hashes, window_starts

SHARD_BYTES = 8 << 20

_MIN_SHARD_BYTES = 256 << 10
_SHARDS_PER_BUCKET = 2
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, "
    "repeats array<struct<start: long, `end`: long, source_id: long>>"
)
_PACKETS_SCHEMA = "shard int, bucket int, entries binary"

# A probe packs 30 hash bits and two flags; other bits of the hash select its bucket. A hash
# collision only adds a candidate that fails verification.
_PROBE_DTYPE = np.dtype("<u4")
_IS_BLOCK, _IN_SEVERAL_DOCUMENTS = 1, 2
_FLAGS = _IS_BLOCK | _IN_SEVERAL_DOCUMENTS

# A window's fingerprint, its lowest doc id in a shard, and whether a higher id there also has it.
_CANDIDATE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("first", "<i8"), ("recurs", "?")]
)
# A window's fingerprint and its lowest doc id in the whole corpus.
_CONFIRMED_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("first", "<i8")])


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word of ``text`` that falls within a repeated window.

    Adds ``n_words``, ``n_removed`` and ``repeats``, the maximal repeated spans. Each span has word
    offsets ``start`` and ``end`` (exclusive), and ``source_id``, the lowest id that contains one of
    its windows. Existing columns with these names are replaced and all others are kept. Each span
    is removed with its trailing whitespace; the rest of the text is unchanged.

    Windows are matched against the original input. Repeats within a document, or between rows with
    the same id, are kept. Null text stays null and has zero words. Rows with a null id are excluded
    from matching. An empty input returns an empty result, and long texts are never split or
    truncated.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    add_package_to_worker_path()
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        1,
        math.ceil(total_bytes / shard_bytes),
        min(num_partitions, total_bytes // _MIN_SHARD_BYTES),
    )
    finder = _RepeatFinder(window, math.ceil(num_shards / _SHARDS_PER_BUCKET))

    shard_id = pmod(xxhash64("doc_id", "text"), num_shards).cast("int")
    shards = docs.select(shard_id.alias("shard"), struct("*").alias("row")).groupBy(
        "shard"
    )

    def reduce_and_cogroup(
        packets: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table]
    ):
        results = packets.groupBy("bucket").applyInArrow(
            lambda group: reduce_fn(group), _PACKETS_SCHEMA
        )
        return shards.cogroup(results.groupBy("shard"))

    probes = shards.applyInArrow(lambda rows: finder.probe(rows), _PACKETS_SCHEMA)
    candidates = reduce_and_cogroup(probes, _find_anchors).applyInArrow(
        lambda rows, anchors: finder.extend(rows, anchors), _PACKETS_SCHEMA
    )
    return reduce_and_cogroup(candidates, _confirm_repeats).applyInArrow(
        lambda rows, confirmed: finder.cut(rows, confirmed),
        StructType([*docs.schema, *added_schema]),
    )


def deduplicate_substrings(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Apply ``remove_repeated_spans``, keeping the input columns and dropping rows it empties."""
    nested = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    deduplicated = remove_repeated_spans(nested, window, shard_bytes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated.select("text", "others.*").select(docs.columns)


@dataclass(frozen=True)
class _RepeatFinder:
    """Implements the three per-shard passes: probe, extend and cut."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, rows: pa.Table) -> pa.Table:
        """Return the shard's distinct rolling hashes, with block and multi-document flags."""
        shard = _Shard(rows)
        starts = shard.starts(self.block)
        keys = self._keys(shard)[starts]
        doc_indices = shard.owners[starts]
        is_block = (starts - shard.words.bounds[doc_indices]) % self.block == 0
        sorted_keys = np.sort(keys | is_block.view(np.uint8))
        bounds = run_offsets(sorted_keys | _FLAGS)
        probes = sorted_keys[bounds[1:] - 1]

        duplicates = np.flatnonzero(np.diff(bounds) > 1)
        key_idx, dup_idx = find(keys >> 2, probes[duplicates] >> 2)
        reference_doc = np.zeros(len(duplicates), doc_indices.dtype)
        reference_doc[dup_idx] = doc_indices[key_idx]
        probes[
            duplicates[dup_idx[reference_doc[dup_idx] != doc_indices[key_idx]]]
        ] |= _IN_SEVERAL_DOCUMENTS
        return _build_packets(shard.number, probes >> 32, probes.astype(_PROBE_DTYPE))

    def extend(self, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """Return the distinct candidate windows that contain a match for one of the ``anchors``."""
        shard = _Shard(rows)
        probes, buckets = _unpack_packets(anchors, _PROBE_DTYPE, "bucket")
        anchor_keys = np.sort(buckets.astype(np.uint64) << 32 | probes)
        hits, _ = find(self._keys(shard) >> 2, anchor_keys >> 2)
        cumulative_hits = np.bincount(
            hits + 1, minlength=len(shard.owners) + 1
        ).cumsum()
        starts = shard.starts(self.window)
        starts = starts[
            cumulative_hits[starts + self.window - self.block + 1]
            > cumulative_hits[starts]
        ]

        high, low = (shard.hashes(self.window, seed)[starts] for seed in (0, 1))
        ids = shard.ids[shard.owners[starts]]
        order = np.lexsort((ids, low, high))
        bounds = run_offsets(high[order], low[order])
        first = order[bounds[:-1]]
        last = order[bounds[1:] - 1]
        columns = [high[first], low[first], ids[first], ids[first] < ids[last]]
        # Sort by doc id within each packet so that the ids compress well.
        order = np.lexsort((ids[first], self._buckets(high[first])))
        candidates = np.rec.fromarrays(columns, dtype=_CANDIDATE_DTYPE)[order]
        return _build_packets(
            shard.number, self._buckets(candidates["high"]), candidates
        )

    def cut(self, rows: pa.Table, confirmed: pa.Table) -> pa.Table:
        """Remove the ``confirmed`` windows that have an earlier source from the shard's rows."""
        shard = _Shard(rows)
        fingerprints, _ = _unpack_packets(confirmed, _CONFIRMED_DTYPE, "bucket")
        starts, source_ids = shard.occurrences(fingerprints, self.window)
        is_repeat = source_ids < shard.ids[shard.owners[starts]]
        starts = starts[is_repeat]
        source_ids = source_ids[is_repeat]

        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(starts) > self.window) | (
            np.diff(shard.owners[starts]) != 0
        )
        span_offsets = np.flatnonzero(is_span_start)
        ends = np.maximum.reduceat(starts, span_offsets) + self.window
        return shard.without(
            starts[span_offsets], ends, np.minimum.reduceat(source_ids, span_offsets)
        )

    def _keys(self, shard: _Shard) -> np.ndarray:
        """Return the packed (bucket, probe) key of the block-length hash starting at each word."""
        hashes = shard.hashes(self.block)
        return self._buckets(hashes) << 32 | hashes & (0xFFFFFFFF ^ _FLAGS)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.buckets >> 32


class _Shard:
    """The documents of one shard, with words indexed consecutively across documents."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["shard"][0].as_py()
        self._rows = pa.Table.from_struct_array(rows["row"])
        self.ids = self._rows["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()
        self.words = WordBatch.between_spaces(self._rows["text"].combine_chunks())
        self.owners = self.words.owners()

    def starts(self, width: int) -> np.ndarray:
        """Return the start of every ``width``-word window in documents with a non-null id."""
        starts = window_starts(self.owners, width)
        return starts[self._rows["doc_id"].is_valid().to_numpy()[self.owners[starts]]]

    def hashes(self, width: int, seed: int = 0) -> np.ndarray:
        return window_hashes(
            self.words.hashes(seed) if seed else self._word_hashes, width
        )

    def occurrences(
        self, fingerprints: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and earliest doc id of each window that matches ``fingerprints``."""
        fingerprints = fingerprints[np.argsort(fingerprints["high"])]
        starts = self.starts(width)
        hits, indices = find(
            self.hashes(width)[starts], np.ascontiguousarray(fingerprints["high"])
        )
        starts = starts[hits]
        low = self.hashes(width, seed=1)[starts]
        collides_with_next = np.append(
            fingerprints["high"][1:] == fingerprints["high"][:-1], False
        )
        while (
            try_next := collides_with_next[indices]
            & (fingerprints["low"][indices] != low)
        ).any():
            indices += try_next
        is_match = fingerprints["low"][indices] == low
        return starts[is_match], fingerprints["first"][indices[is_match]]

    def without(
        self, starts: np.ndarray, ends: np.ndarray, source_ids: np.ndarray
    ) -> pa.Table:
        """Remove the given sorted word spans from the rows and add columns describing them."""
        words = self.words
        doc_indices = self.owners[starts]
        bounds = doc_indices.searchsorted(np.arange(len(self._rows) + 1))
        next_word = np.append(words.begins, len(words.data))[ends]
        byte_spans = np.stack(
            [
                words.begins[starts],
                next_word.clip(max=words.text_bounds[doc_indices + 1]),
            ]
        )
        texts = self._rows["text"].cast(pa.large_binary()).to_pylist()
        for row, (first, last) in enumerate(pairwise(bounds.tolist())):
            if first < last:
                offsets = [
                    0,
                    *(byte_spans.T[first:last].ravel() - words.text_bounds[row]),
                    None,
                ]
                texts[row] = b"".join(
                    texts[row][a:b] for a, b in zip(offsets[::2], offsets[1::2])
                )

        doc_starts = words.bounds[doc_indices]
        repeats = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts, source_ids],
            ["start", "end", "source_id"],
        )
        updated_columns = {
            "text": pa.array(texts, self._rows["text"].type),
            "n_words": np.diff(words.bounds),
            "n_removed": np.bincount(doc_indices, ends - starts, len(texts)).astype(
                np.int64
            ),
            "repeats": to_list_array(repeats, bounds),
        }
        return pa.table(
            dict(zip(self._rows.column_names, self._rows.columns)) | updated_columns
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return self.words.hashes()


def _find_anchors(packets: pa.Table) -> pa.Table:
    """Return each shard's probes that match a block in this bucket and occur in several docs."""
    probes, shards = _unpack_packets(packets, _PROBE_DTYPE, "shard")
    keys = probes.astype(np.uint64) >> 2
    block_keys = np.sort(keys[probes & _IS_BLOCK != 0])
    hits, block_idx = find(keys, block_keys)
    doc_counts = np.bincount(block_idx, 1 + (probes[hits] & _IN_SEVERAL_DOCUMENTS != 0))
    hits = hits[doc_counts[block_idx] > 1]
    return _build_packets(shards[hits], packets["bucket"][0].as_py(), probes[hits])


def _confirm_repeats(packets: pa.Table) -> pa.Table:
    """Return each shard's candidates in this bucket that also occur in an earlier document."""
    candidates, shards = _unpack_packets(packets, _CANDIDATE_DTYPE, "shard")
    order = np.lexsort((candidates["first"], candidates["low"], candidates["high"]))
    bounds = run_offsets(candidates["high"][order], candidates["low"][order])
    min_ids = np.empty(len(candidates), np.int64)
    min_ids[order] = np.repeat(candidates["first"][order[bounds[:-1]]], np.diff(bounds))
    is_repeat = (min_ids < candidates["first"]) | candidates["recurs"]
    confirmed = np.rec.fromarrays(
        [candidates["high"], candidates["low"], min_ids], dtype=_CONFIRMED_DTYPE
    )[is_repeat]
    return _build_packets(shards[is_repeat], packets["bucket"][0].as_py(), confirmed)


def _build_packets(
    shards: np.ndarray | int, buckets: np.ndarray | int, entries: np.ndarray
) -> pa.Table:
    """Pack each run of ``entries`` with the same shard and bucket into one row."""
    shards, buckets = (
        np.broadcast_to(values, len(entries)) for values in (shards, buckets)
    )
    bounds = run_offsets(shards, buckets)
    return pa.table(
        {
            "shard": shards[bounds[:-1]].astype(np.int32),
            "bucket": buckets[bounds[:-1]].astype(np.int32),
            "entries": to_binary_array(np.asarray(entries), bounds),
        }
    )


def _unpack_packets(
    packets: pa.Table, dtype: np.dtype, key_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries of all ``packets`` and each entry's ``key_column`` (shard or bucket)."""
    data, bounds = flatten_to_bytes(packets["entries"].combine_chunks())
    return data.view(dtype), np.repeat(
        packets[key_column].to_numpy(), np.diff(bounds) // dtype.itemsize
    )
