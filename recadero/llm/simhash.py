"""SimHash near-duplicate detection with a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. The index therefore keys fingerprints by (position, byte), counts the posting lists that each
pair shares, and verifies only the pairs that reach that minimum.

A single index would have only 2,048 posting lists, each growing with the corpus. It is therefore
partitioned into *shards* whose members already match at all but a few *free* positions. Each
fingerprint is replicated to a few shards, chosen so that any ``d`` positions are all free in at
least one of them. Shards skewed by near duplicates are split further, with ``d + 1`` free
positions. Identical fingerprints are deduplicated first, and each shard emits one edge per member
rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from recadero.llm.batches import (
    batch_slices,
    apply_batched_udf,
    bounded_slices,
    ranges,
    run_offsets,
)
from recadero.llm.expressions import make_struct
from recadero.operators.graph import connected_components
from recadero.operators.joins import salted_join
from recadero.operators.sizing import broadcast_if_small
from recadero.session import materialize

SEED = 42
SHARD_SKEW_THRESHOLD = 4096

_BYTE_POSITIONS = range(8)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_HISTOGRAM_OFFSETS = 256 * np.arange(8)
_MEMBERS_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 21


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a signed integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. Words are split on ASCII whitespace, and only A-Z is lowercased. Text with
    fewer than ``shingle_words`` words is a single shingle; null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return apply_batched_udf(compute_fingerprints, text, pa.int64())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Groups are the connected components of documents whose fingerprints differ in at most
    ``max_distance`` bits. Blank texts are grouped like any others. Duplicate rows are preserved.
    Rows with a null id are included, but ``component_id`` is null only if every id in the group is
    null. Other columns are ignored, and an empty input returns an empty result.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    )
    roots = connected_components(near_duplicate_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = materialize(
        distinct.join(roots, "fingerprint", "left").select(
            "fingerprint", "lowest", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("lowest").alias("component_id")
    )
    with_components = salted_join(
        with_roots, component_ids, "root", spread_by="fingerprint"
    )
    groups = salted_join(
        fingerprints, with_components, "fingerprint", spread_by="doc_id"
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the lowest id.

    Null ids sort last. Rows with the same id are distinguished by a hash of their text, so each is
    evaluated within its own group. Rows with the same id and text are deduplicated to one.
    """
    row_key = make_struct(
        unnamed=isnull("doc_id"), number=zeroifnull("doc_id"), digest=xxhash64("text")
    )
    keyed_docs = docs.select(row_key.alias("doc_id"), struct("*").alias("row"))
    groups = near_duplicate_groups(
        keyed_docs.select("doc_id", "row.text"), shingle_words, max_distance
    )
    canonical_keys = groups.filter(col("doc_id") == col("component_id")).select(
        "doc_id.*"
    )
    canonical_docs = keyed_docs.select("doc_id.*", "row").join(
        canonical_keys, canonical_keys.columns, "left_semi"
    )
    return canonical_docs.dropDuplicates(canonical_keys.columns).select("row.*")


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    skew_threshold: int = SHARD_SKEW_THRESHOLD,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all near-duplicate pairs."""
    if not 0 <= max_distance < len(_BYTE_POSITIONS):
        raise ValueError(
            "the distance must be 0 to 7 bits, so that some byte is sure to match"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["members"], _MEMBERS_AT_ONCE):
                yield _find_shard_edges(
                    batch["free"][rows].to_numpy(), batch["members"][rows], max_distance
                )

    shards = (
        _shard_entries(fingerprints, max_distance, skew_threshold)
        .groupBy("free", _fixed_bytes())
        .agg(collect_set("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    return shards.mapInArrow(find_edges, "fingerprint long, other long")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bins = hashes.view(np.uint8).reshape(-1, 8) + _HISTOGRAM_OFFSETS
    bit_counts = (
        np.bincount(bins.ravel(), minlength=8 * 256).reshape(8, 256) @ _BITS_OF_BYTE
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _shard_entries(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Explode each fingerprint into one row per shard, with that shard's ``free`` position mask."""
    halfwords = [(n, n + 1) for n in _BYTE_POSITIONS[::2]]
    coarse_positions = [
        sum(combo, ())
        for combo in combinations(halfwords, min(max(max_distance, 1), 4))
    ]
    coarse_masks = _build_masks(coarse_positions)
    fine_masks = array(
        *(
            _build_masks(combinations(free, max_distance + 1))
            for free in coarse_positions
        )
    )

    entries = fingerprints.select("fingerprint", explode(coarse_masks).alias("free"))
    entries = entries.select("*", _fixed_bytes())
    skewed_shards = materialize(
        entries.groupBy("free", "fixed").count().filter(col("count") > skew_threshold)
    )
    split_masks = when(
        col("count").isNotNull(), map_from_arrays(coarse_masks, fine_masks)[col("free")]
    )
    return entries.join(
        broadcast_if_small(skewed_shards), ["free", "fixed"], "left"
    ).select("fingerprint", explode(split_masks.otherwise(array("free"))).alias("free"))


def _build_masks(position_sets: Iterable[tuple[int, ...]]) -> Column:
    patterns = (
        bytes(255 * (n in free) for n in _BYTE_POSITIONS) for free in position_sets
    )
    masks = (int.from_bytes(pattern, "little", signed=True) for pattern in patterns)
    return array(*(lit(mask).cast("long") for mask in masks))


def _fixed_bytes() -> Column:
    return col("fingerprint").bitwiseAND(bitwise_not("free")).alias("fixed")


def _find_shard_edges(
    free_masks: np.ndarray, members: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """For a batch of shards, link each member to the root of its component within the shard."""
    fingerprints = members.flatten().to_numpy().astype("<i8")
    shard_ids = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy())
    is_free = free_masks.astype("<i8")[shard_ids].view(np.uint8).reshape(-1, 8) != 0
    fixed_matches = len(_BYTE_POSITIONS) - is_free.sum(axis=1)
    roots = np.arange(len(fingerprints))
    for left, right, collisions in _count_index_collisions(
        shard_ids, fingerprints.view(np.uint8).reshape(-1, 8), is_free
    ):
        is_candidate = (
            fixed_matches[left] + collisions >= len(_BYTE_POSITIONS) - max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(roots, left[is_match], right[is_match])
    non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"fingerprint": fingerprints[non_root], "other": fingerprints[roots[non_root]]}
    )


def _count_index_collisions(
    shard_ids: np.ndarray, fingerprint_bytes: np.ndarray, is_free: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the member pairs that share a posting list, with the number of lists they share."""
    member, position = np.nonzero(is_free)
    list_key = (shard_ids[member] * 8 + position) * 256 + fingerprint_bytes[
        member, position
    ]
    order = np.argsort(list_key, kind="stable")
    postings = member[order]
    bounds = run_offsets(list_key[order])
    list_start = np.empty_like(order)
    num_preceding = np.empty_like(order)
    list_start[order] = np.repeat(bounds[:-1], np.diff(bounds))
    num_preceding[order] = ranges(0, np.diff(bounds))
    for probes in bounded_slices(
        np.bincount(member, num_preceding).astype(int), _PAIRS_AT_ONCE
    ):
        batch = slice(*member.searchsorted([probes.start, probes.stop]))
        candidates = postings[ranges(list_start[batch], num_preceding[batch])]
        pairs = (
            np.repeat(member[batch], num_preceding[batch]) * len(shard_ids) + candidates
        )
        pairs, collisions = np.unique(pairs, return_counts=True)
        yield *np.divmod(pairs, len(shard_ids)), collisions


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair and return every member's root (the lowest index)."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
