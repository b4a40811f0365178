"""Nearest neighbours by inner product, as a block matrix join over int8 vectors.

Queries and candidates are each hash-partitioned into blocks of bounded size, and each query block
is paired with each candidate block to form a *tile*. A tile multiplies its vectors quantised to
int8. The known quantisation error bounds each true score, so pairs that cannot be in a query's top
k are pruned and the few remaining are rescored in double precision. A heap merge then combines each
query's results from all its tiles.

Only the scan is approximate. Since the error bounds are guaranteed, the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from recadero.llm.batches import (
    apply_batched_udf,
    add_package_to_worker_path,
    to_list_array,
    ranges,
    run_offsets,
)

BLOCK_VALUES = 1 << 21
MERGE_FAN_IN = 256

_VALUES_PER_BATCH = 1 << 20
_MAX_QUANTISED_VALUE = 127
# Conservative bound on the relative rounding error per component of a double-precision sum.
_ROUNDING_TOLERANCE = 2.0**-48

_TILE_RESULT_SCHEMA = (
    "query_id long, block int, neighbours array<struct<vec_id: long, score: double>>"
)
_NEIGHBOURS_TYPE = pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.float64()}))


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and a
    query never matches its own id. Normalise vectors to unit length first for cosine similarity.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Duplicate ids are resolved to the lexicographically smallest vector. Only
    vectors of the same dimension are compared. If either input is empty, so is the result.

    A block holds about ``block_values`` components. Each input is shuffled once per block of the
    other, so the cost is that of a blocked matrix product.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    add_package_to_worker_path()
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = _block_count(queries, block_values)
    num_blocks = max(
        _block_count(candidates, block_values),
        math.ceil(parallelism / num_query_blocks),
    )

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        block_count: int,
        other: str,
        other_count: int,
    ):
        blocked = _filter_valid_vectors(vectors).withColumn(
            block_col, pmod(xxhash64("vec_id"), block_count).cast("int")
        )
        replicated = blocked.withColumn(
            other, explode(sequence(lit(0), lit(other_count - 1)))
        )
        return replicated.groupBy("query_block", "block")

    top_k_df = (
        group_by_tile(queries, "query_block", num_query_blocks, "block", num_blocks)
        .cogroup(
            group_by_tile(
                candidates, "block", num_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k), _TILE_RESULT_SCHEMA
        )
    )
    while num_blocks > 1:
        top_k_df = _merge_top_k(top_k_df, k)
        num_blocks = math.ceil(num_blocks / MERGE_FAN_IN)
    ranked_df = top_k_df.select(
        "query_id", posexplode("neighbours").alias("place", "neighbour")
    )
    return ranked_df.select("query_id", (col("place") + 1).alias("rank"), "neighbour.*")


class QuantisedVectors:
    """Vectors stored as ``scales`` times int8 ``codes``, with norms to bound inner product error."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.scales = np.abs(vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        scaled = vectors / self.scales[:, None]
        self.codes = np.rint(scaled).astype(np.int8)
        self._lengths = np.linalg.norm(self.codes, axis=1)
        rounding_margin = _ROUNDING_TOLERANCE * vectors.shape[1] * self._lengths
        self._errors = np.linalg.norm(scaled - self.codes, axis=1) + rounding_margin
        # BLAS has no integer matmul, but floats add integers exactly while sums fit the mantissa.
        fits_float32 = vectors.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
        self._factors = self.codes.astype(np.float32 if fits_float32 else np.float64)

    def brackets(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper Cauchy-Schwarz bounds on all unquantised inner products."""
        products = self._factors @ other._factors.T
        norms = np.stack([self._errors, self._lengths], axis=1)
        error = norms @ np.stack([other._lengths + other._errors, other._errors])
        scales = np.outer(self.scales, other.scales)
        return (products - error) * scales, (products + error) * scales


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return vectors.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("embedding")
    )


def _block_count(vectors: DataFrame, block_values: int) -> int:
    total_values = vectors.agg(F.sum(array_size("embedding"))).first()[0]
    return max(1, math.ceil((total_values or 0) / block_values))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` neighbours in this tile, by descending score."""
    candidates_by_dim = _matrices_by_dimension(candidates)
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for dim, query_group in _matrices_by_dimension(queries).items():
        if dim in candidates_by_dim:
            results.extend(
                _top_k_pairs(
                    *query_group,
                    *_drop_excess_duplicates(*candidates_by_dim[dim], k + 1),
                    k,
                )
            )
    query_ids, ids, scores = map(np.concatenate, zip(*results))
    neighbours = pa.StructArray.from_arrays([ids, scores], ["vec_id", "score"])
    offsets = run_offsets(query_ids)
    return pa.table(
        {
            "query_id": query_ids[offsets[:-1]],
            "block": queries["block"].slice(0, len(offsets) - 1),
            "neighbours": to_list_array(neighbours, offsets),
        }
    )


def _matrices_by_dimension(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Deduplicate by id, then map each dimension to its sorted ids and their float64 vectors."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = rows["embedding"].combine_chunks()
    offsets = run_offsets(ids)
    selected = offsets[:-1].copy()
    for run in np.flatnonzero(np.diff(offsets) > 1):
        duplicates = vectors[offsets[run] : offsets[run + 1]].to_pylist()
        selected[run] += duplicates.index(min(duplicates))
    dims = vectors.value_lengths().to_numpy()[selected]
    matrices = {}
    for dim in np.unique(dims).tolist():
        indices = selected[dims == dim]
        values = vectors.take(indices).flatten().to_numpy()
        matrices[dim] = ids[indices], values.astype(float).reshape(-1, dim)
    return matrices


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most ``max_copies`` of each distinct vector.

    Identical vectors tie for every query, so only those with the smallest ids can reach the top k.
    """
    as_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    selected = order[ranges(0, np.diff(run_offsets(as_bytes[order]))) < max_copies]
    return ids[selected], vectors[selected]


def _top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    quantised = QuantisedVectors(vectors)
    batch_size = max(1, _VALUES_PER_BATCH // len(ids))
    # Keep the top k + 1, since the query itself may be among them.
    cutoff_idx = max(len(ids) - k - 1, 0)
    for start in range(0, len(queries), batch_size):
        lower, upper = QuantisedVectors(queries[start : start + batch_size]).brackets(
            quantised
        )
        lower.partition(cutoff_idx, axis=1)
        query_idx, candidate_idx = np.nonzero(~(upper < lower[:, cutoff_idx, None]))
        not_self = query_ids[query_idx + start] != ids[candidate_idx]
        query_idx = query_idx[not_self] + start
        candidate_idx = candidate_idx[not_self]
        scores = np.zeros(len(query_idx))
        for query_values, candidate_values in zip(queries.T, vectors.T):
            scores += query_values[query_idx] * candidate_values[candidate_idx]
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top_k = order[ranges(0, np.diff(run_offsets(query_idx[order]))) < k]
        yield query_ids[query_idx[top_k]], ids[candidate_idx[top_k]], scores[top_k]


def _merge_top_k(top_k_df: DataFrame, k: int) -> DataFrame:
    """Merge each query's top-k lists, ``MERGE_FAN_IN`` blocks at a time to bound group size."""

    def sort_key(neighbour: dict) -> tuple[float, int]:
        return -neighbour["score"], neighbour["vec_id"]

    def merge(groups: pa.Array) -> pa.Array:
        merged_groups = (heapq.merge(*group.as_py(), key=sort_key) for group in groups)
        return pa.array(
            [list(islice(merged, k)) for merged in merged_groups], _NEIGHBOURS_TYPE
        )

    return (
        top_k_df.groupBy("query_id", floor(col("block") / MERGE_FAN_IN).alias("block"))
        .agg(collect_list("neighbours").alias("lists"))
        .select(
            "query_id",
            "block",
            apply_batched_udf(merge, "lists", _NEIGHBOURS_TYPE).alias("neighbours"),
        )
    )
