"""Tests for nearest-neighbour search, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from recadero.llm import neighbours
from recadero.llm.neighbours import QuantisedVectors, nearest_neighbours
from recadero.llm.queries import nearest_embeddings
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same,
    get_physical_plan,
    collect_sorted_rows,
    run_reference_sql,
)


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def reference_neighbours(queries, candidates, k):
    for query_id, query in sorted(queries):
        scored = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("length", [1, 64, 2_000])
def test_quantised_dot_product_bounds_are_valid_and_tight(length):
    rng = np.random.default_rng(length)
    left, right = rng.normal(size=(2, 60, length)) * 10.0 ** rng.integers(
        -30, 30, (2, 60, 1)
    )
    lower, upper = QuantisedVectors(left).brackets(QuantisedVectors(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    assert ((upper - lower) / norm_products).max() < 0.06


@pytest.mark.parametrize("block_values", [500, 1 << 21])
def test_finds_exact_neighbours_with_duplicates_and_near_ties(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr(neighbours, "MERGE_FAN_IN", 3)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 8)) * rng.uniform(0.5, 1.5, (900, 1))
    vectors[::3] = 3 * vectors[0]
    vectors[1::9] = 3 * vectors[1] + rng.normal(size=(100, 8)) * 1e-5
    rows = list(zip(rng.permutation(900).tolist(), vectors.astype(np.float32).tolist()))
    neighbours_df = nearest_neighbours(
        make_vectors_df(spark, rows[:130]),
        make_vectors_df(spark, rows),
        7,
        block_values,
    )
    assert collect_sorted_rows(neighbours_df) == list(
        reference_neighbours(rows[:130], rows, 7)
    )


def test_ignores_invalid_vectors_and_duplicate_or_null_ids(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.5, 2.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0] * 3),
        (5, [2.0] * 3),
    ]
    unique_dimension_rows = [(6, [1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    duplicate_or_null_id_rows = [valid_rows[0], (2, [9.0, 9.0]), (None, [5.0, 5.0])]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            *unique_dimension_rows,
            *enumerate(invalid_vectors, start=10),
            *duplicate_or_null_id_rows,
        ],
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df, 20)
    assert collect_sorted_rows(neighbours_df) == list(
        reference_neighbours(valid_rows, valid_rows, 20)
    )
    assert nearest_neighbours(vectors_df, make_vectors_df(spark, []), 1).isEmpty()
    assert nearest_neighbours(make_vectors_df(spark, []), vectors_df, 1).isEmpty()


def test_job_has_full_recall_without_cross_join(spark, sample):
    result = nearest_embeddings(spark, sample)
    assert "Join" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)
    assert_same(result, run_reference_sql(sample, "nearest_embeddings"))
