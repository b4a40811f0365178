"""Tests that bitmap-encoded ID sets give the same results as plain distinct values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recadero.operators import idsets
from recadero.operators.foreign_keys import foreign_key_counts
from recadero.operators.keys import IdRanges
from tests.support import get_shuffled_columns, collect_sorted_rows

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        *((1, value) for value in [None, *BOUNDARY_IDS, *BOUNDARY_IDS]),
        (2, 63),
        (3, None),
    ]
    return spark.createDataFrame(values, "part int, id bigint")


def test_bitmap_distinct_count_is_exact(rows):
    bucket_counts_df = rows.groupBy("part", idsets.bitmap_bucket("id")).agg(
        idsets.bitmap_distinct_count("id").alias("ids")
    )
    assert collect_sorted_rows(bucket_counts_df.groupBy("part").agg(F.sum("ids"))) == [
        (1, len(BOUNDARY_IDS)),
        (2, 1),
        (3, 0),
    ]


def test_id_ranges_list_references_without_shuffling_raw_ids(rows):
    references_df = IdRanges("part", [2.0, 3.0]).references(rows, "id")
    assert not any("id" in columns for columns in get_shuffled_columns(references_df))
    assert collect_sorted_rows(references_df) == sorted(
        [*((value, 0) for value in BOUNDARY_IDS), (63, 1)]
    )


def test_find_missing_ids_returns_ids_absent_from_other_table(spark, rows):
    known_df = spark.createDataFrame(
        [(value,) for value in [None, 7, *BOUNDARY_IDS[::2] * 2]], "id bigint"
    )
    assert collect_sorted_rows(idsets.find_missing_ids(rows, known_df, "id")) == [
        (value,) for value in BOUNDARY_IDS[1::2]
    ]
    assert idsets.find_missing_ids(rows, known_df.limit(0), "id").count() == len(
        BOUNDARY_IDS
    )


@pytest.mark.parametrize(
    ("pairs", "run_count"),
    [
        (list(zip(BOUNDARY_IDS, range(1, 11))), 6),
        (list(zip(BOUNDARY_IDS, range(10, 0, -1))), 10),
        ([(0, 1), (31, 9), (32, 3), (63, 4)], 3),
        (
            [
                (None, 1),
                (0, 2),
                (31, 3),
                (31, 4),
                (32, 5),
                (32, 5),
                (63, 6),
                (64, None),
            ],
            4,
        ),
        ([], 0),
    ],
    ids=["in order", "reversed", "late member", "repeats and nulls", "empty"],
)
def test_compressed_key_map_join_matches_left_join(spark, rows, pairs, run_count):
    key_map_df = spark.createDataFrame(pairs, "id bigint, key bigint")
    runs_df = idsets.compress_key_map(key_map_df)
    assert runs_df.count() == run_count
    expected_df = rows.join(key_map_df, "id", "left").select("part", "id", "key")
    assert collect_sorted_rows(
        idsets.join_compressed_key_map(rows, runs_df, "id", "key")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("sentinel", [-1, 0, None])
def test_id_set_precheck_does_not_change_foreign_key_counts(spark, sentinel):
    values = [
        (0, 0),
        (1, 9),
        (2, 9),
        (2, 70),
        (2, 1),
        (None, None),
        (sentinel, sentinel),
    ]
    children = {"child": spark.createDataFrame(values, "intact bigint, broken bigint")}
    parents = {"child": {"intact": spark.range(3), "broken": spark.range(3)}}
    counts_df = foreign_key_counts(children, parents, sentinel, expect_intact=True)
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        foreign_key_counts(children, parents, sentinel)
    )
    orphans_df = counts_df.select("child_column", "orphan_rows", "orphan_ids")
    assert collect_sorted_rows(orphans_df) == [("broken", 3, 2), ("intact", 0, 0)]
