"""Test that skew-aware operators match their standard equivalents and balance the workload."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    lag,
    last,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from recadero.operators import footprint, versioning, windows
from recadero.operators.asof import as_of_join
from recadero.operators.footprint import RangeFilter
from recadero.operators.foreign_keys import foreign_key_counts
from recadero.operators.joins import salted_join
from recadero.operators.keys import with_dense_key, fill_missing_keys
from recadero.operators.quantiles import median, percentile, with_value_ranks
from recadero.operators.reshape import fill_missing_days, with_count_rank
from recadero.operators.sizing import TableProfile
from recadero.operators.slices import SLICE_ID, GroupSlices
from recadero.operators.spans import compute_overlap_stats, merge_intervals
from recadero.session import materialize
from tests.support import (
    assert_same,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
)

ROWS = 3000
HOT_KEY = 7


def timestamp_at(minutes: int) -> datetime:
    return datetime(2024, 3, 10, microsecond=1) + timedelta(minutes=minutes)


def create_materialized_df(session, rows, schema):
    return materialize(session.createDataFrame(rows, schema))


def get_max_group_fraction(df, *columns) -> float:
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0] / df.count()


@pytest.fixture(scope="module")
def log(large):
    """Build a skewed log (1/2 hot key, 1/6 null key) with many tied and some null timestamps."""
    rng = random.Random(1)
    ids = [
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *rng.sample(range(-(10**6), 10**6), ROWS - 3),
    ]
    rows = [
        (
            row_id,
            rng.choices([HOT_KEY, None, rng.randrange(10, 200)], [3, 1, 2])[0],
            rng.choices(
                [timestamp_at(rng.randrange(300)), timestamp_at(150), None], [6, 3, 1]
            )[0],
            rng.choice([None, rng.randrange(50), rng.randrange(50)]),
        )
        for row_id in ids
    ]
    return create_materialized_df(
        large, rows, "id bigint, key bigint, time timestamp_ntz, value bigint"
    )


@pytest.fixture(scope="module")
def labels(large):
    rows = [(key, f"label {key}") for key in (HOT_KEY, None, *range(10, 150))]
    return create_materialized_df(large, rows, "key bigint, label string")


class TestSlices:
    def test_splits_only_skewed_groups(self, log):
        sliced_df = GroupSlices(log, ["key"], ["time", "id"]).assign(log)
        assert get_max_group_fraction(sliced_df, "key", SLICE_ID) < 0.05
        assert (
            sliced_df.filter((col("key") > HOT_KEY) & (col(SLICE_ID) > 0)).count() < 50
        )

    def test_does_not_split_small_table(self, spark):
        assert not GroupSlices(
            spark.range(100).withColumn("key", lit(1)), ["key"], ["id"]
        )

    def test_detects_heavily_tied_sort_keys(self, log):
        assert GroupSlices(log, ["key"], ["time"]).has_crowded_tie
        assert not GroupSlices(log, ["key"], ["time", "id"]).has_crowded_tie

    @pytest.mark.parametrize("group", [["key"], ["kind", "key"]])
    def test_window_functions_match_native_windows(self, log, group):
        df = log.withColumn("kind", when(col("id") % 5 != 0, 'it\'s "ñ"'))
        slices = GroupSlices(df, group, ["time", "id"])
        value = col("value")
        ordered_window = Window.partitionBy(*group).orderBy("time", "id")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
        sparse_id = when(value == 0, col("id"))
        expr_pairs = {
            "last": (
                windows.last_before(sparse_id),
                last(sparse_id, True).over(preceding_window),
            ),
            "first": (
                windows.first_after(sparse_id),
                first(sparse_id, True).over(following_window),
            ),
            "sum": (
                windows.exclusive_running_sum(value),
                zeroifnull(F.sum(value).over(preceding_window)),
            ),
            "total": (
                windows.group_total(value),
                F.sum(value).over(Window.partitionBy(*group)),
            ),
            "min": (
                windows.group_min(sparse_id),
                F.min(sparse_id).over(Window.partitionBy(*group)),
            ),
        }
        sliced_df = windows.with_window_aggregates(
            df, slices, {name: pair[0] for name, pair in expr_pairs.items()}
        )
        native_df = df.withColumns({name: pair[1] for name, pair in expr_pairs.items()})
        assert_same(sliced_df.select(*native_df.columns), native_df)

        lagged_df = windows.with_lag(df, slices, "time", "id")
        actual_df = lagged_df.select("id", *map(windows.previous, slices.order))
        expected_df = df.select(
            "id", *(lag(column).over(ordered_window) for column in slices.order)
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    def test_join_reuses_window_shuffle(self, log, labels):
        slices = GroupSlices(log, ["key"], ["id"])
        joined_df = slices.join(windows.with_lag(log, slices, "id"), labels)
        assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 2
        assert_same(
            joined_df.select("id", "label"),
            log.join(labels, "key").select("id", "label"),
        )


class TestSpreadJoin:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_unsalted_join(self, log, labels, how):
        joined_df = salted_join(log, labels, "key", how, spread_by="id")
        assert "_salt" in get_physical_plan(joined_df)
        assert_same(joined_df, log.join(labels, "key", how))

    def test_salt_bucket_count_scales_with_key_frequency(self, log):
        buckets_by_key = TableProfile(log.select("key")).hot_keys("key")
        assert set(buckets_by_key) == {HOT_KEY, None}
        assert buckets_by_key[HOT_KEY] > 2 * buckets_by_key[None] > 10


class TestDenseKeys:
    def test_keys_follow_id_order_regardless_of_partitioning(self, log):
        expected = [
            (key, *row) for key, row in enumerate(collect_sorted_rows(log), start=11)
        ]
        for df in (log, log.repartition(13, "value")):
            assert (
                collect_sorted_rows(with_dense_key(df, "number", "id", after=10))
                == expected
            )

    def test_key_assignment_is_balanced_across_tasks(self, log):
        keyed_df = with_dense_key(log, "number", "id").withColumn(
            "task", spark_partition_id()
        )
        assert get_max_group_fraction(keyed_df, "task") < 0.2

    def test_keys_are_stable_under_downstream_filters_and_joins(self, log, labels):
        keyed_df = with_dense_key(log, "number", "id")
        lazy_df, materialized_df = (
            df.filter(col("value") > 25).join(labels, "key").orderBy("label")
            for df in (keyed_df, materialize(keyed_df))
        )
        assert_same(lazy_df, materialized_df)

    def test_keys_are_deterministic_across_task_retries(self, log):
        def fail_first_attempt(batches):
            yield from batches
            task_context = TaskContext.get()
            if task_context.partitionId() % 2 and task_context.attemptNumber() == 0:
                raise RuntimeError("made to fail")

        keyed_df = with_dense_key(log, "number", "id")
        assert_same(
            materialize(keyed_df.mapInArrow(fail_first_attempt, keyed_df.schema)),
            keyed_df,
        )

    def test_fills_only_missing_keys(self, large):
        df = create_materialized_df(
            large, [(None, 9), (4, 8), (None, 3)], "number bigint, id bigint"
        )
        assert collect_sorted_rows(fill_missing_keys(df, "number", "id", 6)) == [
            (4, 8),
            (7, 3),
            (8, 9),
        ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(log, forward):
    left_df = log.filter("id % 4 = 0").select("id", "key", "time")
    right_df = log.filter("id % 4 != 0 AND time IS NOT NULL").selectExpr(
        "key", "time AS since", "id AS mark"
    )
    right_rows = collect_rows(right_df)

    def find_as_of_match(key, time):
        if key is None or time is None:
            return None
        candidates = sorted(
            (since, right_id)
            for right_key, since, right_id in right_rows
            if right_key == key
        )
        if forward:
            return next(
                (right_id for since, right_id in candidates if since >= time), None
            )
        return next(
            (right_id for since, right_id in reversed(candidates) if since <= time),
            None,
        )

    joined_df = as_of_join(
        left_df,
        right_df,
        "key",
        "time",
        "since",
        ["mark"],
        ties=["mark"],
        forward=forward,
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, find_as_of_match(*row[1:])) for row in collect_sorted_rows(left_df)
    ]


def test_join_version_as_of_matches_range_join(log):
    changes_df = (
        log.dropna(subset="key")
        .groupBy("key", "time")
        .agg(F.max("value").alias("value"))
    )
    changes_df = changes_df.withColumn("deleted", col("value").isNull())
    versions_df = materialize(
        versioning.build_versions_from_log(
            changes_df, "key", "time", "deleted", ["value"]
        )
    )
    matched_df = versioning.join_version_as_of(
        log, versions_df, "key", "time", ["version"]
    )
    is_valid = expr(
        "key = owner AND coalesce(valid_from, time) <= time AND coalesce(time < valid_to, true)"
    )
    validity_df = versions_df.selectExpr(
        "key AS owner", "valid_from", "valid_to", "version"
    )
    assert_same(
        matched_df, log.join(validity_df, is_valid, "left").select(matched_df.columns)
    )


def test_quantiles_are_exact(log):
    values_by_key = defaultdict(list)
    for _, key, _, value in collect_rows(log.dropna(subset="value")):
        values_by_key[key].append(value)
    grouped = with_value_ranks(log, ["key"], "value", "id").groupBy("key")
    actual = collect_rows(grouped.agg(median("value"), percentile("value", 90)))
    assert {
        key: tuple(quantiles) for key, *quantiles in actual if quantiles[0] is not None
    } == {
        key: (statistics.median(values), sorted(values)[(9 * len(values) - 1) // 10])
        for key, values in values_by_key.items()
    }


def test_overlap_stats_match_brute_force_count_per_minute(large):
    rng = random.Random(2)
    starts = [(rng.choice([1, 1, 1, 2]), rng.randrange(900)) for _ in range(400)]
    intervals = [(owner, start, start + rng.randrange(1, 9)) for owner, start in starts]
    expected = []
    for owner in (1, 2):
        owner_intervals = [
            interval[1:] for interval in intervals if interval[0] == owner
        ]
        concurrency = [
            sum(start <= minute < end for start, end in owner_intervals)
            for minute in range(910)
        ]
        covered_micros = 60_000_000 * sum(map(bool, concurrency))
        expected.append(
            (
                owner,
                len(owner_intervals),
                max(concurrency),
                timestamp_at(concurrency.index(max(concurrency))),
                covered_micros,
            )
        )
    df = create_materialized_df(
        large,
        [
            (n, owner, timestamp_at(start), timestamp_at(end))
            for n, (owner, start, end) in enumerate(intervals)
        ],
        "id bigint, owner bigint, start timestamp_ntz, end timestamp_ntz",
    )
    assert (
        collect_sorted_rows(compute_overlap_stats(df, "owner", "id", "start", "end"))
        == expected
    )


def test_merge_intervals_treats_max_gap_as_inclusive(large):
    intervals = [(0, 500), (100, 110), (560, 560), (621, 630)]
    df = create_materialized_df(
        large,
        [(1, timestamp_at(start), timestamp_at(end), 1) for start, end in intervals],
        "owner bigint, start timestamp_ntz, end timestamp_ntz, weight bigint",
    )
    merged_df = merge_intervals(
        df, "owner", "start", "end", "weight", timedelta(hours=1)
    )
    assert collect_sorted_rows(merged_df) == [
        (1, timestamp_at(0), timestamp_at(560), 3),
        (1, timestamp_at(621), timestamp_at(630), 1),
    ]


def test_range_filter_keeps_batch_ids_and_is_pushed_down(large, log, monkeypatch):
    batch_df = log.filter("id BETWEEN 0 AND 20000 OR id > 2000000")
    pruned_df = RangeFilter.of_ids(batch_df, "id").prune(log, "id")
    assert "PushedFilters: [Or(" in get_physical_plan(pruned_df)
    assert_same(pruned_df, batch_df)
    assert RangeFilter.of_ids(batch_df.limit(0), "id").prune(log, "id").isEmpty()

    monkeypatch.setattr(footprint, "MAX_BLOCKS", 1)
    assert RangeFilter.of_ids(batch_df, "id").prune(log, "id").count() == ROWS


def test_foreign_key_counts_classify_each_row_once(large):
    child_df = create_materialized_df(
        large, [(None,), (-1,), (1,), (1,), (8,), (8,), (9,)], "parent_id bigint"
    )
    parent_df = create_materialized_df(large, [(1,), (1,), (2,), (None,)], "id bigint")
    counts_df = foreign_key_counts(
        {"child": child_df}, {"child": {"parent_id": parent_df}}, sentinel=-1
    )
    assert collect_rows(counts_df) == [("child", "parent_id", 7, 1, 1, 3, 2, 2)]


def test_missing_days_are_filled_with_zero(large):
    days = [date(2024, 2, 27) + timedelta(days=n) for n in range(5)]
    series_df = create_materialized_df(
        large, [(1, days[1], 4), (1, days[3], 6)], "city bigint, day date, n bigint"
    )
    filled_df = fill_missing_days(series_df, "city", "day", "n", days[0], days[-1])
    assert collect_sorted_rows(filled_df) == [
        (1, day, n) for day, n in zip(days, (0, 4, 0, 6, 0))
    ]


def test_equal_counts_share_a_rank(large):
    counts_df = create_materialized_df(
        large, [("a", 5), ("b", 9), ("c", 5), ("d", 0)], "name string, n bigint"
    )
    assert [
        row[2] for row in collect_sorted_rows(with_count_rank(counts_df, "n", "rank"))
    ] == [2, 1, 2, 4]
