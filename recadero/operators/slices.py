"""Mitigate skew by splitting large groups into contiguous slices of roughly equal size.

``Window.partitionBy(group)`` sorts each group in one task, which fails when one group holds a third
of a table. Partitioning by group and slice distributes such a group across many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from recadero.functions.literals import array_literal, null_safe_isin
from recadero.operators.sizing import (
    SAMPLE_ROWS_PER_SLICE,
    is_auto_broadcastable,
    sample_for_slicing,
)

SLICE_ID = "_slice"

_FULL_PRECISION_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


class GroupSlices:
    """Slice boundaries for the large groups of ``rows``, by ``order_cols`` ascending, nulls first.

    Slices of large groups are numbered in order from 1; small groups stay unsplit in slice 0.
    Boundaries are sampled from ``rows`` but can be applied to any DataFrame with the same columns.
    Rows with equal sort keys share a slice, so ``order_cols`` should end with a tiebreaker.
    Set ``is_sample`` if ``rows`` is already a sample from ``sample_for_slicing``.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: Sequence[str],
        order_cols: Sequence[str],
        is_sample: bool = False,
    ) -> None:
        self.group = list(group)
        self.order = list(order_cols)
        self._spark = rows.sparkSession
        self._point = struct(*group, lit(True).alias("_is_row"), *order_cols)
        self._bounds: list[dict] = []
        sample_df = (
            rows if is_sample else sample_for_slicing(rows.select(*group, *order_cols))
        )
        if sample_df is not None:
            sort_keys_df = sample_df.select(self._point.alias("point"))
            self._point_type = sort_keys_df.schema["point"].dataType
            self._bounds = self._lower_bounds(sort_keys_df)

    def __len__(self) -> int:
        """Return the total number of slices across large groups."""
        return len(self._bounds)

    @property
    def has_crowded_tie(self) -> bool:
        """Whether enough rows share one sort key to fill a slice."""
        return any(left == right for left, right in pairwise(self._bounds))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE_ID`` column to ``rows`` unless it is already present."""
        if SLICE_ID in rows.columns:
            return rows
        if not self._bounds:
            return rows.withColumn(SLICE_ID, lit(0))

        # Unroll the binary search into one projection per step so it runs in generated code.
        sort_key = col("_point")
        search_index = col("_found")
        search_df = rows.withColumns(
            {"_point": when(self.may_be_cut(), self._point), "_found": lit(0)}
        )
        lower_half = expr("2 * _found")
        upper_half = expr("2 * _found + 1")
        for level in reversed(range(len(self).bit_length())):
            midpoints = self._bounds[(1 << level) - 1 :: 2 << level]
            midpoint = get(array_literal(midpoints, self._point_type), search_index)
            next_index = when(sort_key > midpoint, upper_half).otherwise(lower_half)
            search_df = search_df.withColumn("_found", next_index)
        slice_id = when(
            self._same_group(sort_key, self._bound_of(search_index)), search_index
        ).otherwise(0)
        # The explode stops the optimizer from inlining the steps into an exponential expression.
        return search_df.withColumn(SLICE_ID, explode(array(slice_id))).drop(
            "_point", "_found"
        )

    def may_be_cut(self) -> Column:
        """Return a cheap predicate that matches all rows of large groups and supports pushdown."""
        leading_col = self.group[0]
        return null_safe_isin(
            leading_col, {bound.get(leading_col) for bound in self._bounds}
        )

    def bound(self, column: str) -> Column:
        """Return the value of ``column`` at the exclusive lower bound of each row's slice.

        Order columns are null for the first slice of a large group; all are null for slice 0.
        """
        return self._bound_of(col(SLICE_ID))[column] if self._bounds else lit(None)

    def numbers(self) -> DataFrame:
        """Return a DataFrame with one ``SLICE_ID`` row per slice of a large group."""
        slice_ids_df = self._spark.range(1, len(self) + 1, numPartitions=1)
        return slice_ids_df.select(col("id").cast("int").alias(SLICE_ID))

    def join(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner-join sliced ``rows`` to a lookup table with one row per group.

        A large group's lookup row is replicated for each slice, so rows that a window has already
        partitioned by group and slice are not shuffled again.
        """
        if not self._bounds or is_auto_broadcastable(lookup_df):
            return rows.join(lookup_df, self.group)
        slice_groups_df = self.numbers().withColumns(
            {column: self.bound(column) for column in self.group}
        )
        # Safe to broadcast: at most two slices per split point, and the sample size bounds those.
        replicated_df = lookup_df.join(
            broadcast(slice_groups_df), self.group, "left"
        ).fillna(0, SLICE_ID)
        return rows.join(replicated_df, [*self.group, SLICE_ID])

    def _lower_bounds(self, sort_keys_df: DataFrame) -> list[dict]:
        """Return each large group's bounds: a sentinel before all its rows, then its split points.

        Split points are evenly spaced in the sorted sample. One is kept only if the sort key half
        a slice earlier belongs to the same group, so small groups are not split.
        """

        def is_split_point(sort_key: Column, index: Column) -> Column:
            earlier_key = get("points", index - SAMPLE_ROWS_PER_SLICE // 2)
            is_candidate = (index > 0) & (index % SAMPLE_ROWS_PER_SLICE == 0)
            return is_candidate & self._same_group(sort_key, earlier_key)

        sorted_df = sort_keys_df.agg(sort_array(collect_list("point")).alias("points"))
        splits_json = sorted_df.select(
            to_json(F.filter("points", is_split_point), _FULL_PRECISION_FORMATS)
        ).first()[0]
        splits_by_group = groupby(
            json.loads(splits_json), lambda split: {c: split.get(c) for c in self.group}
        )
        return [
            bound
            for sentinel, splits in splits_by_group
            for bound in (sentinel, *splits)
        ]

    def _bound_of(self, slice_id: Column) -> Column:
        return get(array_literal(self._bounds, self._point_type), slice_id - 1)

    def _same_group(self, left: Column, right: Column) -> Column:
        return reduce(
            and_, (left[column].eqNullSafe(right[column]) for column in self.group)
        )
