"""Skew-tolerant ordered window functions for groups of any size.

Each function runs within the slices defined by ``GroupSlices``, combined with a small amount of
state carried over from the group's other slices. Results match a regular window regardless of the
slice boundaries, and rows are still shuffled only once. The output keeps the ``SLICE_ID`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from recadero.operators.slices import SLICE_ID, GroupSlices


def with_lag(df: DataFrame, slices: GroupSlices, *columns: str) -> DataFrame:
    """Add lagged values of the given order columns; null in each group's first row.

    Read the results with ``previous(column)``. ``slices`` must have been sampled from ``df``
    itself. Each boundary is then the last row of its slice, which supplies the lag for the first
    row of the next slice without another pass.
    """
    window = Window.partitionBy(*slices.group, SLICE_ID).orderBy(*slices.order)
    has_previous_row = lag(lit(True)).over(window)
    lag_exprs = {
        _lag_column_name(column): when(
            has_previous_row, lag(column).over(window)
        ).otherwise(slices.bound(column))
        for column in columns
    }
    return slices.assign(df).withColumns(lag_exprs)


def previous(column: str) -> Column:
    """Return the lagged value of ``column`` added by ``with_lag``."""
    return col(_lag_column_name(column))


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed from per-slice partial results.

    ``fold`` aggregates ``value`` over the window frame. ``summarise`` reduces a slice to one value,
    given each row's sort key. ``combine`` merges the result within a slice with the result over
    the slice summaries.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = -1
    backwards: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        )


def last_before(value: Column) -> WindowAggregate:
    """Return the last non-null ``value`` before the current row."""
    return WindowAggregate(
        value,
        fold=_last_non_null,
        summarise=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        combine=coalesce,
    )


def first_after(value: Column) -> WindowAggregate:
    """Return the first non-null ``value`` after the current row."""
    return WindowAggregate(
        value,
        fold=_last_non_null,
        summarise=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        combine=coalesce,
        backwards=True,
    )


def exclusive_running_sum(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over all preceding rows, or 0 for the first row."""
    return WindowAggregate(
        value,
        fold=F.sum,
        summarise=lambda _: F.sum(value),
        combine=lambda partial, carryover: zeroifnull(partial) + zeroifnull(carryover),
    )


def group_total(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over the whole group."""
    return _whole_group_aggregate(value, F.sum)


def group_min(value: Column) -> WindowAggregate:
    """Return the minimum of ``value`` over the whole group."""
    return _whole_group_aggregate(value, F.min)


def with_window_aggregates(
    df: DataFrame,
    slices: GroupSlices,
    aggregates: Mapping[str, WindowAggregate],
    contributing: DataFrame | None = None,
) -> DataFrame:
    """Add one column to ``df`` for each entry in ``aggregates``.

    Large groups are read a second time to summarise their slices. If only some rows can affect the
    aggregates, pass them as ``contributing`` to avoid rereading the rest.
    """
    partition_cols = [*slices.group, SLICE_ID]
    partial_exprs = {
        name: agg.over(agg.value, partition_cols, slices.order)
        for name, agg in aggregates.items()
    }
    partial_df = slices.assign(df).withColumns(partial_exprs)
    if not slices:
        return partial_df.withColumns(
            {
                name: agg.combine(col(name), lit(None))
                for name, agg in aggregates.items()
            }
        )
    # Safe to broadcast: one row per slice, and the slice count does not grow with the data.
    carryover_df = broadcast(
        _compute_slice_carryover(
            df if contributing is None else contributing, slices, aggregates
        )
    )
    final_exprs = {
        name: agg.combine(col(name), col("_carried")[name])
        for name, agg in aggregates.items()
    }
    return (
        partial_df.join(carryover_df, SLICE_ID, "left")
        .withColumns(final_exprs)
        .drop("_carried")
    )


def _compute_slice_carryover(
    df: DataFrame, slices: GroupSlices, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute each aggregate's carryover into each slice from the other slices of its group."""
    sort_key = struct(*slices.order)
    summaries_df = (
        slices.assign(df.filter(slices.may_be_cut()))
        .groupBy(SLICE_ID)
        .agg(*(agg.summarise(sort_key).alias(name) for name, agg in aggregates.items()))
    )
    carryover_exprs = (
        agg.over(col(name), slices.group, [SLICE_ID]).alias(name)
        for name, agg in aggregates.items()
    )
    return (
        slices.numbers()
        .join(broadcast(summaries_df), SLICE_ID, "left")
        .withColumns({column: slices.bound(column) for column in slices.group})
        .select(SLICE_ID, struct(*carryover_exprs).alias("_carried"))
    )


def _whole_group_aggregate(
    value: Column, agg_func: Callable[[Column], Column]
) -> WindowAggregate:
    return WindowAggregate(
        value,
        fold=agg_func,
        summarise=lambda _: agg_func(value),
        combine=lambda partial, carryover: coalesce(carryover, partial),
        frame_end=Window.unboundedFollowing,
    )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _lag_column_name(column: str) -> str:
    return f"_previous_{column}"
