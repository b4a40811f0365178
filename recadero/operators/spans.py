"""Overlap statistics and merging for time intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from recadero.functions.temporal import micros_between, time_slot
from recadero.operators.slices import GroupSlices
from recadero.operators.windows import (
    previous,
    exclusive_running_sum,
    with_lag,
    with_window_aggregates,
)


def compute_overlap_stats(
    intervals_df: DataFrame, group_col: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute overlap statistics per group for half-open intervals ``[start, end)``.

    The result has the interval count (``spans``), the maximum concurrency (``peak``), when it was
    first reached (``peak_at``), and the time with at least one interval open (``covered_micros``).

    A sweep line over the sorted endpoints avoids a self-join. ``intervals_df`` is scanned more
    than once, so materialize it if it is expensive to compute.
    """
    endpoints = array(
        struct(col(start_col).alias("at"), lit(1).alias("change")),
        struct(col(end_col).alias("at"), lit(-1).alias("change")),
    )
    endpoints_df = intervals_df.select(group_col, id_col, inline(endpoints))
    slices = GroupSlices(endpoints_df, [group_col], ["at", "change", id_col])
    aggregates = {"open_before": exclusive_running_sum(col("change"))}
    sweep_df = with_window_aggregates(
        with_lag(endpoints_df, slices, "at"),
        slices,
        aggregates,
        contributing=endpoints_df,
    )
    open_after = col("open_before") + col("change")
    covered_micros = when(
        col("open_before") > 0, micros_between(previous("at"), col("at"))
    )
    return sweep_df.groupBy(group_col).agg(
        count_if(col("change") > 0).alias("spans"),
        F.max(open_after).alias("peak"),
        min_by("at", struct(-open_after, "at")).alias("peak_at"),
        F.sum(covered_micros).alias("covered_micros"),
    )


def merge_intervals(
    intervals_df: DataFrame,
    group_col: str,
    start_col: str,
    end_col: str,
    weight_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most ``max_gap`` apart, summing weights.

    Intervals that start in the same time bucket of length ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. The window then processes at most one row per bucket,
    regardless of group size.
    """
    if max_gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    merge_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(weight_col).alias(weight_col),
    ]
    bucketed_df = intervals_df.groupBy(
        group_col, time_slot(col(start_col), max_gap).alias("_slot")
    ).agg(*merge_aggs)

    window = Window.partitionBy(group_col).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "_after_break", col(start_col) > max_previous_end + lit(max_gap)
        )
        .withColumn("_breaks", count_if("_after_break").over(window))
        .groupBy(group_col, "_breaks")
        .agg(*merge_aggs)
        .drop("_breaks")
    )
