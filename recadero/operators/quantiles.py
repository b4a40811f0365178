"""Exact quantiles for groups that are too large for one task.

Spark's ``percentile`` and ``median`` collect every distinct value of a group in one task's memory.
This module ranks rows slice by slice, then selects the target ranks with a regular aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from recadero.operators.slices import GroupSlices
from recadero.operators.windows import (
    group_total,
    exclusive_running_sum,
    with_window_aggregates,
)


def with_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Add the rank and group size columns required by ``percentile`` and ``median``.

    Null values are kept but not ranked. ``df`` is scanned more than once, so materialize it if it
    is expensive to compute.
    """
    non_null_flag = col(value_col).isNotNull().cast("bigint")
    aggregates = {
        "_lower": exclusive_running_sum(non_null_flag),
        "_size": group_total(non_null_flag),
    }
    return with_window_aggregates(
        df, GroupSlices(df, group_cols, [value_col, tiebreak_col]), aggregates
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the group at or below it."""
    return F.min(
        when(100 * (col("_lower") + 1) >= percent * col("_size"), col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    return avg(when(F.abs(2 * col("_lower") + 1 - col("_size")) <= 1, col(value_col)))
