"""Select top rows and most frequent values per group, reducing the data before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition (``WindowGroupLimit``), so even a skewed
    group shuffles only ``limit`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, such as the latest record."""
    return top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def value_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the ``count`` of each value per group, ignoring null groups and values."""
    return (
        df.dropna(subset=[group_col, value_col]).groupBy(group_col, value_col).count()
    )


def most_frequent(value_col: str, pick: str | None = None) -> Column:
    """Aggregate ``value_counts`` output to the most frequent value, or to its ``pick`` column.

    Ties resolve to the lowest value. Unlike ``mode``, this does not hold a frequency table in a
    single task.
    """
    return min_by(pick or value_col, struct(-col("count"), value_col))
