"""Helpers for unions, grand totals, ranking and time series gap filling."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def grand_total(aggregated_df: DataFrame, measure_col: str) -> Column:
    """Return the sum of ``measure_col`` as a scalar subquery for use in ``aggregated_df`` itself.

    The subquery reuses the aggregation's shuffle output instead of rescanning the source tables.
    """
    return aggregated_df.agg(F.sum(measure_col)).scalar()


def top_n(
    df: DataFrame, measure_col: str, limit: int, *tiebreak_cols: str
) -> DataFrame:
    """Return the top ``limit`` rows by measure. Tiebreakers sort ascending, nulls last."""
    return df.orderBy(desc(measure_col), *map(asc_nulls_last, tiebreak_cols)).limit(
        limit
    )


def with_count_rank(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a higher ``count_col``.

    Only the distinct counts are sorted. Counts that sum to n have at most about sqrt(2n) distinct
    values, so the unpartitioned window is safe at any scale.
    """
    higher_counts_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        df.groupBy(count_col)
        .agg(count("*").alias("_rows"))
        .select(
            count_col,
            (zeroifnull(F.sum("_rows").over(higher_counts_window)) + 1).alias(rank_col),
        )
    )
    return df.join(ranks_df, count_col).select(*df.columns, rank_col)


def fill_missing_days(
    df: DataFrame,
    group_col: str,
    date_col: str,
    measure_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Fill each group's missing days from ``start_date`` to ``end_date`` with a measure of 0.

    ``df`` must have at most one row per group and day, all within the range. Each row is exploded
    into the days up to the next row, which avoids building and joining a date spine.
    """
    window = Window.partitionBy(group_col).orderBy(date_col)
    fill_start = when(lag(date_col).over(window).isNull(), lit(start_date)).otherwise(
        col(date_col)
    )
    fill_end = coalesce(date_sub(lead(date_col).over(window), 1), lit(end_date))
    return (
        df.withColumn("_days", sequence(fill_start, fill_end))
        .withColumn("_day", explode("_days"))
        .select(
            group_col,
            col("_day").alias(date_col),
            when(col("_day") == col(date_col), col(measure_col))
            .otherwise(0)
            .alias(measure_col),
        )
    )
