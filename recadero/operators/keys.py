"""Generate dense surrogate keys without moving the table to a single partition.

Rows are range-partitioned by a unique id and numbered within each range, offset by the row count of
the preceding ranges. The keys are deterministic, regardless of input partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    zeroifnull,
)
from pyspark.sql.types import LongType

from recadero.functions.literals import array_literal, null_safe_isin
from recadero.operators.idsets import get_distinct_ids
from recadero.operators.sizing import TableProfile

RANGE_ID = "_range"

# The low bits of ``monotonically_increasing_id`` hold the row offset within the partition.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class IdRanges:
    """Contiguous ranges of a unique integer ``column``, split at the boundaries in ``cuts``.

    Each boundary is the inclusive lower bound of a range; the first range has no lower bound.
    """

    column: str
    cuts: Sequence[float]

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the zero-based ``RANGE_ID`` column. Null ids are assigned to range 0."""
        if not self.cuts:
            return df.withColumn(RANGE_ID, lit(0))
        splits = [-math.inf, *self.cuts, math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=self.column, outputCol=RANGE_ID
        ).transform(df)
        return bucketed_df.withColumn(RANGE_ID, zeroifnull(col(RANGE_ID).cast("int")))

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``RANGE_ID`` and repartition to one partition per range."""
        return self.assign(df).repartitionById(len(self), RANGE_ID)

    def references(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the distinct pairs of ``key_col`` and ``RANGE_ID`` in ``df``."""
        # Hint a sort-merge join: ids compress so well that Spark would mistake millions of them
        # for a small table.
        return get_distinct_ids(self.assign(df), key_col, RANGE_ID).hint("merge")

    def join(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        join_key: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join the output of ``deal`` to a lookup table that was joined to ``references``.

        Only the lookup is shuffled. Each range receives one row per key it references, regardless
        of key skew.
        """
        partitioned_lookup_df = lookup_df.repartitionById(len(self), RANGE_ID)
        return partitioned_df.join(
            partitioned_lookup_df.hint("shuffle_hash"), [RANGE_ID, join_key], how
        )

    def within(self, df: DataFrame, range_ids: Collection[int]) -> DataFrame:
        """Filter ``df`` to the given ranges. Their outer bounds are pushed down to the scan."""
        if range_ids and min(range_ids) > 0:
            lower_bound = math.nextafter(self.cuts[min(range_ids) - 1], -math.inf)
            df = df.filter(col(self.column) >= math.ceil(lower_bound))
        if range_ids and max(range_ids) < len(self.cuts):
            df = df.filter(col(self.column) <= int(self.cuts[max(range_ids)]) - 1)
        return (
            self.assign(df).filter(null_safe_isin(RANGE_ID, range_ids)).drop(RANGE_ID)
        )

    def number(
        self,
        df: DataFrame,
        key_col: str,
        range_counts: Mapping[int, int],
        after: int = 0,
    ) -> DataFrame:
        """Prepend a dense surrogate key column, given the row count of each range.

        Each partition is exactly one range, sorted by the unique id, so row offsets are stable
        across task retries. Each file written from the result covers a contiguous id range.
        """
        row_offset = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
        return (
            self.deal(df)
            .sortWithinPartitions(self.column)
            .select(
                (self._first_key(range_counts, after) + row_offset).alias(key_col), "*"
            )
            .drop(RANGE_ID)
        )

    def number_dealt(
        self,
        partitioned_df: DataFrame,
        key_col: str,
        range_counts: Mapping[int, int],
        after: int = 0,
    ) -> DataFrame:
        """Like ``number``, but avoid another shuffle for rows already partitioned by range."""
        if not self.cuts:
            return self.number(partitioned_df, key_col, range_counts, after)
        row_offset = (
            row_number().over(Window.partitionBy(RANGE_ID).orderBy(self.column)) - 1
        )
        return partitioned_df.select(
            (self._first_key(range_counts, after) + row_offset).alias(key_col), "*"
        ).drop(RANGE_ID)

    def _first_key(self, range_counts: Mapping[int, int], after: int) -> Column:
        start_keys = accumulate(
            (range_counts.get(i, 0) for i in range(len(self) - 1)), initial=after + 1
        )
        return get(array_literal(start_keys, LongType()), RANGE_ID)


def with_dense_key(
    df: DataFrame,
    key_col: str,
    order_col: str,
    *,
    after: int = 0,
    like: DataFrame | None = None,
) -> DataFrame:
    """Prepend a gapless surrogate key that starts at ``after + 1``, ordered by ``order_col``.

    If given, ``like`` is sampled instead of ``df``. It should have roughly the same ids, under the
    same column name.
    """
    profile = TableProfile((df if like is None else like).select(order_col))
    ranges = IdRanges(order_col, profile.cuts(order_col))
    range_counts = {}
    if len(ranges) > 1:
        range_counts = dict(ranges.assign(df).groupBy(RANGE_ID).count().collect())
    return ranges.number(df, key_col, range_counts, after)


def fill_missing_keys(
    df: DataFrame, key_col: str, order_col: str, after: int
) -> DataFrame:
    """Replace null keys with new ones starting at ``after + 1``, preserving existing keys."""
    missing_key_df = df.filter(col(key_col).isNull()).drop(key_col)
    new_key_df = with_dense_key(missing_key_df, key_col, order_col, after=after)
    return df.filter(col(key_col).isNotNull()).unionByName(new_key_df)


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the highest assigned key, or 0 if the table is empty."""
    return df.agg(F.max(key_col)).first()[0] or 0
