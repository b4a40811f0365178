"""Range filters that prune a large table to the rows relevant to a small batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, shiftright, unix_date

from recadero.operators.sizing import is_auto_broadcastable

MAX_BLOCKS = 10_000
MAX_RANGES = 16
_ID_BLOCK_BITS = 20


class RangeFilter:
    """A small set of ranges covering all ids, or all days, in a batch.

    Unlike a join, range predicates are pushed down to the Parquet reader, which skips row groups
    using their statistics. Using several ranges prevents one old outlier from forcing a scan of
    everything after it. The filter may keep irrelevant rows but never drops relevant ones. If the
    batch's values are too widely scattered, no filter is applied.
    """

    def __init__(
        self,
        values: DataFrame,
        block_bits: int,
        margin: int,
        to_literal: Callable[[int], Column],
    ) -> None:
        self._values = values.toDF("value").dropna()
        self._block_bits = block_bits
        self._margin = margin
        self._literal = to_literal

    @classmethod
    def of_ids(cls, batch: DataFrame, column: str) -> RangeFilter:
        """Build a filter from an integer column."""
        return cls(batch.select(column), _ID_BLOCK_BITS, 0, lit)

    @classmethod
    def of_days(
        cls, batch: DataFrame, column: str, margin_days: int = 0
    ) -> RangeFilter:
        """Build a filter from a date or timestamp column, padded by ``margin_days`` on both sides."""
        epoch_days = batch.select(unix_date(col(column).cast("date")))
        return cls(
            epoch_days, 0, margin_days, lambda day: date_from_unix_date(lit(day))
        )

    def meets(self, first: int, last: int) -> bool:
        """Return whether the batch may overlap the ids or epoch days from ``first`` to ``last``."""
        ranges = self._ranges
        return ranges is None or any(
            low <= last and first <= high for low, high in ranges
        )

    def prune(self, df: DataFrame, column: str) -> DataFrame:
        """Filter ``df`` to rows with ``column`` in the ranges, unless it is broadcastable."""
        if is_auto_broadcastable(df) or self._ranges is None:
            return df
        predicates = (
            col(column).between(*map(self._literal, bounds)) for bounds in self._ranges
        )
        return df.filter(reduce(or_, predicates, lit(False)))

    @cached_property
    def _ranges(self) -> list[tuple[int, int]] | None:
        by_block = self._values.groupBy(
            shiftright("value", self._block_bits).alias("block")
        )
        block_bounds = by_block.agg(F.min("value"), F.max("value")).drop("block")
        blocks = sorted(block_bounds.limit(MAX_BLOCKS + 1).collect())
        if len(blocks) > MAX_BLOCKS:
            return None
        if not blocks:
            return []
        widest_gaps_first = sorted(
            range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
        )
        split_indices = sorted(widest_gaps_first[: MAX_RANGES - 1])
        return [
            (blocks[start][0] - self._margin, blocks[stop - 1][1] + self._margin)
            for start, stop in zip([0, *split_indices], [*split_indices, len(blocks)])
        ]
