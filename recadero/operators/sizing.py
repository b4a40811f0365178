"""Size estimates and bounded samples that operators use to decide how to partition their work."""

from __future__ import annotations

import math
from collections import Counter
from functools import cached_property
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Session config keys. Input below SMALL_INPUT_BYTES or MIN_SLICE_ROWS is not worth splitting, and
# lookup tables up to CODE_TABLE_BYTES are broadcast. RANGE_ROWS is the target size of an id range:
# one task sorts its full rows, and sorts them again if it writes to multiple directories.
SMALL_INPUT_BYTES = "spark.recadero.smallInputBytes"
MIN_SLICE_ROWS = "spark.recadero.minSliceRows"
CODE_TABLE_BYTES = "spark.recadero.codeTableBytes"
RANGE_ROWS = "spark.recadero.rangeRows"
_DEFAULTS = {
    SMALL_INPUT_BYTES: 512 << 10,
    MIN_SLICE_ROWS: 10_000,
    CODE_TABLE_BYTES: 10 << 20,
    RANGE_ROWS: 500_000,
}

# Hot keys are split into slices, each a small fraction of one shuffle partition.
SLICES_PER_PARTITION = 8
SAMPLE_ROWS_PER_SLICE = 16
SAMPLE_ROWS_PER_RANGE = 64

LARGE_PARTITION_ROWS = 4_000_000
MAX_PARTITIONS = 1 << 16
ID_BYTES = 8


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate the optimizer uses to choose a join strategy. Triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark will broadcast ``rows`` in a join without a hint."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is too small to be worth sampling or splitting."""
    return estimated_bytes(rows) <= _get_int_conf(rows, SMALL_INPUT_BYTES)


def fits_broadcast_hint(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough for a broadcast hint."""
    return estimated_bytes(rows) <= _get_int_conf(rows, CODE_TABLE_BYTES)


def ids_fit_broadcast_hint(ids_df: DataFrame) -> bool:
    """Like ``fits_broadcast_hint``, but count the rows, as Spark cannot estimate computed ids."""
    threshold = _get_int_conf(ids_df, CODE_TABLE_BYTES)
    return (
        threshold >= 0 and ID_BYTES * len(ids_df.columns) * ids_df.count() <= threshold
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table (code list, calendar, cities) if it is small enough.

    These tables have low-cardinality join keys, so shuffling the large side would leave most tasks
    idle. The hint prevents that on clusters where automatic broadcast joins are disabled.
    """
    return broadcast(rows) if fits_broadcast_hint(rows) else rows


def sample_for_slicing(rows: DataFrame) -> DataFrame | None:
    """Return a uniform sample with about ``SAMPLE_ROWS_PER_SLICE`` rows per slice of ``rows``.

    Return None if the data fits in a single slice.
    """
    profile = TableProfile(rows)
    return (
        profile.draw(SAMPLE_ROWS_PER_SLICE * profile.slices)
        if profile.slices > 1
        else None
    )


def sample_for_slicing_or_empty(rows: DataFrame) -> DataFrame:
    """Like ``sample_for_slicing``, but return an empty DataFrame instead of None."""
    sample_df = sample_for_slicing(rows)
    return rows.limit(0) if sample_df is None else sample_df


class TableProfile:
    """A row count and a sample of a few id columns, shared by all operators that split the table.

    Both are computed lazily, and skipped for small tables. ``MAX_PARTITIONS`` bounds the sample
    size. The sample only affects how work is partitioned, never the results.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows, self._sampling = rows, Lock()

    @property
    def slices(self) -> int:
        """The number of slices to split the table into."""
        shuffle_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self._parts(SLICES_PER_PARTITION * shuffle_partitions)

    def hot_keys(self, column: str) -> dict[int | None, int]:
        """Map each key that exceeds one slice to the estimated number of slices it needs."""
        with self._sampling:
            if self.slices < 2:
                return {}
            sampled_keys = self._sample[column].to_pylist()
        slices_per_key = {
            key: count * self.slices / len(sampled_keys)
            for key, count in Counter(sampled_keys).items()
        }
        return {
            key: math.ceil(num_slices)
            for key, num_slices in slices_per_key.items()
            if num_slices > 1
        }

    def cuts(self, column: str) -> list[float]:
        """Return ascending boundaries that split the table into ranges sized for one task each."""
        with self._sampling:
            if (num_ranges := self._ranges) < 2:
                return []
            sorted_values = np.sort(self._sample[column].drop_null().to_numpy())
        if not len(sorted_values):
            return []
        return sorted(
            {
                float(sorted_values[len(sorted_values) * i // num_ranges])
                for i in range(1, num_ranges)
            }
        )

    def draw(self, rows: int) -> DataFrame:
        """Return a uniform sample of approximately ``rows`` rows."""
        return self._rows.sample(fraction=min(1.0, rows / self._count), seed=0)

    @property
    def _ranges(self) -> int:
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        return self._parts(
            max(
                parallelism,
                math.ceil(self._count / _get_int_conf(self._rows, RANGE_ROWS)),
            )
        )

    def _parts(self, target_partitions: int) -> int:
        """Clamp the target partition count to avoid undersized or oversized partitions."""
        max_partitions = min(
            self._count // _get_int_conf(self._rows, MIN_SLICE_ROWS), MAX_PARTITIONS
        )
        return min(
            max(target_partitions, self._count // LARGE_PARTITION_ROWS), max_partitions
        )

    @cached_property
    def _count(self) -> int:
        return 0 if is_small(self._rows) else self._rows.count()

    @cached_property
    def _sample(self) -> pa.Table:
        sample_size = max(
            SAMPLE_ROWS_PER_SLICE * self.slices, SAMPLE_ROWS_PER_RANGE * self._ranges
        )
        return self.draw(sample_size).toArrow()


def _get_int_conf(rows: DataFrame, conf_key: str) -> int:
    return int(rows.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))
