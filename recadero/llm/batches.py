"""Helpers for processing texts as Arrow batches and NumPy arrays in Spark's Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from recadero.session import is_local_mode

# Keep batches small: intermediate arrays are a few dozen times the size of the input texts.
BATCH_BYTES = 4 << 20


def add_package_to_worker_path() -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters use ``--py-files``."""
    spark = SparkSession.active()
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[2])
        paths = [
            path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


def apply_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: pa.DataType,
    batch_size: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of about ``batch_size`` bytes or list items."""
    add_package_to_worker_path()

    def map_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in batch_slices(array, batch_size):
                yield func(array[row_slice])

    # Marked nondeterministic only to stop the optimizer re-evaluating the UDF for a filter on it.
    return arrow_udf(map_batches, from_arrow_type(return_type)).asNondeterministic()(
        column
    )


def batch_slices(values: pa.Array, batch_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Return ``bounded_slices`` of ``values``, sizing texts in bytes and lists in items."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return bounded_slices(length_fn(values).fill_null(0).to_numpy(), batch_size)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
