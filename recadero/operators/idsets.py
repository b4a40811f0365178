"""Exact sets of integer ids, shuffled as bitmaps that each cover a bucket of 64 ids.

Sequential ids produce dense bitmaps, so up to 64 times fewer rows are shuffled than with a plain
distinct. Sparse ids take one bitmap each, so the row count is never higher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)

_WORD = "_word"
_BITS = "_bits"
_FIRST_KEY = "_first_key"


def bitmap_bucket(column: str) -> Column:
    """Return the bitmap bucket of an id. Group by it to use ``bitmap_distinct_count``."""
    return shiftright(col(column).cast("bigint"), 6)


def bitmap_distinct_count(column: str) -> Column:
    """Return an aggregate that counts the distinct non-null ids within one bucket."""
    return zeroifnull(bit_count(_bitmap_agg(column)))


def has_duplicate_ids(df: DataFrame, column: str) -> bool:
    """Return whether any non-null id occurs more than once."""
    duplicate_count = (count(column) - bitmap_distinct_count(column)).alias("repeats")
    return (
        not df.groupBy(bitmap_bucket(column))
        .agg(duplicate_count)
        .filter("repeats > 0")
        .isEmpty()
    )


def get_distinct_ids(df: DataFrame, column: str, *group_by: str) -> DataFrame:
    """Return the distinct non-null ids in ``column`` for each ``group_by`` group."""
    return _unpack_bitmaps(_pack_bitmaps(df, column, *group_by), column, *group_by)


def find_missing_ids(
    df: DataFrame, known_df: DataFrame, column: str, *group_by: str
) -> DataFrame:
    """Return the distinct ids of ``df`` missing from ``known_df``, which has the same columns."""
    known_bitmaps = _pack_bitmaps(known_df, column, *group_by).withColumnRenamed(
        _BITS, "_known"
    )
    missing_bits = col(_BITS).bitwiseAND(bitwise_not(zeroifnull("_known")))
    bitmaps = (
        _pack_bitmaps(df, column, *group_by)
        .join(known_bitmaps, [_WORD, *group_by], "left")
        .withColumn(_BITS, missing_bits)
    )
    return _unpack_bitmaps(bitmaps.filter(col(_BITS) != 0), column, *group_by)


def compress_key_map(key_map: DataFrame) -> DataFrame:
    """Compress an id-to-integer-key map into runs of consecutive keys: an id bitmap and a first key.

    Keys assigned sequentially in id order take one row per bucket. An out-of-sequence key or a
    duplicate id starts a new run.
    """
    column, key = key_map.columns
    bucket_window = Window.partitionBy(_WORD).orderBy(column, key)
    previous_id, previous_key = (
        lag(name).over(bucket_window) for name in (column, key)
    )
    continues_run = (col(column) > previous_id) & (col(key) == previous_key + 1)
    cumulative_window = bucket_window.orderBy(column, key, "_begins").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        key_map.dropna(subset=column)
        .withColumn(_WORD, bitmap_bucket(column))
        .withColumn("_begins", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_begins").over(cumulative_window))
        .groupBy(_WORD, "_run")
        .agg(_bitmap_agg(column).alias(_BITS), F.min(key).alias(_FIRST_KEY))
        .drop("_run")
    )


def join_compressed_key_map(
    df: DataFrame, compressed_map: DataFrame, column: str, key: str
) -> DataFrame:
    """Left-join the output of ``compress_key_map`` to add the ``key`` for each id in ``column``."""
    bits = col(_BITS)
    bit_position = _bit_position(column)
    join_condition = (bitmap_bucket(column) == col(_WORD)) & (
        bit_get(bits, bit_position) == 1
    )
    lower_bits_mask = bitwise_not(
        call_function("shiftleft", lit(-1).cast("bigint"), bit_position)
    )
    decoded_key = col(_FIRST_KEY) + bit_count(bits.bitwiseAND(lower_bits_mask))
    return df.join(compressed_map, join_condition, "left").select(
        *df.columns, decoded_key.alias(key)
    )


def _pack_bitmaps(df: DataFrame, column: str, *group_by: str) -> DataFrame:
    return df.groupBy(bitmap_bucket(column).alias(_WORD), *group_by).agg(
        _bitmap_agg(column).alias(_BITS)
    )


def _unpack_bitmaps(bitmaps: DataFrame, column: str, *group_by: str) -> DataFrame:
    bit_position = col("_place")
    return (
        bitmaps.withColumn("_place", explode(sequence(lit(0), lit(63))))
        .filter(bit_get(_BITS, bit_position) == 1)
        .select((shiftleft(_WORD, 6) + bit_position).alias(column), *group_by)
    )


def _bitmap_agg(column: str) -> Column:
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), _bit_position(column))
    )


def _bit_position(column: str) -> Column:
    return col(column).bitwiseAND(63).cast("int")
