"""Bitsets of the integers 0 to 30, stored in a single integer column.

Unlike ``collect_set`` or a distinct count, they need only a regular hash aggregate and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_get, bit_or, call_function, lit


def bitset_agg(value: Column) -> Column:
    """Aggregate the non-null values into a bitset, or return null if there are none."""
    return bit_or(call_function("shiftleft", lit(1), value))


def bitset_size(bitset: Column) -> Column:
    return bit_count(bitset)


def bitset_contains(bitset: Column, value: Column) -> Column:
    return bit_get(bitset, value) == 1
