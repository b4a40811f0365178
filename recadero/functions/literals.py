"""Helpers for long literal lists that avoid the per-value JVM call of ``lit`` and ``isin``."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, isnull, lit
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build a constant array column from JSON-serialisable values."""
    return from_json(lit(json.dumps(list(values))), ArrayType(element_type))


def null_safe_isin(column: str, values: Collection) -> Column:
    """Return an ``isin`` predicate in which a ``None`` in ``values`` matches null."""
    non_null_values = sorted(value for value in values if value is not None)
    if non_null_values and all(type(value) is int for value in non_null_values):
        predicate = expr(f"`{column}` IN ({', '.join(map(str, non_null_values))})")
    else:
        predicate = col(column).isin(non_null_values)
    return predicate | isnull(column) if None in values else predicate
