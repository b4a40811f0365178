"""Text analysis helpers built from native Spark expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(values: Column) -> Column:
    """Sum a numeric array as a double. An empty array sums to 0."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array, such as a running sum or maximum.

    Appending to an array in ``aggregate`` would take quadratic time. This uses a logarithmic
    number of passes instead, doubling the stride on each one (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values.cast("array<bigint>"), scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Positions are zero-based code point offsets, and the end is exclusive.
    """

    def build_match(value: Column, end: Column) -> Column:
        return make_struct(start=end - length(value), end=end, value=value)

    def add_positions(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(matches, prefix_scan(lengths, operator.add), build_match)
        return when(size(matches) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_positions)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space and trim the result."""
    return trim(regexp_replace(text_or_empty(text), r"\s(?:\s+|(?<! ))", " "))
