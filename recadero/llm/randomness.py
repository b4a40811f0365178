"""Statistical randomness tests for short strings, as native Spark expressions.

The null hypothesis of each test is that a string's symbols are drawn uniformly and independently
from the alphabet of its encoding, as in generated keys. A small p-value indicates structure, as in
identifiers, paths and placeholders.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    cbrt,
    coalesce,
    exp,
    least,
    lit,
    map_from_arrays,
    position,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from recadero.llm.expressions import let, make_struct, array_sum

# Each encoding's alphabet, smallest first. URL-safe base64 is treated as base64.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
}
TESTS = ("symbols", "classes", "runs", "serial")

_CHAR_CLASSES = ("[0-9+/]", "[A-Z]", "[a-z]")

# The coefficients of approximation 7.1.26 to the error function in Abramowitz and Stegun.
_ERF_SCALE = 0.3275911
_ERF_TERMS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing every symbol, or null if none does."""
    symbols = _normalise_base64(token)
    matches = {
        name: symbols.rlike(rf"\A[{alphabet}]+\z")
        for name, alphabet in ALPHABETS.items()
    }
    return coalesce(*(when(is_match, name) for name, is_match in matches.items()))


def randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values, one for each of ``TESTS``, for a token of two or more symbols.

    ``symbols`` and ``classes`` are chi-squared tests of uniformity: the first over the alphabet,
    the second over its digit, uppercase and lowercase classes, which has more power on a short
    string. ``runs`` counts transitions between the two halves of the alphabet, and ``serial`` tests
    the correlation of adjacent symbols.
    """

    def run_tests(symbols: Column, alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        centred = transform(
            split(symbols, ""), lambda char: position(char, alphabet) - midpoint
        )
        return let(
            let(centred, _adjacent_products),
            lambda products: make_struct(
                symbols=_symbol_uniformity_test(symbols, alphabet),
                classes=_class_uniformity_test(symbols, encoding),
                runs=_runs_test(products),
                serial=_serial_correlation_test(products, F.length(alphabet)),
            ),
        )

    inputs = make_struct(
        symbols=_normalise_base64(token), alphabet=_lookup_by_encoding(encoding, lit)
    )
    return let(inputs, lambda inputs: run_tests(inputs["symbols"], inputs["alphabet"]))


def combined_p_value(p_values: Column) -> Column:
    """Combine the p-values with Simes's method, which allows for positively dependent tests."""
    sorted_p_values = let(
        p_values,
        lambda p_values: sort_array(array(*(p_values[name] for name in TESTS))),
    )
    return array_min(
        transform(sorted_p_values, lambda p, rank: p * len(TESTS) / (rank + 1))
    )


def _lookup_by_encoding(encoding: Column, value_fn: Callable[[str], Column]) -> Column:
    values = array(*map(value_fn, ALPHABETS.values()))
    return map_from_arrays(lit(list(ALPHABETS)), values)[encoding]


def _normalise_base64(token: Column) -> Column:
    return translate(token, "-_=", "+/")


def _adjacent_products(values: Column) -> Column:
    num_pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )


def _symbol_uniformity_test(symbols: Column, alphabet: Column) -> Column:
    length = F.length(symbols)
    alphabet_size = F.length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda char: F.pow(length - F.length(replace(symbols, char)), 2),
    )
    # The sum of squares changes in steps of two, so subtract one as a continuity correction.
    return _chi_squared_tail(
        (array_sum(squared_counts) - 1) * alphabet_size / length - length,
        alphabet_size - 1,
    )


def _class_uniformity_test(symbols: Column, encoding: Column) -> Column:
    def class_proportions(alphabet: str) -> Column:
        return lit(
            [
                len(re.findall(pattern, alphabet)) / len(alphabet)
                for pattern in _CHAR_CLASSES
            ]
        )

    def chi_squared_term(observed: Column, proportion: Column) -> Column:
        expected = proportion * F.length(symbols)
        return try_divide(F.pow(observed - expected, 2), expected)

    counts = array(*(regexp_count(symbols, lit(pattern)) for pattern in _CHAR_CLASSES))
    terms = array_compact(
        zip_with(
            counts, _lookup_by_encoding(encoding, class_proportions), chi_squared_term
        )
    )
    return let(
        terms, lambda terms: _chi_squared_tail(array_sum(terms), size(terms) - 1)
    )


def _runs_test(products: Column) -> Column:
    """Return the runs test p-value, assuming each adjacent pair starts a run with probability 0.5."""
    num_pairs = size(products)
    sign_changes = size(F.filter(products, lambda product: product < 0))
    return _two_sided_p_value(
        (F.abs(2 * sign_changes - num_pairs) - 1) / sqrt(num_pairs)
    )


def _serial_correlation_test(products: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _two_sided_p_value(
        F.abs(array_sum(products)) / variance / sqrt(size(products))
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability, using the Wilson-Hilferty normal approximation."""
    variance = try_divide(lit(2), 9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _two_sided_p_value(z_score: Column) -> Column:
    return least(2 * _normal_tail(z_score), lit(1.0))


def _normal_tail(z_score: Column) -> Column:
    def upper_tail(z: Column) -> Column:
        t = 1 / (1 + _ERF_SCALE * F.abs(z) / math.sqrt(2))
        polynomial = aggregate(
            lit(list(_ERF_TERMS[::-1])), lit(0.0), lambda acc, coef: (acc + coef) * t
        )
        tail_prob = polynomial * exp(-z * z / 2) / 2
        return when(z < 0, 1 - tail_prob).otherwise(tail_prob)

    return let(z_score, upper_tail)
