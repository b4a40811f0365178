"""Secret detection with native Spark expressions, using regex patterns and randomness tests.

Patterns match credentials with a known format. Any other long string in a key-like alphabet is a
*candidate*, and is treated as a secret unless the randomness tests find significant structure in
it. Significance thresholds are fitted over the whole corpus with the Benjamini-Hochberg procedure,
which bounds the expected fraction of unredacted candidates that are truly random. Test power grows
with length, so each stratum (encoding and length bucket) gets its own threshold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    greatest,
    inline,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from recadero.llm.expressions import (
    let,
    find_regex_matches,
    make_struct,
    prefix_scan,
    text_or_empty,
)
from recadero.llm.randomness import combined_p_value, infer_encoding, randomness_tests

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known secret formats: a value assigned to a sensitive name, an access key id, a hex digest.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_DIGEST_PATTERN = r"[0-9a-f]{24,}"

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# A candidate must mix cases, or letters and digits, between two separators. This excludes sequences
# of numbers and capitalised or single-case words, such as header names and paths.
_MIXED_CHARS_PATTERN = r"[a-z][A-Z]|[A-Z]{2}[a-z]|[A-Za-z][0-9]|[0-9][A-Za-z]"

# Round p-values up to this many bins per power of two to bound the size of their histogram.
_STEPS_PER_HALVING, _SMALLEST_P = 8, 2.0**-64
_UTF32_BOM = b"\x00\x00\xfe\xff"

Thresholds = Mapping[str, float]


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> dict[str, float]:
    """Return the largest p-value treated as non-random in each stratum, such as ``base64:32``.

    Candidates are deduplicated across all ``text`` values so that copies do not bias the result.
    Only the aggregated counts per stratum and p-value bin are ranked. Strata with no significant
    p-value are omitted, and an input without candidates returns no thresholds.
    """
    matches = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    tokens = docs.select(
        explode(F.filter(matches, _is_candidate)).alias("token")
    ).distinct()
    scores = tokens.select(inline(array(_score_candidate(col("token")))))
    counts = scores.groupBy("stratum", "p").count()
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(stratum_window.orderBy("p")) / F.sum(
        "count"
    ).over(stratum_window)
    critical_values = counts.withColumn(
        "allowed", false_discovery_rate * cumulative_fraction
    )
    return dict(
        critical_values.filter("p <= allowed")
        .groupBy("stratum")
        .agg(F.max("p"))
        .collect()
    )


def find_secrets(text: Column | str, thresholds: Thresholds) -> Column:
    """Return the secrets in ``text`` as (``start``, ``end``, ``kind``), sorted by start and kind.

    Offsets are in code points and ``end`` is exclusive. Spans of the same kind are leftmost,
    non-overlapping matches; spans of different kinds may overlap. Null or empty text yields no
    spans. Runtime is nearly linear in the text length, regardless of the number of secrets.
    """
    text = text_or_empty(text)
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit(list(thresholds.values())).cast("array<double>"),
    )

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def is_likely_random(match: Column) -> Column:
        def exceeds_threshold(score: Column) -> Column:
            return score["p"] > coalesce(
                try_element_at(threshold_map, score["stratum"]), lit(0.0)
            )

        return _is_candidate(match["value"]) & let(
            _score_candidate(match["value"]), exceeds_threshold
        )

    def add_rank(matches: Column, rank: int) -> Column:
        return transform(
            matches,
            lambda span: make_struct(start=span.start, rank=lit(rank), end=span.end),
        )

    matches_by_kind = (
        F.filter(find_regex_matches(text, _ASSIGNMENT_PATTERN), has_long_value),
        find_regex_matches(text, _ACCESS_KEY_PATTERN),
        find_regex_matches(text, _HEX_DIGEST_PATTERN),
        F.filter(find_regex_matches(text, _CANDIDATE_PATTERN), is_likely_random),
    )
    spans = sort_array(
        concat(*(add_rank(matches, i) for i, matches in enumerate(matches_by_kind)))
    )
    kinds = lit(list(KINDS))
    return transform(
        spans,
        lambda span: make_struct(start=span.start, end=span.end, kind=kinds[span.rank]),
    )


def redact_spans(
    text: Column | str, spans: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace the sorted ``spans`` in ``text`` with ``placeholder``, merging overlapping spans."""
    text = col(text) if isinstance(text, str) else text

    def replace_spans(spans: Column, utf32_bytes: Column) -> Column:
        """Replace spans by slicing fixed-width UTF-32, which avoids rescanning preceding text."""

        def extract_segment(start: Column, end: Column) -> Column:
            segment = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end, decode(concat(lit(_UTF32_BOM), segment), "UTF-32")
            )

        running_max_end = prefix_scan(spans["end"], greatest)
        starts = array_prepend(running_max_end, lit(0).cast("long"))
        ends = array_append(spans["start"], length(text).cast("long"))
        return array_join(zip_with(starts, ends, extract_segment), placeholder)

    def redact(spans: Column) -> Column:
        redacted = let(
            encode(text, "UTF-32"),
            lambda utf32_bytes: replace_spans(spans, utf32_bytes),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact)


def redact_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Redact secrets in the ``text`` column. All rows are kept, and null text stays null."""
    spans = find_secrets("text", fit_thresholds(docs, false_discovery_rate))
    return docs.withColumn("text", redact_spans("text", spans))


def _is_candidate(token: Column) -> Column:
    return token.rlike(_MIXED_CHARS_PATTERN)


def _score_candidate(token: Column) -> Column:
    """Return a candidate's ``stratum`` (encoding, power-of-two length bucket) and p-value ``p``."""

    def compute_score(encoding: Column) -> Column:
        p_value = greatest(
            combined_p_value(randomness_tests(token, encoding)), lit(_SMALLEST_P)
        )
        length_bucket = F.pow(2, length(F.bin(length(token))) - 1).cast("long")
        return make_struct(
            stratum=concat_ws(":", encoding, length_bucket),
            p=F.pow(2, ceil(log2(p_value) * _STEPS_PER_HALVING) / _STEPS_PER_HALVING),
        )

    return let(infer_encoding(token), compute_score)
