"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

The signals follow those in common use for web text (Rae et al., "Scaling Language Models", 2021).
No Python runs on the executors and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from recadero.llm.expressions import let, make_struct, text_or_empty, array_sum


class QualityRule(NamedTuple):
    """Inclusive bounds that a document's ``signal`` must lie within to pass."""

    signal: str
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    QualityRule("n_words", at_least=20, at_most=100_000),
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("exclamation_ratio", at_most=0.3),
    QualityRule("stop_word_ratio", at_least=0.04),
    QualityRule("repeat_word_ratio", at_most=0.3),
    QualityRule("doubled_word_ratio", at_most=0.3),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(dict.fromkeys(count for pair in RATIOS.values() for count in pair))

# The most frequent function words of English, German, French and Spanish, one line each.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las los no para por que se su un una y
    """.split())

REPEAT_WINDOW = 8
_SYMBOL, _BULLET, _NO_LETTERS = r"[#*$%&|<>]", r"\A\s*[-*•‣◦]", r"[\x00-@\[-`{-~]+"


def quality_report(
    text: Column | str,
    rules: Iterable[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of all ``COUNTS`` and ``RATIOS``, ``failed_rules`` and the ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. A duplicate line equals an
    earlier one. A word is repeated if it lies in a window of ``REPEAT_WINDOW`` words that occurs at
    least twice in the text. Null text is treated as empty, and a ratio with a zero denominator is
    0. The cost is at most one sort of the text's words, regardless of its length.
    """
    rules = list(rules)
    if unknown := {rule.signal for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(f"there is no signal named {', '.join(sorted(unknown))}")

    def evaluate_rules(counts: Column) -> Column:
        signals = {name: counts[name] for name in COUNTS}
        for name, (numerator, denominator) in RATIOS.items():
            signals[name] = counts[numerator] / greatest(counts[denominator], lit(1))
        violations = (
            when(_violates_rule(signals[rule.signal], rule), rule.signal)
            for rule in rules
        )
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return make_struct(
            **signals, failed_rules=failed_rules, kept=size(failed_rules) == 0
        )

    return let(_text_counts(text_or_empty(text), stop_words), evaluate_rules)


def filter_by_quality(
    docs: DataFrame,
    rules: Iterable[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows whose ``text`` passes all ``rules``, unchanged and evaluated independently."""
    return docs.filter(quality_report("text", rules, stop_words)["kept"])


def _violates_rule(value: Column, rule: QualityRule) -> Column:
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def is_stop_word(word: Column) -> Column:
        return word.isin(sorted(stop_words))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(split(lower(text), _NO_LETTERS), is_stop_word)
            ),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET))),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    words = array_remove(split(text, r"\s+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        words, lambda words: let(lines, lambda lines: compute_counts(words, lines))
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r")), lit(3)).rlike(r"(\.\.\.|…)\z")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Most texts have none, so the sort is skipped when all window hashes are distinct. Otherwise the
    windows are sorted to make duplicates adjacent, then compared word by word.
    """

    def get_window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                get(sorted_entries, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return array_sum(
            transform(starts, lambda start, i: least(start - get(starts, i - 1), width))
        )

    def count_from_hashes(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda hash, i: make_struct(hash=hash, window=get_window(i), start=i),
        )
        exact_count = let(
            let(sort_array(entries), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), exact_count).otherwise(
            0
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(starts, lambda start: xxhash64(get_window(start)))
    return when(size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)).otherwise(
        0
    )
