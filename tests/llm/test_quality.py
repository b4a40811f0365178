"""Tests for quality rules and signals, with counts checked against a pure-Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from recadero.llm.quality import QualityRule, filter_by_quality, quality_report
from recadero.llm.queries import quality_rules
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, collect_sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_LINES = [
    f"The {generate_text(6, seed)} and {generate_text(5, seed + 9)}."
    for seed in range(1, 9)
]

# Deliberately low-quality texts, keyed by the single rule each one violates.
FAILING_TEXT_BY_RULE = {
    "n_words": CLEAN_LINES[0],
    "mean_word_length": " ".join(CLEAN_LINES) + " " + "x" * 2_000,
    "symbol_ratio": " ### ".join(CLEAN_LINES),
    "exclamation_ratio": " ".join(CLEAN_LINES).replace(" ", "! "),
    "stop_word_ratio": generate_text(100, seed=1, syllables="kra zup vig"),
    "repeat_word_ratio": " ".join(CLEAN_LINES + CLEAN_LINES[:3]),
    "doubled_word_ratio": re.sub(r"\S+", r"\g<0> \g<0>", " ".join(CLEAN_LINES)),
    "dup_line_ratio": "\n".join(f"{line}\nhome\nmenu" for line in CLEAN_LINES),
    "bullet_line_ratio": "\n".join(f" - {line}" for line in CLEAN_LINES),
    "ellipsis_line_ratio": "\n".join(f"{line}.. " for line in CLEAN_LINES),
}


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t"], [5, 3, 1, 1], k=size))
        for size in range(90)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*repetitive_texts, "same " * 9, "same " * 40_000], start=100),
    ]
    reports_df = make_documents_df(spark, rows).select(
        "text", quality_report("text").alias("report")
    )
    actual = collect_rows(
        reports_df.select("text", *(f"report.{name}" for name in COUNT_COLUMNS))
    )
    assert Counter(actual) == Counter(
        (text, *reference_counts(text)) for _, text in rows
    )


def test_each_rule_flags_only_its_failing_text(spark):
    docs = make_documents_df(
        spark, enumerate(["\n".join(CLEAN_LINES), *FAILING_TEXT_BY_RULE.values()])
    )
    failures = collect_sorted_rows(
        docs.select("doc_id", quality_report("text")["failed_rules"])
    )
    assert [rules for _, rules in failures] == [
        [],
        *([rule] for rule in FAILING_TEXT_BY_RULE),
    ]


def test_filter_accepts_custom_rules_and_leaves_rows_unchanged(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows(long_words=10))
    )
    filtered_df = filter_by_quality(
        docs,
        [QualityRule("n_words", 1, 1), QualityRule("stop_word_ratio", 1)],
        {"twice"},
    )
    assert collect_rows(filtered_df) == collect_rows(docs.filter("doc_id = 50"))
    assert filter_by_quality(docs, []).count() == docs.count()
    with pytest.raises(ValueError, match="no signal named beauty"):
        filter_by_quality(docs, [QualityRule("beauty", 1)])


def test_job_is_single_pass_without_python_udfs_and_matches_labels(spark, sample):
    result_df = quality_rules(spark, sample)
    plan = get_physical_plan(result_df)
    assert (
        not re.search("Exchange|Python|Generate", plan)
        and plan.count("array_remove") == 1
    )
    result_df = spark.createDataFrame(result_df.toArrow())
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in sorted(read_sample_rows(sample))
    ]
    assert collect_sorted_rows(result_df.select("doc_id", *COUNT_COLUMNS)) == expected
    assert result_df.filter("kept AND base_failed").isEmpty()
    labelled_df = result_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    assert labelled_df.agg(expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.93
