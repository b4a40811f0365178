"""Tests for substring deduplication, checked against a brute-force comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from recadero.llm.expressions import collapse_whitespace
from recadero.llm.queries import substring_dedup
from recadero.llm.substrings import remove_repeated_spans, deduplicate_substrings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
    run_reference_sql,
)


def reference_dedup(rows, window):
    tokenized_rows = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_rows:
        removed_positions = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_id_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def assert_dedup_matches_reference(spark, rows, window, shard_bytes):
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(make_documents_df(spark, rows)), window, shard_bytes
    )
    actual = collect_rows(
        deduplicated_df.select(
            "doc_id", "n_words", "n_removed", collapse_whitespace("text")
        )
    )
    assert Counter(actual) == Counter(reference_dedup(rows, window))
    assert 0 < sum(row[2] for row in actual) < sum(row[1] for row in actual)


@pytest.mark.parametrize(
    "window, shard_bytes", [(1, 900), (2, 1 << 20), (9, 700), (12, 3_000)]
)
def test_finds_all_repeats_in_highly_repetitive_random_text(spark, window, shard_bytes):
    rng = random.Random(window)
    doc_ids = rng.sample(range(-200, 200), 150)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 50))))
        for doc_id in doc_ids
    ]
    assert_dedup_matches_reference(spark, rows, window, shard_bytes)


def test_finds_only_spans_of_at_least_fifty_words_at_any_offset(spark):
    source_words = generate_text(300, seed=2).split()
    rows = make_edge_case_rows()
    for offset in range(60):
        words = generate_text(200, seed=100 + offset).split()
        copied_words = words[offset : offset + 49 + offset % 3]
        rows += [
            (100 + offset, " ".join(words)),
            (900 - offset, " ".join(["x", *copied_words, "y"])),
        ]
    # Add different slices of one passage, so most documents overlap, and a duplicate of the long text.
    rows += [
        (2_000 - n, " ".join(source_words[n % 70 : n % 70 + 40 + n % 90]))
        for n in range(400)
    ]
    rows.append((3_000, rows[15][1]))
    assert_dedup_matches_reference(spark, rows, 50, 100_000)


def test_source_id_can_differ_from_first_document_containing_block(spark):
    rows = [(1, "a b c x x x"), (2, "a b c d e f"), (3, "y a b c d e f")]
    deduplicated_df = remove_repeated_spans(make_documents_df(spark, rows), window=6)
    expected_span = {"start": 1, "end": 7, "source_id": 2}
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "repeats")) == [
        (1, []),
        (2, []),
        (3, [expected_span]),
    ]


def test_preserves_remaining_text_and_other_columns(spark):
    unchanged_rows = [(1, "a b  c")] * 2 + [
        (4, None),
        (5, " "),
        (6, "k l m k l m"),
        (None, "a b c"),
    ]
    input_df = make_documents_df(
        spark, [*unchanged_rows, (2, " é\n\na\tb c\n y  z\n"), (3, "a b c")]
    )
    expected_df = make_documents_df(spark, [*unchanged_rows, (2, " é\n\ny  z\n")])
    assert_same(
        deduplicate_substrings(with_conflicting_columns(input_df), 3),
        with_conflicting_columns(expected_df),
    )


def test_job_matches_reference_sql_and_shuffles_texts_once(spark, sample):
    result = substring_dedup(spark, sample)
    assert_same(result, run_reference_sql(sample, "substring_dedup"))
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
