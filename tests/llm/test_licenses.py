"""Tests for license scanning, checked against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from recadero.llm import licenses
from recadero.llm.license_templates import TEMPLATES, LicenseTemplate
from recadero.llm.licenses import (
    LicenseIndex,
    ScanSettings,
    find_licenses,
    strictest_category,
)
from recadero.llm.queries import license_scan
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, collect_sorted_rows


def scan_texts(texts, templates=TEMPLATES):
    return (
        LicenseIndex(templates, ScanSettings())
        .scan(pa.array(texts, pa.string()))
        .to_pylist()
    )


def shingles(words):
    return set(zip(words, words[1:], words[2:]))


def test_each_template_matches_its_own_license():
    texts = [
        f"{generate_text(n, n)}\n{t.text}\n{generate_text(40, -n)}"
        for n, t in enumerate(TEMPLATES)
    ]
    for template, text, (match,) in zip(TEMPLATES, texts, scan_texts(texts)):
        assert (match["license"], match["containment"]) == (template.license, 1.0)
        assert text[match["start"] : match["end"]] == template.text.rstrip(".")


def test_scan_ignores_case_comment_markers_and_typography():
    text = "naïve 😀 © 2020\n * Licensed UNDER the\n * Apache License — “Version 2.0”"
    ((match,),) = scan_texts([text])
    assert (match["license"], match["start"]) == ("Apache-2.0", text.index("UNDER"))
    assert match["end"] == len(text) - 1


def test_lsh_scan_matches_brute_force_window_search():
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{n}", "permissive", generate_text(n, n))
        for n in (4, 9, 30, 55, 140, 400)
    ]
    cases = []
    for seed in range(150):
        # Synthetic license notices with some words randomly replaced.
        template, mutation_rate = rng.choice(templates), rng.choice(
            [0, 0.03, 0.06, 0.1, 0.3]
        )
        notice = [
            "changed" if rng.random() < mutation_rate else w
            for w in template.text.split()
        ]
        prefix, suffix = (
            generate_text(rng.randint(0, 300), 1_000 + seed + n).split()
            for n in (0, 500)
        )
        cases.append((template, prefix + notice + suffix))
    match_counts = set()
    for (template, words), matches in zip(
        cases, scan_texts([" ".join(w) for _, w in cases], templates)
    ):
        template_shingles, window_size = shingles(template.text.split()), len(
            template.text.split()
        )
        max_overlap = max(
            len(template_shingles & shingles(words[n : n + window_size]))
            for n in range(len(words))
        )
        expected = [(template.license, max_overlap / len(template_shingles))] * (
            max_overlap / len(template_shingles) >= 0.8
        )
        assert [
            (match["license"], match["containment"]) for match in matches
        ] == expected
        match_counts.add(len(expected))
    assert match_counts == {0, 1}


@pytest.mark.parametrize("template, window", [(1, 4), (10, 32), (400, 1_024)])
def test_band_count_satisfies_miss_probability(template, window):
    settings = ScanSettings()
    similarity = 0.8 * template / (window + 0.2 * template)
    assert (1 - similarity**2) ** settings.bands(
        template, window
    ) <= settings.miss_probability


def test_scattered_phrases_and_other_versions_do_not_match():
    words = TEMPLATES[3].text.split()
    scattered_text = f" {generate_text(200, 0)} ".join(
        " ".join(words[n : n + 6]) for n in range(0, len(words), 3)
    )
    texts = [
        scattered_text,
        "under the Apache License, Version 1.1",
        "all rights",
        "reserved",
    ]
    assert scan_texts(texts) == [[]] * len(texts)


def test_finds_no_matches_in_edge_cases_and_all_matches_in_long_text(spark):
    long_text = " ".join(
        f"{generate_text(50, n)} All rights reserved. CC BY 4.0" for n in range(1_000)
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (99, long_text)])
    )
    matches_df = docs.select("doc_id", find_licenses("text").alias("found"))
    results = collect_rows(
        matches_df.select("*", strictest_category(matches_df["found"]))
    )
    assert len(results) == docs.count()
    flagged = [
        (doc_id, len(matches), category)
        for doc_id, matches, category in results
        if matches or category
    ]
    assert flagged == [(99, 2_000, "proprietary")]


def test_rejects_invalid_templates(spark, monkeypatch):
    with pytest.raises(ValueError, match="shorter than one shingle"):
        find_licenses("text", [LicenseTemplate("X", "permissive", "two words")])
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_BYTES", 100)
    with pytest.raises(ValueError, match="too many templates"):
        find_licenses("text")


def test_job_flags_documents_with_notices_without_shuffle(spark, sample):
    scan_df = license_scan(spark, sample)
    assert "Exchange" not in get_physical_plan(scan_df)
    expected = [
        (doc_id, "icense" in text or "rights reserved" in text)
        for doc_id, text in sorted(read_sample_rows(sample))
    ]
    assert (
        collect_sorted_rows(scan_df.selectExpr("doc_id", "n_notices > 0")) == expected
    )
