"""Tests for SimHash near-duplicate groups, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from recadero.llm.queries import simhash_dedup
from recadero.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_edges,
)
from recadero.session import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
)

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = reference_components(
        distinct_fingerprints, reference_near_pairs(distinct_fingerprints, 2)
    )
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_component = {components[value]: doc_id for doc_id, value in rows_with_id}
    return [
        (doc_id, value, min_id_by_component.get(components[value]))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(
    "distance, crowded", [(0, 9), (1, 3), (2, 4096), (2, 3), (3, 5), (5, 50)]
)
def test_edges_yield_same_connected_components_as_brute_force(large, distance, crowded):
    rng = random.Random(distance)
    fingerprints = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = [(value - (value >> 63 << 64),) for value in set(fingerprints)]
    edges_df = near_duplicate_edges(
        large.createDataFrame(signed_rows, "fingerprint long"), distance, crowded
    )
    edges = [(src & ALL_BITS, dst & ALL_BITS) for src, dst in collect_rows(edges_df)]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_near_pairs(set(fingerprints), distance)
    )


def test_groups_edge_cases_duplicates_and_transitive_near_duplicates(large):
    words = generate_text(3_000, seed=5).split()
    edit_chain = []
    for step in range(60):
        words[step * 40] = "edited"
        edit_chain.append(" ".join(words))
    duplicates = ["A Copy of THIS", "a copy\nof this"] * 200
    rows = [
        *make_edge_case_rows(),
        *enumerate([*edit_chain[::-1], *duplicates], start=60),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(large, rows))
    )
    expected = reference_groups(rows)
    assert Counter(
        (doc_id, value & ALL_BITS, group_id)
        for doc_id, value, group_id in collect_rows(groups_df)
    ) == Counter(expected)
    transitively_linked = (
        (a ^ b).bit_count() > 2
        for (_, a, group_a), (_, b, group_b) in combinations(expected, 2)
        if group_a == group_b
    )
    assert any(transitively_linked)


def test_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (2, "A b  c"),
        (5, "x"),
        (5, "x"),
        (7, None),
        (8, ""),
        (None, "X"),
    ]
    singleton_rows = [
        (None, "no id"),
        (2, "shares a kept id"),
        (3, "shares a dropped id"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows + singleton_rows))
    expected_df = make_documents_df(
        spark, [(2, "A b  c"), (5, "x"), (7, None), *singleton_rows]
    )
    assert_same(drop_near_duplicates(docs), with_conflicting_columns(expected_df))


def test_drop_near_duplicates_shuffles_texts_once(large):
    docs = materialize(
        make_documents_df(large, [(1, "a b c"), (2, "a b c"), (3, "d e f")])
    )
    plan = get_physical_plan(drop_near_duplicates(docs))
    assert "Exchange" not in plan[: plan.index("LeftSemi")]


def test_job_matches_brute_force_reference(spark, sample):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(read_sample_rows(sample))
    ]
    assert collect_sorted_rows(simhash_dedup(spark, sample)) == sorted(expected)
