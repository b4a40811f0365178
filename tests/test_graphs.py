"""Tests for connected components, PageRank and Markov chains against reference solutions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from recadero.analytics.places import city_hub_rank
from recadero.analytics.process import state_completion_outlook
from recadero.domain import FINISHED
from recadero.operators.graph import connected_components, page_rank
from tests.support import collect_rows, run_reference_sql


def solve_reference_pagerank(edges, damping):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, np.full(len(nodes), 1 - damping))
            / len(nodes),
        )
    )


def compute_reference_markov_outcomes(transitions):
    """Compute completion probabilities and expected remaining steps by fixed-point iteration."""
    state_counts = Counter()
    for client, state, _, _, count in transitions:
        state_counts[client, state] += count
    estimates = defaultdict(lambda: np.zeros(2))
    while True:
        next_estimates = defaultdict(lambda: np.zeros(2))
        for client, state, state_name, next_state, count in transitions:
            terminal_outcome = np.array([state_name == FINISHED, 0])
            outcome = (
                terminal_outcome
                if next_state is None
                else estimates[client, next_state] + (0, 1)
            )
            next_estimates[client, state] += (
                outcome * count / state_counts[client, state]
            )
        if all(
            abs(next_estimates[key] - estimates[key]).max() < 1e-11
            for key in state_counts
        ):
            return {
                key: (state_counts[key], *next_estimates[key]) for key in state_counts
            }
        estimates = next_estimates


def test_connected_components_handles_long_chains_and_large_stars(large):
    chain = random.Random(3).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (9000, 9000),
    ]
    roots = dict(
        collect_rows(
            connected_components(large.createDataFrame(edges, "a bigint, b bigint"))
        )
    )
    expected = {node: min(chain) for node in chain if node != min(chain)}
    assert roots == expected | dict.fromkeys([5000, *range(2001, 2300)], 2000)


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_city_hub_rank_matches_reference_pagerank(request, spark, tables):
    folder = request.getfixturevalue(tables)
    edges = [
        (src, dst, weight)
        for src, _, dst, _, weight in collect_rows(run_reference_sql(folder, "routes"))
        if src != dst
    ]
    assert edges
    scores = dict(collect_rows(city_hub_rank(spark, folder)))
    assert scores == pytest.approx(solve_reference_pagerank(edges, 0.85), rel=1e-9)


def test_page_rank_handles_dangling_and_high_degree_nodes(large):
    edges = [
        (1, 2, 3),
        (2, 1, 5),
        (2, 4, 5),
        (0, 1, 2),
        *((1, leaf, 1) for leaf in range(5, 90)),
    ]
    edges_df = large.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    scores_df = page_rank(edges_df, damping=0.85, tolerance=1e-8)
    assert dict(collect_rows(scores_df)) == pytest.approx(
        solve_reference_pagerank(edges, 0.85), abs=1e-8
    )


@pytest.mark.parametrize("session, tables", [("spark", "sample"), ("large", "messy")])
def test_state_completion_outlook_matches_fixed_point_iteration(
    request, session, tables
):
    session, folder = map(request.getfixturevalue, (session, tables))
    expected = compute_reference_markov_outcomes(
        collect_rows(run_reference_sql(folder, "observed_moves"))
    )
    actual = collect_rows(state_completion_outlook(session, folder))
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        assert row[2:] == pytest.approx(expected[row[:2]], abs=1e-7)


def test_empty_input_returns_no_rows(spark, empty):
    assert city_hub_rank(spark, empty).isEmpty()
    assert state_completion_outlook(spark, empty).isEmpty()
