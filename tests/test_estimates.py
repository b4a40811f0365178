"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from recadero.analytics.delays import approx_phase_percentiles
from recadero.plans.summaries import (
    DAILY_SKETCHES,
    approx_period_counts,
    rollup_sketches,
)
from recadero.sources.store import Store
from tests.support import (
    get_data_folder,
    collect_rows,
    collect_sorted_rows,
    run_reference_sql,
)


@pytest.fixture(params=["sf0.1", "messy", "empty"])
def folder(request):
    if request.param.startswith("sf"):
        return get_data_folder(request.param)
    return request.getfixturevalue(request.param)


def test_approx_period_counts_roll_up_from_compact_daily_sketches(
    spark, folder, tmp_path
):
    estimates = collect_sorted_rows(approx_period_counts(spark, folder, tmp_path))
    exact = collect_sorted_rows(run_reference_sql(folder, "exact_period_counts"))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimates, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.03, abs=2)

    sketches_df = Store(spark, tmp_path).read(DAILY_SKETCHES)
    assert collect_sorted_rows(rollup_sketches(sketches_df)) == estimates
    assert sketches_df.filter(length("services") > 20_000).isEmpty()


def test_phase_percentile_rank_error_is_within_half_a_percent(spark, folder):
    waits_by_phase = defaultdict(list)
    for _, phase, _, hours in collect_rows(run_reference_sql(folder, "phase_waits")):
        waits_by_phase[phase].append(hours)
    actual = collect_rows(approx_phase_percentiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        phase: len(waits) for phase, waits in waits_by_phase.items()
    }
    for phase, count, *estimates in actual:
        sorted_waits = sorted(waits_by_phase[phase])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert sorted_waits[min_rank - 1] <= estimate <= sorted_waits[max_rank - 1]
