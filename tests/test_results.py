"""Test that each job matches its reference SQL on sample, messy and empty tables."""

from __future__ import annotations

import inspect

import pytest

from recadero import plain_sql
from recadero.jobs import JOBS
from recadero.sources import schemas
from tests.datasets import make_catalog_rows, generate_messy_tables
from tests.support import assert_same, run_reference_sql, write_tables

JOBS_WITH_REFERENCE_SQL = sorted(set(JOBS) & set(plain_sql.names()))
WAREHOUSE_COMPATIBLE_JOBS = [
    name
    for name in JOBS_WITH_REFERENCE_SQL
    if inspect.signature(JOBS[name]).parameters["source"].annotation == "StarLocation"
]
CASES = [
    *(
        (tables, job)
        for tables in ("sample", "messy", "empty")
        for job in JOBS_WITH_REFERENCE_SQL
    ),
    *(("warehouse", job) for job in WAREHOUSE_COMPATIBLE_JOBS),
]
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize(
    "job", ["phase_delays", "process_variants", "stalled_services"]
)
def test_job_matches_reference_sql_with_large_state_catalog(spark, tmp_path, job):
    tables = generate_messy_tables()
    tables[schemas.CATALOG] += make_catalog_rows(
        estado={code: f"Paso '{code}'" for code in range(20, 100)}
    )
    source = write_tables(tmp_path, tables)
    assert_same(JOBS[job](spark, source), run_reference_sql(source, job))
