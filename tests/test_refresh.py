"""Test that a refresh is atomic and can resume after a failure."""

from __future__ import annotations

import logging
from datetime import date, datetime

import pytest
from recadero.jobs import JOBS
from recadero.plans.tables import dim_client, dim_date, dim_site
from recadero.quality.warehouse import constraint_report
from recadero.sources import schemas
from recadero.sources.operational import open_sources
from recadero.sources.store import Store
from recadero.warehouse import model
from tests.datasets import GOLDEN_TABLES
from tests.support import (
    assert_warehouse_matches_sources,
    with_failing_column,
    collect_rows,
    precompute_for_selected_tests,
    write_tables,
)

EARLIER_CLIENT = (50, "Antes", None)


def make_failing_sources(spark, folder, table, column):
    sources = open_sources(spark, folder)
    return sources.with_tables(
        {table: with_failing_column(sources.table(table), column)}
    )


def get_run_ids_by_step(report_df):
    return [
        run_id
        for (run_id,) in collect_rows(report_df.orderBy("step").select("built_in_run"))
    ]


@pytest.fixture(scope="module")
def renumbered(tmp_path_factory):
    """Write the golden tables plus a client that shifts every other client's surrogate key."""
    clients = [*GOLDEN_TABLES[schemas.CLIENTS], EARLIER_CLIENT]
    return write_tables(
        tmp_path_factory.mktemp("renumbered"),
        {**GOLDEN_TABLES, schemas.CLIENTS: clients},
    )


@pytest.fixture(scope="module")
def other_loads(request, spark, golden, tmp_path_factory):
    def run_load(job, options):
        JOBS[job](spark, golden, target := tmp_path_factory.mktemp(job), **options)
        return target

    yield from precompute_for_selected_tests(request, run_load)


@pytest.mark.parametrize(
    "job, options",
    [
        ("load_by_period", {}),
        ("load_audit", {"loaded_at": datetime(2024, 5, 1)}),
        ("fact_validated_load", {}),
        ("fact_incremental_load", {"cutoffs": []}),
        ("load_with_placeholders", {}),
        ("stream_fact_load", {}),
    ],
)
def test_refresh_rejects_fact_from_incompatible_load(
    request, spark, other_loads, renumbered, job, options
):
    target = other_loads[request.node.name].result()
    version = Store(spark, target).version
    with pytest.raises(model.RefusedLoadError):
        dim_client(spark, renumbered, target)
    assert Store(spark, target).version == version


def test_dim_site_looks_up_keys_in_stored_client_dimension(spark, golden, tmp_path):
    clients_df = dim_client(spark, golden, tmp_path)
    warehouse = Store(spark, tmp_path)
    warehouse.replace(
        model.DIM_CLIENT,
        clients_df.withColumn("Cliente_Key", clients_df.Cliente_Key + 70),
    )
    warehouse.commit()
    client_keys_df = (
        dim_site(spark, golden, tmp_path).orderBy("Sede_Key").select("Cliente_Key")
    )
    assert collect_rows(client_keys_df) == [(71,), (71,), (72,), (None,)]


def test_warehouse_is_published_when_all_constraints_pass(spark, empty, tmp_path):
    constraint_report(spark, empty, tmp_path, publish_if_passed=True)
    assert_warehouse_matches_sources(empty, Store(spark, tmp_path).read)
