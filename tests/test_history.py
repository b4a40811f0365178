"""Merges into stored dimensions keep keys, can be repeated, and do not mind the arrival order."""

from __future__ import annotations

from datetime import datetime

import pytest

from recadero.history.clients import (
    CLIENT_HISTORY,
    fact_client_as_of,
    scd2_client_history,
)
from recadero.history.edits import CLIENT_ID
from recadero.history.sites import (
    DEFAULT_SNAPSHOTS,
    SITE_HISTORY,
    merge_site_snapshot,
    scd2_site_history,
)
from recadero.history.upsert import dim_client_upsert
from recadero.sources import schemas
from recadero.sources.operational import open_sources
from recadero.sources.store import Store
from recadero.warehouse.model import DIM_CLIENT
from tests.datasets import GOLDEN_TABLES
from tests.support import (
    assert_same,
    with_failing_column,
    collect_rows,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)


@pytest.mark.parametrize(
    "job, table, identity",
    [
        (dim_client_upsert, DIM_CLIENT, [CLIENT_ID]),
        (scd2_client_history, CLIENT_HISTORY, [CLIENT_ID, "valid_from"]),
    ],
)
def test_client_edits_may_come_late_twice_or_fail(
    spark, messy, tmp_path, job, table, identity
):
    sources = open_sources(spark, messy)

    def merge(edits):
        return job(
            spark, sources.with_tables({schemas.EDITS: edits}), tmp_path
        ).toArrow()

    def keys(rows):
        return {
            row[1:]: row[0]
            for row in collect_rows(rows.select(["Cliente_Key", *identity]))
        }

    early = merge(sources.edits.filter("cambio_id % 2 = 0"))
    with pytest.raises(Exception, match="made to fail"):
        merge(with_failing_column(sources.edits, "nombre"))
    assert_same(Store(spark, tmp_path).read(table), early)

    final = merge(sources.edits.filter("cambio_id % 2 != 0"))
    assert_same(
        final.drop("Cliente_Key"),
        run_reference_sql(messy, job.__name__).drop("Cliente_Key"),
    )
    assert len(set(keys(final).values())) == final.num_rows
    assert all(
        keys(final).get(member, key) == key for member, key in keys(early).items()
    )
    assert_same(merge(sources.edits), final)


def test_site_snapshots_can_be_merged_over_several_runs(spark, messy, tmp_path):
    early = scd2_site_history(
        spark, messy, tmp_path, snapshots=DEFAULT_SNAPSHOTS[:1]
    ).toArrow()
    sites = open_sources(spark, messy).sites
    with pytest.raises(Exception, match="made to fail"):
        merge_site_snapshot(
            Store(spark, tmp_path),
            with_failing_column(sites, "nombre"),
            DEFAULT_SNAPSHOTS[1],
        )
    assert_same(Store(spark, tmp_path).read(SITE_HISTORY), early)

    for _ in range(2):
        assert_same(
            scd2_site_history(spark, messy, tmp_path),
            run_reference_sql(messy, "scd2_site_history"),
        )
    with pytest.raises(ValueError, match="already holds a snapshot later"):
        merge_site_snapshot(Store(spark, tmp_path), sites, DEFAULT_SNAPSHOTS[0])


def test_versions_of_a_client_that_is_renamed_deleted_and_revived(spark, tmp_path):
    renamed = datetime(2024, 1, 31, 23, 30)
    deleted = datetime(2024, 2, 1, 1)
    revived = datetime(2024, 2, 5, 9)
    edits = [
        (1, "U", renamed, "Overruled"),
        (2, "U", renamed, "Acme SA"),
        (3, "U", datetime(2024, 2, 1), "Acme SA"),
        (5, "D", deleted, None),
        (4, "I", revived, "Acme SA"),
    ]
    log = [
        (number, "cliente", operation, time, 100, None, name, "Salud", None, None)
        for number, operation, time, name in edits
    ]
    source = write_tables(tmp_path, {**GOLDEN_TABLES, schemas.EDITS: log})

    history = scd2_client_history(spark, source).filter(f"{CLIENT_ID} = 100")
    assert collect_sorted_rows(
        history.select("version", "Nombre_Cliente", "valid_from", "valid_to")
    ) == [
        (1, "Acme", None, renamed),
        (2, "Acme SA", renamed, deleted),
        (3, "Acme SA", revived, None),
    ]
    versions = [row[3] for row in collect_sorted_rows(fact_client_as_of(spark, source))]
    assert versions[:5] == [1, 2, None, None, 3]
