"""Test warehouse maintenance: date dimension, catalog, late-arriving members and change reports."""

from __future__ import annotations
from datetime import date

import pyarrow.parquet as pq
import pytest

from recadero.analytics.demand import services_by_month
from recadero.plans import catalog, placeholders
from recadero.plans.extension import calendar_extension
from recadero.plans.housekeeping import superseded_folders
from recadero.plans.periods import load_by_period
from recadero.plans.placeholders import fill_placeholders, load_with_placeholders
from recadero.sources import schemas
from recadero.sources.store import Store
from recadero.warehouse import model
from tests.datasets import GOLDEN_TABLES, make_event
from tests.support import (
    assert_same,
    get_file_mtimes,
    get_physical_plan,
    get_shuffled_columns,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)


def test_calendar_extension_rejects_fact_partitioned_by_period(spark, golden, tmp_path):
    load_by_period(spark, golden, tmp_path)
    with pytest.raises(model.RefusedLoadError, match="run load_by_period"):
        calendar_extension(spark, tmp_path)


def test_column_dictionary_computes_exact_counts_without_expand(spark):
    numbers = [None, None, -(2**63), -65, -64, -1, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    strings = [None, "", "a", "A", "a "] + ["a"] * 8
    df = spark.createDataFrame(zip(numbers, strings), "number bigint, text string")
    dictionary_df = catalog.build_column_dictionary("t", df)
    assert "Expand" not in get_physical_plan(dictionary_df)
    assert collect_sorted_rows(dictionary_df) == [
        ("t", "number", 1, 13, 2, 10),
        ("t", "text", 2, 13, 1, 4),
    ]
    empty_table_dictionary_df = catalog.build_column_dictionary("t", df.limit(0))
    assert collect_sorted_rows(empty_table_dictionary_df) == [
        ("t", "number", 1, 0, 0, 0),
        ("t", "text", 2, 0, 0, 0),
    ]


def test_finds_missing_dimension_members_without_shuffling_services(
    spark, messy, monkeypatch
):
    shuffled_columns = set()
    original_materialize = placeholders.materialize

    def materialize_spy(df):
        shuffled_columns.update(*get_shuffled_columns(df))
        return original_materialize(df)

    monkeypatch.setattr(placeholders, "materialize", materialize_spy)
    members_df = placeholders.late_dimension_members(spark, messy)
    assert_same(members_df, run_reference_sql(messy, "late_dimension_members"))
    assert shuffled_columns and not shuffled_columns & {
        model.SERVICE_ID,
        "servicio_id",
        "usuario_id",
    }


def test_late_arriving_records_update_only_their_placeholders(spark, tmp_path):
    def write_source_with_edits(name, *edits):
        tables = {
            schemas.REQUESTERS: [*GOLDEN_TABLES[schemas.REQUESTERS], (4, 0)],
            schemas.SERVICES: [
                *GOLDEN_TABLES[schemas.SERVICES],
                (6, 7, 4, *[1] * 4),
                (8, 9, *[1] * 5),
            ],
            schemas.EVENTS: [
                *GOLDEN_TABLES[schemas.EVENTS],
                make_event(14, 6, 1, "2024-05-01 08:00:00"),
            ],
        }
        return write_tables(
            tmp_path / name, GOLDEN_TABLES | tables | {schemas.EDITS: edits}
        )

    site_insert = (1, "sede", "I", "2024-06-01", 100, 0, "Vieja", None, "Cl 8", 10)
    site_update = (2, "sede", "U", "2024-06-02", 7, 0, "Nueva", None, "Cl 9", 30)
    site_delete = (3, "sede", "D", "2024-06-03", None, 0, None, None, None, None)
    existing_client_update = (
        4,
        "cliente",
        "U",
        "2024-06-03",
        100,
        None,
        "Otra",
        None,
        None,
        None,
    )
    target = tmp_path / "warehouse"
    load_with_placeholders(spark, write_source_with_edits("none"), target)
    initial_store = Store(spark, target)
    fact_mtimes = get_file_mtimes(target / model.FACT)
    assert collect_sorted_rows(initial_store.read(model.DIM_SITE))[-1] == (
        5,
        0,
        None,
        None,
        None,
        None,
    )

    edit_batches = {
        "all": [
            site_insert,
            site_update,
            site_update,
            site_delete,
            existing_client_update,
        ],
        "old": [site_insert],
    }
    for name, edits in edit_batches.items():
        fill_placeholders(spark, write_source_with_edits(name, *edits), target)
        updated_store = Store(spark, target)
        assert collect_sorted_rows(updated_store.read(model.DIM_SITE))[-1] == (
            5,
            0,
            "Nueva",
            4,
            "Cl 9",
            -1,
        )
        assert_same(
            updated_store.read(model.DIM_CLIENT), initial_store.read(model.DIM_CLIENT)
        )
        assert (
            updated_store.version == 2
            and get_file_mtimes(target / model.FACT) == fact_mtimes
        )


def compute_expected_changes(old_store, new_store):
    """Yield the expected row-level diff between two warehouses, computed in plain Python."""

    def index_rows(store, table):
        key_column = model.get_surrogate_key_column(table)
        generated_tables = (model.DIM_DATE, model.DIM_TIME, model.FACT)
        id_column = (
            key_column if table in generated_tables else model.DIMENSION_KEYS[table][1]
        )
        rows = store.read(table).toArrow().to_pylist()
        fk_lookups = {}
        for column, parent_table in model.FOREIGN_KEYS.get(table, {}).items():
            fk_lookups[column] = {
                surrogate_key: parent_id
                for parent_id, (surrogate_key, _, _) in index_rows(
                    store, parent_table
                ).items()
            }
        resolved_rows = (
            {c: fk_lookups[c].get(v) if c in fk_lookups else v for c, v in row.items()}
            for row in rows
        )
        return {
            row[id_column]: (resolved.pop(key_column), row, resolved)
            for row, resolved in zip(rows, resolved_rows)
        }

    for table in model.TABLES:
        before, after = index_rows(old_store, table), index_rows(new_store, table)
        for row_id in before | after:
            (old_key, old_row, old_resolved), (new_key, new_row, new_resolved) = (
                rows_by_id.get(row_id, (None, None, None))
                for rows_by_id in (before, after)
            )
            if old_row is None or new_row is None:
                yield table, row_id, (
                    "added" if new_row else "removed"
                ), None, old_key, new_key
            elif old_row != new_row:
                changed_columns = ",".join(
                    column
                    for column in old_resolved
                    if old_resolved[column] != new_resolved[column]
                )
                change_type = "changed" if changed_columns else "rekeyed"
                yield table, row_id, change_type, changed_columns or None, old_key, new_key
