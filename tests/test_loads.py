"""Tests for audited, partitioned, validated and incremental loads."""

from __future__ import annotations

import logging
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from recadero.analytics.delays import phase_delays
from recadero.operators.sizing import CODE_TABLE_BYTES
from recadero.plans import audit, incremental, periods
from recadero.plans.audit import AUDIT_LOG, load_audit
from recadero.plans.incremental import (
    split_batches_by_date,
    fact_incremental_load,
    merge_batch,
    merge_recent,
)
from recadero.plans.periods import PERIOD, load_by_period, reload_period
from recadero.plans.validated import QUARANTINE, fact_validated_load
from recadero.sources import schemas
from recadero.sources.operational import open_sources
from recadero.sources.store import Store
from recadero.warehouse import dimensions
from recadero.warehouse.model import (
    EVENT_ID,
    FACT,
    FACT_COLUMNS,
    FACT_KEY,
    LOADED_AT,
    TABLES,
)
from tests.datasets import GOLDEN_TABLES, make_event
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same,
    assert_warehouse_matches_sources,
    with_failing_column,
    get_file_mtimes,
    get_physical_plan,
    collect_rows,
    get_shuffled_columns,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)


def test_audited_load_timestamps_rows_and_appends_to_audit_log(spark, golden, tmp_path):
    load_times = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30)]
    for load_time in load_times:
        audit_df = load_audit(spark, golden, tmp_path, loaded_at=load_time)
    assert (FACT, load_times[1], 13, 1, 12) in collect_rows(audit_df)

    warehouse = Store(spark, tmp_path)
    log_counts_df = warehouse.read(AUDIT_LOG).groupBy(LOADED_AT).count()
    assert collect_sorted_rows(log_counts_df) == [
        (load_time, 10) for load_time in load_times
    ]
    for table in TABLES:
        assert set(collect_rows(warehouse.read(table).select(LOADED_AT))) == {
            (load_times[1],)
        }
    assert_warehouse_matches_sources(
        golden, lambda table: warehouse.read(table).drop(LOADED_AT)
    )


def test_audit_aggregates_unmatched_rows_by_id_only_when_many_ids_are_missing(
    spark, large
):
    for session, aggregates_by_id in ((spark, False), (large, True)):
        child_df = session.createDataFrame(
            [(1,), (1,), (7,), (7,), (200,), (None,)], "parent bigint"
        )
        count_df = session.range(1).select(
            audit._count_unmatched(child_df, "parent", session.range(5))
        )
        assert (
            "HashAggregate(keys=[id#" in get_physical_plan(count_df)
        ) == aggregates_by_id
        assert collect_rows(count_df) == [(4,)]


def test_audited_load_with_target_requires_load_time(spark, golden, tmp_path):
    with pytest.raises(ValueError, match="needs its load time"):
        load_audit(spark, golden, tmp_path / "warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_audit_exposes_unexplained_row_loss(spark, golden, monkeypatch):
    build_dimension = dimensions.geography_dimension
    monkeypatch.setattr(
        dimensions,
        "geography_dimension",
        lambda sources: build_dimension(sources).limit(1),
    )
    counts = {row[0]: row[2:] for row in collect_rows(load_audit(spark, golden))}
    assert counts["Dim_Geografia"] == (3, 1, 1)


def test_reload_runs_lookups_only_for_requested_period(
    large, messy, tmp_path, monkeypatch
):
    load_by_period(large, messy, tmp_path)
    event_counts = []
    original_fact_rows = periods.fact_rows

    def spy_fact_rows(sources, *args):
        event_counts.append(sources.events.count())
        return original_fact_rows(sources, *args)

    monkeypatch.setattr(periods, "fact_rows", spy_fact_rows)
    for period in ("2024-01", "unknown"):
        ((_, row_count, *_),) = collect_rows(
            reload_period(large, messy, tmp_path, period=period)
        )
        assert event_counts.pop() == row_count
    assert len(Store(large, tmp_path).notes["id_cuts"]) > 1
    assert_same(
        Store(large, tmp_path).read(FACT).drop(PERIOD),
        run_reference_sql(messy, "fact_state_change"),
    )


def test_reload_assigns_keys_in_one_shuffle_without_shuffling_fact_rows(
    spark, messy, tmp_path, shuffles, monkeypatch
):
    session = spark.newSession()
    key_assignment_shuffles = []
    original_materialize = periods.materialize
    for name in LARGE_INPUT_CONF.keys() - {CODE_TABLE_BYTES}:
        session.conf.set(name, LARGE_INPUT_CONF[name])

    def spy_materialize(df):
        key_assignment_shuffles.extend(get_shuffled_columns(df))
        return original_materialize(df)

    monkeypatch.setattr(periods, "materialize", spy_materialize)
    summary_df = periods.period_partitioned_load(
        session, messy, tmp_path, period="2024-01"
    )
    assert_same(summary_df, run_reference_sql(messy, "period_partitioned_load"))
    assert sum("hora" in columns for columns in key_assignment_shuffles) == 1
    assert not any("Timestamp_Estado" in columns for columns in shuffles[FACT])


class TestPeriods:
    @pytest.fixture(scope="class")
    @classmethod
    def target(cls, spark, golden, tmp_path_factory):
        folder = tmp_path_factory.mktemp("by_period")
        load_by_period(spark, golden, folder)
        return folder

    def test_period_filter_prunes_partitions(self, spark, target):
        april_df = Store(spark, target).read(FACT).filter(col(PERIOD) == "2024-04")
        assert april_df.count() == 1
        assert "PartitionFilters: [isnotnull(period" in get_physical_plan(april_df)

    def test_reload_replaces_only_requested_partitions(self, spark, target, tmp_path):
        events = [row for row in GOLDEN_TABLES[schemas.EVENTS] if row[0] != 9]
        events.append(make_event(9, 3, 3, "2024-02-07 11:00:00"))
        corrected_source = write_tables(
            tmp_path, {**GOLDEN_TABLES, schemas.EVENTS: events}
        )
        mtimes_before = get_file_mtimes(target)
        files_before = set(Store(spark, target).read(FACT).inputFiles())

        for period in ("2024-02", "unknown", "2025-05"):
            reload_period(spark, corrected_source, target, period=period)
        fact_df = Store(spark, target).read(FACT)
        assert_same(
            fact_df.drop(PERIOD),
            run_reference_sql(corrected_source, "fact_state_change"),
        )
        assert mtimes_before.items() <= get_file_mtimes(target).items()
        unchanged_partitions = {
            path.split("/")[-2] for path in files_before & set(fact_df.inputFiles())
        }
        assert unchanged_partitions == {"period=2024-01", "period=2024-04"}

    def test_reload_rejects_surrogate_key_collisions(self, spark, target, tmp_path):
        events = [
            *GOLDEN_TABLES[schemas.EVENTS],
            make_event(0, 1, 3, "2024-01-31 23:40:00"),
        ]
        source = write_tables(tmp_path, {**GOLDEN_TABLES, schemas.EVENTS: events})
        version = Store(spark, target).version
        with pytest.raises(ValueError, match="run a full load"):
            reload_period(spark, source, target, period="2024-01")
        assert Store(spark, target).version == version


def test_validated_load_routes_each_row_to_fact_or_quarantine(
    spark, golden, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "recadero"):
        rejected_df = fact_validated_load(spark, golden, tmp_path)
    assert "accepted 6 fact rows, rejected 6" in caplog.messages
    multiple_reasons = "Hora_Key,Sede_Origen_Key,Geografia_Destino_Key,Direccion_Destino,Timestamp_Estado"
    assert collect_sorted_rows(rejected_df) == [
        *((event_id, 2, "Geografia_Destino_Key") for event_id in (4, 5, 6, 7)),
        (11, 4, multiple_reasons),
        (12, 5, "Fecha_Key"),
    ]
    warehouse = Store(spark, tmp_path)
    assert warehouse.read(FACT).columns == [FACT_KEY, *FACT_COLUMNS]
    assert [row[0] for row in collect_sorted_rows(warehouse.read(FACT))] == [
        1,
        2,
        3,
        8,
        9,
        10,
    ]
    assert warehouse.read(QUARANTINE).columns == [
        EVENT_ID,
        FACT_KEY,
        *FACT_COLUMNS,
        "reasons",
    ]


def test_batch_merge_preserves_keys_updates_incidents_and_recovers_from_failure(
    spark, golden, tmp_path
):
    sources = open_sources(spark, golden)
    target = str(tmp_path)
    first_batch, (batch_id, events_df, incidents_df) = split_batches_by_date(
        sources, [date(2024, 2, 1)]
    )

    def read_fact_rows():
        columns = [EVENT_ID, FACT_KEY, "Novedad_Key", "inserted_batch", "changed_batch"]
        return collect_sorted_rows(Store(spark, target).read(FACT).select(columns))

    merge_batch(sources, target, *first_batch)
    after_first = [(1, 1, 2, 1, 1), (2, 2, 2, 1, 1), (12, 3, 1, 1, 1)]
    assert read_fact_rows() == after_first

    with pytest.raises(Exception, match="made to fail"):
        merge_batch(
            sources,
            target,
            batch_id,
            with_failing_column(events_df, "hora"),
            incidents_df,
        )
    assert read_fact_rows() == after_first

    merge_recent(spark, golden, target, since=date(2024, 1, 15))
    after_second = read_fact_rows()
    assert after_second[:3] == [(1, 1, 3, 1, 2), (2, 2, 3, 1, 2), (3, 4, 3, 2, 2)]
    assert after_second[-1] == (12, 3, 1, 1, 1)

    merge_batch(sources, target, batch_id, events_df, incidents_df)
    merge_batch(sources, target, *first_batch)
    assert read_fact_rows() == after_second
    assert "Join" not in get_physical_plan(Store(spark, target).read(FACT))
    assert_same(phase_delays(spark, target), run_reference_sql(golden, "phase_delays"))


def test_incremental_load_upserts_without_shuffling_fact_rows(
    spark, messy, shuffles, monkeypatch
):
    session = spark.newSession()
    for name in LARGE_INPUT_CONF.keys() - {CODE_TABLE_BYTES}:
        session.conf.set(name, LARGE_INPUT_CONF[name])
    monkeypatch.setattr(incremental, "SERVICES_PER_PARTITION", 256)
    fact_df = fact_incremental_load(session, messy)
    assert_same(fact_df, run_reference_sql(messy, "fact_incremental_load"))
    assert not fact_df.filter("changed_batch > inserted_batch").isEmpty()
    assert shuffles[FACT] and not [
        columns for columns in shuffles[FACT] if FACT_KEY in columns
    ]
