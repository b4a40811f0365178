"""Test that streaming jobs produce the same tables regardless of arrival order or restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from recadero.jobs import JOBS, TOPICS
from recadero.sources import schemas
from recadero.sources.store import Store
from recadero.streaming.alerts import stream_unassigned_alerts
from recadero.streaming.dedup import DISTINCT_EVENTS, EVENT_QUARANTINE
from recadero.streaming.feed import EARLY_EVENTS, Feed
from recadero.streaming.shifts import stream_courier_shifts
from recadero.streaming.status import stream_service_status
from tests.datasets import GOLDEN_TABLES, make_event, generate_messy_tables
from tests.support import (
    assert_same,
    collect_rows,
    collect_sorted_rows,
    precompute_for_selected_tests,
    run_reference_sql,
    write_rows,
)

NUM_INPUT_BATCHES = 3
LINKED_STREAMS = [
    "stream_fact_load",
    "stream_hourly_requests",
    "stream_service_status",
    "stream_unassigned_alerts",
    "stream_courier_shifts",
]


def write_stream_file(input_dir, rows, table=schemas.EVENTS):
    """Add a file to a streaming source, renaming it into place only once fully written."""
    table_dir = input_dir / f"{table}.parquet"
    write_rows(table_dir / "_pending", table, rows)
    (table_dir / "_pending").rename(table_dir / f"{time.time_ns()}.parquet")


@pytest.fixture(scope="module")
def outcomes(request, large, messy, tmp_path_factory):
    """Run each job on out-of-order rows in three micro-batches, restarting after the first."""
    tables = generate_messy_tables()
    root = tmp_path_factory.mktemp("streams")

    def run_job(job):
        config = Feed(batch_files=1, partition_ids=3_000, inbox=root / job / "inbox")
        for batch_ids in ([0], [1, 2]):
            for batch_id in batch_ids:
                for table in (schemas.EVENTS, schemas.INCIDENTS):
                    write_stream_file(
                        config.inbox, tables[table][batch_id::NUM_INPUT_BATCHES], table
                    )
            result_df = JOBS[job](large, messy, root / job / "target", feed=config)
        return result_df.toArrow(), Store(large, root / job / "target")

    yield from precompute_for_selected_tests(request, run_job)


@pytest.mark.parametrize("job", [job.__name__ for job in TOPICS["Streams"]])
def test_output_matches_reference_after_late_data_and_restart(
    request, outcomes, messy, job
):
    (actual, store), expected = outcomes[request.node.name].result(), run_reference_sql(
        messy, job
    )
    assert store.notes["batch"] == NUM_INPUT_BATCHES - 1
    if DISTINCT_EVENTS in store:
        # Deduplication keeps the first record to arrive, which may not have the lowest ID.
        events = run_reference_sql(messy, "parsed_events").select(
            [*actual.column_names[:3], "id"]
        )
        assert set(collect_rows(actual)) <= set(collect_rows(events))
        expected_quarantined_ids = [
            row[3:] for row in collect_rows(events) if None in row
        ]
        assert collect_sorted_rows(store.read(EVENT_QUARANTINE).select("id")) == sorted(
            expected_quarantined_ids
        )
        actual = actual.drop("event_id")
        expected = expected.drop("event_id")
    assert_same(actual, expected)


@pytest.fixture(scope="module")
def early_outcomes(request, spark, tmp_path_factory):
    """Run each job with two late-arriving services: one with new events and one without."""

    def run_job(job):
        root = tmp_path_factory.mktemp(job)
        for table, rows in GOLDEN_TABLES.items():
            if table not in (schemas.EVENTS, schemas.SERVICES):
                write_stream_file(root, rows, table)
        services = GOLDEN_TABLES[schemas.SERVICES]
        events = GOLDEN_TABLES[schemas.EVENTS]
        batches = [
            (services[2:], events[:-2]),
            (services[:1], events[-2:]),
            (services[1:2], []),
        ]
        for new_services, new_events in batches:
            write_stream_file(root, new_services, schemas.SERVICES)
            if new_events:
                write_stream_file(root, new_events)
            JOBS[job](spark, root, root / "target")
        result = JOBS[job](spark, root, root / "target").toArrow()
        return result, collect_rows(
            Store(spark, root / "target").read(EARLY_EVENTS).select("id")
        )

    yield from precompute_for_selected_tests(request, run_job)


@pytest.mark.parametrize("job", LINKED_STREAMS)
def test_event_arriving_before_its_service_is_processed_exactly_once(
    request, early_outcomes, golden, job
):
    actual, pending_event_ids = early_outcomes[request.node.name].result()
    assert_same(actual, run_reference_sql(golden, job))
    assert pending_event_ids == [(13,)]


@pytest.mark.parametrize("batch_is_stored", [False, True])
def test_batch_replay_is_idempotent(
    spark, golden, tmp_path, monkeypatch, batch_is_stored
):
    config = Feed(batch_files=1, inbox=tmp_path)
    target = tmp_path / "target"
    write_stream_file(tmp_path, GOLDEN_TABLES[schemas.EVENTS][::2])
    write_stream_file(tmp_path, GOLDEN_TABLES[schemas.EVENTS][1::2])
    original_commit = Store.commit

    def fail_on_second_batch(store, **metadata):
        if metadata.get("batch") != 1 or batch_is_stored:
            original_commit(store, **metadata)
        if metadata.get("batch") == 1:
            raise RuntimeError("made to fail")

    monkeypatch.setattr(Store, "commit", fail_on_second_batch)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        stream_service_status(spark, golden, target, feed=config)
    monkeypatch.undo()
    status_df = stream_service_status(spark, golden, target, feed=config)
    assert_same(status_df, run_reference_sql(golden, "stream_service_status"))


def test_alert_fires_for_idle_service_and_is_retracted_by_late_event(
    spark, golden, tmp_path
):
    config = Feed(inbox=tmp_path)

    def ingest_and_get_alerts(event):
        write_stream_file(tmp_path, [event])
        alerts_df = stream_unassigned_alerts(
            spark, golden, tmp_path / "out", feed=config
        )
        return collect_rows(alerts_df.select("servicio_id"))

    assert ingest_and_get_alerts(make_event(1, 1, 1, "2024-05-02 10:00:00")) == []
    assert ingest_and_get_alerts(make_event(2, 2, 3, "2024-05-02 10:30:00")) == []
    assert ingest_and_get_alerts(make_event(3, 2, 4, "2024-05-02 10:30:00.000001")) == [
        (1,)
    ]
    assert ingest_and_get_alerts(make_event(4, 1, 2, "2024-05-02 10:30:00")) == []


def test_late_event_merges_two_shifts(spark, golden, tmp_path):
    def ingest_and_get_event_counts(*events):
        write_stream_file(tmp_path, events)
        shifts_df = stream_courier_shifts(
            spark, golden, tmp_path / "out", feed=Feed(inbox=tmp_path)
        )
        return collect_rows(shifts_df.select("event_count"))

    separate_shift_events = make_event(1, 1, 2, "2024-05-02 22:00:00"), make_event(
        2, 2, 2, "2024-05-03 02:00:00"
    )
    assert ingest_and_get_event_counts(*separate_shift_events) == [(1,), (1,)]
    assert ingest_and_get_event_counts(make_event(3, 1, 3, "2024-05-03 00:00:00")) == [
        (3,)
    ]


def test_rejects_reusing_target_with_different_settings(spark, golden, tmp_path):
    stream_unassigned_alerts(spark, golden, tmp_path)
    with pytest.raises(ValueError, match="belongs to stream_unassigned_alerts"):
        stream_unassigned_alerts(spark, golden, tmp_path, minutes=45)


def test_polling_job_ingests_new_events_and_services_until_stopped(spark, tmp_path):
    target = tmp_path / "target"
    write_stream_file(tmp_path, GOLDEN_TABLES[schemas.CATALOG], schemas.CATALOG)

    def write_service_request(service_id):
        write_stream_file(
            tmp_path,
            [GOLDEN_TABLES[schemas.SERVICES][service_id - 1]],
            schemas.SERVICES,
        )
        write_stream_file(
            tmp_path, [make_event(service_id, service_id, 1, "2024-05-02 10:00:00")]
        )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while Store(spark, target).notes.get("batch") != batch_id:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    write_service_request(1)
    with ThreadPoolExecutor(1) as pool:
        config = Feed(poll_seconds=1)
        future = pool.submit(
            stream_service_status, spark, tmp_path, target, feed=config
        )
        try:
            wait_for_batch(0)
            write_service_request(2)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert collect_sorted_rows(future.result().select("servicio_id")) == [
            (1,),
            (2,),
        ]
