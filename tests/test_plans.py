"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, spark_partition_id

from recadero.jobs import JOBS
from recadero.operators.keys import IdRanges, with_dense_key
from recadero.operators.sizing import CODE_TABLE_BYTES
from recadero.streaming.fact import stream_fact_load
from recadero.streaming.feed import EARLY_EVENTS
from recadero.warehouse.fact import fact_rows, linked_per_range
from recadero.warehouse.model import (
    EVENT_ID,
    FACT,
    FACT_KEY,
    LIVE_FACT,
    SERVICE_ID,
    OUT_OF_CALENDAR_DATE,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same,
    get_physical_plan,
    run_reference_sql,
)


def get_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]


def test_analytics_job_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(JOBS["services_by_month"](spark, sample))
    read_schemas = sorted(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == ["id:bigint", "servicio_id:bigint,fecha:date"]


@pytest.mark.parametrize("job", ["phase_delays", "avg_delivery_hours", "state_funnel"])
def test_events_are_aggregated_before_single_shuffle(large, sample, job):
    plan = get_physical_plan(JOBS[job](large, sample))
    service_shuffles = [
        keys for keys in get_shuffle_keys(plan) if "Servicio_ID_Operacional" in keys
    ]
    assert (
        service_shuffles == [["Servicio_ID_Operacional"]] * 2
    ), "one for events, one for services"
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "state_transitions",
        "process_conformance",
        "daily_backlog",
        "incident_state_as_of",
    ],
)
def test_ordered_events_are_shuffled_by_service_and_slice(large, sample, job):
    plan = get_physical_plan(JOBS[job](large, sample))
    assert ["Servicio_ID_Operacional", "_slice"] in get_shuffle_keys(plan)


def test_client_as_of_join_scans_events_once(large, sample):
    plan = get_physical_plan(JOBS["fact_client_as_of"](large, sample))
    assert len(re.findall(r"ReadSchema: struct<id:bigint,servicio_id", plan)) == 1
    assert ["Cliente_ID_Operacional", "_slice"] in get_shuffle_keys(plan)


def test_dense_key_partition_size_is_bounded_on_large_table(spark):
    keyed_df = with_dense_key(spark.range(8_000_000), "key", "id")
    partition_counts = (
        keyed_df.groupBy(spark_partition_id()).agg(count("key")).collect()
    )
    assert max(row_count for _, row_count in partition_counts) < 800_000


def test_range_counts_avoid_per_service_aggregation(spark, large, monkeypatch):
    def count_per_range(session, service_ids):
        event_rows = enumerate([1, 1, 2, None, 9, 1, 70, 9])
        events_df = session.createDataFrame(event_rows, "id bigint, servicio_id bigint")
        services_df = session.createDataFrame(
            [(service_id,) for service_id in service_ids], "id bigint"
        )
        return linked_per_range(events_df, services_df, IdRanges("id", [4.0, 7.0]))

    assert count_per_range(large, [1, 2, 70, None]) == {0: 3, 1: 2}
    assert count_per_range(spark, [1, 2, 2, 70]) == {0: 4, 1: 2}
    monkeypatch.delattr("recadero.warehouse.fact.count_linked")
    assert count_per_range(spark, [1, 2, 70, None]) == {0: 3, 1: 2}


def test_streamed_events_are_shuffled_once(spark, messy, shuffles):
    session = spark.newSession()
    for name in LARGE_INPUT_CONF.keys() - {CODE_TABLE_BYTES}:
        session.conf.set(name, LARGE_INPUT_CONF[name])
    assert_same(
        stream_fact_load(session, messy), run_reference_sql(messy, "stream_fact_load")
    )
    (event_shuffle_columns,) = (
        columns for columns in shuffles[LIVE_FACT] if {"hora", EVENT_ID} & {*columns}
    )
    assert "Direccion_Destino" not in event_shuffle_columns
    assert (
        len(shuffles[EARLY_EVENTS]) == 1
    ), "only the waiting events, to their partitions"
