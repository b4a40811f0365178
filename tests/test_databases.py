"""Tests for extracting from folders and databases, and for loading into a database.

The tests use a Derby database embedded in the test JVM.
"""

from __future__ import annotations

import logging
import traceback
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from recadero.analytics.demand import services_by_month
from recadero.plans.extract import copy_to_landing, source_extract
from recadero.sources import schemas
from recadero.sources.database import Database
from recadero.sources.operational import DatabaseSources, open_sources
from recadero.sources.schemas import WAREHOUSE_SOURCES, SourceError
from recadero.sources.store import Store
from tests.datasets import GOLDEN_TABLES
from tests.support import (
    assert_same,
    collect_rows,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def operational_database(spark, messy):
    database = Database.embedded()
    sources = open_sources(spark, messy)
    for table in WAREHOUSE_SOURCES:
        database.replace(table, sources.table(table))
    return database


def test_extract_overwrites_previous_extract_with_exact_copy(
    spark, golden, messy, operational_database, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "recadero"):
        source_extract(spark, golden, tmp_path)
    assert f"extracted 13 rows of {schemas.EVENTS}" in caplog.messages

    profile_df = source_extract(spark, operational_database, tmp_path)
    assert_same(profile_df, run_reference_sql(messy, "source_extract"))
    landed = open_sources(spark, tmp_path)
    original = open_sources(spark, messy)
    for table in WAREHOUSE_SOURCES:
        assert_same(landed.table(table), original.table(table))
    assert_same(
        services_by_month(spark, tmp_path),
        run_reference_sql(messy, "services_by_month"),
    )


def test_jdbc_read_uses_one_partition_per_connection(spark, operational_database):
    events_df = open_sources(spark, operational_database).for_one_scan(schemas.EVENTS)
    assert events_df.rdd.getNumPartitions() == operational_database.connections


def test_table_snapshot_is_isolated_from_database_changes(spark, golden):
    database = Database.embedded()
    clients_df = open_sources(spark, golden).clients
    database.replace(schemas.CLIENTS, clients_df)
    snapshot_df = open_sources(spark, database).clients
    database.replace(schemas.CLIENTS, clients_df.limit(1))
    assert_same(snapshot_df, clients_df)


def test_tables_and_code_lists_can_be_mapped_to_custom_tables(spark, golden):
    database = Database.embedded()
    sources = open_sources(spark, golden)
    states_df = sources.code_list(schemas.STATE_LIST)
    database.replace("STATES", states_df.select(col("id").cast("int"), "nombre"))
    database.replace("FIRMS", sources.clients.withColumn("extra", lit(1)))
    mapped_sources = DatabaseSources(
        spark, database, {schemas.CLIENTS: "FIRMS"}, {schemas.STATE_LIST: "STATES"}
    )
    assert_same(mapped_sources.clients, sources.clients)
    assert_same(mapped_sources.code_list(schemas.STATE_LIST), states_df)


@pytest.mark.parametrize("job", [source_extract])
@pytest.mark.parametrize(
    "columns, complaint",
    [
        (["cliente_id", "nombre"], "cliente: column sector is missing"),
        (
            ["string(cliente_id)", "nombre", "sector"],
            "column cliente_id is string, not bigint",
        ),
        (None, "table cliente is missing"),
    ],
)
def test_invalid_source_schema_fails_before_writing(
    spark, golden, tmp_path, job, columns, complaint
):
    source_dir = write_tables(tmp_path, GOLDEN_TABLES)
    clients_path = tmp_path / "cliente.parquet"
    clients_path.unlink()
    if columns:
        open_sources(spark, golden).clients.selectExpr(*columns).write.parquet(
            str(clients_path)
        )
    with pytest.raises(SourceError, match=complaint):
        job(spark, source_dir, tmp_path / "target")
    assert not (tmp_path / "target").exists()


def test_credentials_do_not_leak_into_errors_or_logs(spark, tmp_path, caplog):
    # Dummy password, used only by this test.
    password = "made-up-password"
    database = Database(
        f"jdbc:derby:memory:absent;password={password}", {"password": password}
    )
    with caplog.at_level(logging.DEBUG, "recadero"), pytest.raises(
        SourceError
    ) as exc_info:
        source_extract(spark, database, tmp_path)
    outputs = [repr(database), caplog.text, *traceback.format_exception(exc_info.value)]
    assert password not in "".join(outputs)


@pytest.mark.parametrize("day_type", ["string", "timestamp_ntz", "timestamp"])
def test_casting_other_types_to_date_requires_convert_times(
    large, messy, tmp_path, day_type
):
    sources = open_sources(large, messy)
    cast_events_df = sources.events.withColumn("fecha", col("fecha").cast(day_type))
    sources = sources.with_tables({schemas.EVENTS: cast_events_df})
    with pytest.raises(SourceError, match=f"column fecha is {day_type}, not date"):
        copy_to_landing(large, sources, tmp_path, [schemas.EVENTS])
    landed = copy_to_landing(
        large, sources, tmp_path, [schemas.EVENTS], convert_times=True
    )
    expected = [
        (event_id, event_date, time_of_day and time_of_day.isoformat("microseconds"))
        for event_id, event_date, time_of_day in collect_rows(
            run_reference_sql(messy, "parsed_events").select([0, 3, 5])
        )
    ]
    converted_df = landed.read(schemas.EVENTS).select("id", "fecha", "hora")
    assert collect_sorted_rows(converted_df) == sorted(expected)


def test_sql_times_and_timestamps_are_converted(spark, tmp_path):
    database = Database.embedded()
    values_sql = (
        "(VALUES (1, 2, 3, TIMESTAMP('2024-03-10 02:30:00'), TIME('02:30:07'))) "
        'AS events("id", "servicio_id", "estado_id", "fecha", "hora")'
    )
    sources = DatabaseSources(spark, database, {schemas.EVENTS: values_sql})
    source_extract(
        spark, sources, tmp_path, tables=[schemas.EVENTS], convert_times=True
    )
    landed = open_sources(spark, tmp_path)
    landed.check(schemas.EVENTS)
    assert collect_rows(landed.events) == [
        (1, 2, 3, date(2024, 3, 10), "02:30:07.000000")
    ]


# Deliberately malformed dates.
@pytest.mark.parametrize("text", ["2024-02-30", "2024", "2024-06-30 mañana", ""])
def test_invalid_date_string_fails_without_publishing_tables(
    spark, golden, tmp_path, text
):
    sources = open_sources(spark, golden)
    date_expr = when(col("id") == 5, text).otherwise(col("fecha").cast("string"))
    sources = sources.with_tables(
        {schemas.EVENTS: sources.events.withColumn("fecha", date_expr)}
    )
    with pytest.raises(Exception, match="fecha is no date"):
        copy_to_landing(
            spark,
            sources,
            tmp_path,
            [schemas.CLIENTS, schemas.EVENTS],
            convert_times=True,
        )
    assert Store(spark, tmp_path).names == []
