"""Data quality checks on the operational tables, and source-to-warehouse reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from recadero.domain import Calendar
from recadero.functions.temporal import (
    event_time,
    minute_of_day,
    month_start,
    period_label,
)
from recadero.operators.foreign_keys import foreign_key_counts
from recadero.operators.sizing import broadcast_if_small
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, open_sources


def source_orphans(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count the null and orphaned values of every foreign key between operational tables."""
    sources = open_sources(spark, source)
    parents = {
        schemas.EVENTS: {
            "servicio_id": sources.services,
            "estado_id": sources.code_list(schemas.STATE_LIST),
        },
        schemas.SERVICES: {
            "cliente_id": sources.clients,
            "usuario_id": sources.requesters,
            "mensajero_id": sources.couriers,
            "tipo_vehiculo_id": sources.code_list(schemas.VEHICLE_LIST),
            "tipo_servicio_id": sources.code_list(schemas.SERVICE_LEVEL_LIST),
            "destino_id": sources.destinations,
        },
        schemas.DESTINATIONS: {"ciudad_id": sources.cities},
        schemas.INCIDENTS: {
            "servicio_id": sources.services,
            "tipo_novedad_id": sources.code_list(schemas.INCIDENT_TYPE_LIST),
        },
        schemas.SITES: {"cliente_id": sources.clients, "ciudad_id": sources.cities},
        schemas.REQUESTERS: {"sede_id": sources.sites},
        schemas.COURIERS: {"user_id": sources.persons},
        schemas.CITIES: {"departamento_id": sources.code_list(schemas.PROVINCE_LIST)},
    }
    return foreign_key_counts(
        {table: sources.table(table) for table in parents}, parents
    ).select(
        "child_table",
        "child_column",
        "total_rows",
        "null_rows",
        "orphan_rows",
        "orphan_ids",
    )


def source_reconciliation(
    spark: SparkSession, source: SourceLocation, *, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count each month's source events that are dropped, loaded, or loaded with missing values."""
    sources = open_sources(spark, source)
    event_date = col("fecha")
    time_of_day = col("hora")
    states_df = sources.code_list(schemas.STATE_LIST).select(
        col("id").alias("known_state")
    )
    event_counts_df = (
        sources.events.groupBy(
            "servicio_id",
            "estado_id",
            event_date,
            event_time(event_date, time_of_day).alias("time"),
            minute_of_day(time_of_day, whole_minutes_only=True).alias("minute"),
        )
        .count()
        .join(
            broadcast_if_small(states_df),
            col("estado_id") == col("known_state"),
            "left",
        )
    )

    def count_events_where(condition: Column, count: Column = col("count")) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    is_complete = col("estado_id").isNotNull() & col("time").isNotNull()
    is_outside_calendar = event_date.isNull() | ~event_date.between(
        calendar.first, calendar.last
    )
    measures = {
        "fact_rows": F.sum("count"),
        "without_date_key": count_events_where(is_outside_calendar),
        "without_time_key": count_events_where(col("minute").isNull()),
        "without_timestamp": count_events_where(col("time").isNull()),
        "without_state": count_events_where(col("known_state").isNull()),
        "resent_rows": count_events_where(is_complete, col("count") - 1),
    }
    has_service = col("id").isNotNull()
    monthly_df = (
        event_counts_df.groupBy("servicio_id", month_start(event_date).alias("period"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(sources.services.select("id"), col("servicio_id") == col("id"), "left")
        .groupBy("period")
        .agg(
            F.sum("fact_rows").alias("source_events"),
            count_events_where(~has_service, col("fact_rows")).alias("without_service"),
            *(
                count_events_where(has_service, col(name)).alias(name)
                for name in measures
            ),
        )
    )
    return monthly_df.withColumn("period", period_label(col("period")))
