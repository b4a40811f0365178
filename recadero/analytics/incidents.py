"""Incident frequency, affected clients and impact on delivery time.

The fact table only stores each service's latest incident, so analyses of individual reports read
the operational tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from recadero.analytics.lifecycle import delivery_duration_micros, phase_durations
from recadero.domain import ASSIGNED, PICKED_UP
from recadero.functions.temporal import micros_to_hours, hours_between
from recadero.operators.asof import as_of_join
from recadero.operators.joins import salted_join, join_code_tables
from recadero.operators.picks import most_frequent, value_counts
from recadero.operators.reshape import grand_total
from recadero.session import materialize
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, open_sources
from recadero.warehouse.model import (
    EVENT_TIME,
    FACT_KEY,
    SERVICE_ID,
    STATE_KEY,
    STATE_NAME,
)
from recadero.warehouse.star import LiveStarSchema, StarSchema, StarLocation, open_star


def incident_frequency(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count fact rows by incident description, most frequent first.

    This counts events, not incident reports. Each event is attributed to its service's latest
    incident.
    """
    counts = _events_per_description(open_star(spark, source))
    return counts.orderBy(
        desc("Total_Ocurrencias"), asc_nulls_last("Descripcion_Novedad")
    )


def incident_share(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return each incident description's percentage of all fact rows."""
    counts = _events_per_description(open_star(spark, source))
    percentage = (
        100.0 * col("Total_Ocurrencias") / grand_total(counts, "Total_Ocurrencias")
    )
    return counts.withColumn("Porcentaje", percentage)


def incident_state_as_of(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find the state that a service was in when each of its incidents was reported."""
    sources = open_sources(spark, source)
    star = LiveStarSchema(sources)
    incidents = sources.incidents.withColumnRenamed("servicio_id", SERVICE_ID)
    dated_incidents = incidents.dropna(subset="fecha_novedad")
    reports = salted_join(
        dated_incidents.distinct(),
        sources.services.select(col("id").alias(SERVICE_ID)),
        SERVICE_ID,
        spread_by="fecha_novedad",
        like=dated_incidents.select(SERVICE_ID),
    )
    event_cols = [FACT_KEY, STATE_KEY, EVENT_TIME]
    matched = as_of_join(
        materialize(reports),
        star.events_in(),
        SERVICE_ID,
        "fecha_novedad",
        EVENT_TIME,
        event_cols,
        ties=[STATE_KEY, FACT_KEY],
    )
    has_event_time = col(EVENT_TIME).isNotNull()
    return join_code_tables(matched, star.state).select(
        col(SERVICE_ID).alias("servicio_id"),
        "tipo_novedad_id",
        "fecha_novedad",
        when(has_event_time, col(FACT_KEY)).alias("event_id"),
        when(has_event_time, col(STATE_NAME)).alias("state_name"),
        hours_between(col(EVENT_TIME), col("fecha_novedad")).alias("hours_since_event"),
    )


def incident_delay_impact(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count reports per incident type and compare its mean delivery time with the baseline.

    The baseline is the mean delivery time of services without any incident.
    """
    sources = open_sources(spark, source)
    star = LiveStarSchema(sources)
    report_counts = sources.incidents.groupBy(
        col("servicio_id").alias(SERVICE_ID), "tipo_novedad_id"
    ).agg(count_distinct(struct("fecha_novedad")).alias("reports"))
    stats_by_type = materialize(
        star.per_service(
            star.events_with_state(), delivery_duration_micros().alias("micros")
        )
        .join(report_counts, SERVICE_ID, "left")
        .groupBy("tipo_novedad_id", col("reports").isNull().alias("is_baseline"))
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("services"),
            micros_to_hours(avg("micros")).alias("mean_hours"),
        )
    )
    return (
        sources.codes(schemas.INCIDENT_TYPE_LIST, "tipo_novedad_id", "description")
        .join(stats_by_type.drop("is_baseline"), "tipo_novedad_id", "left")
        .fillna(0, ["reports", "services"])
        .withColumn(
            "baseline_hours",
            stats_by_type.filter("is_baseline").select("mean_hours").scalar(),
        )
        .withColumn("slowdown", try_divide("mean_hours", "baseline_hours"))
    )


def client_friction(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute each client's incident rate, most frequent incident type and mean time to pickup."""
    sources = open_sources(spark, source)
    star = LiveStarSchema(sources)
    services = star.active_services("Cliente_Key")
    incident_rates = (
        with_incident_flag(services, sources.incidents)
        .groupBy("Cliente_Key")
        .agg(
            count("*").alias("services"),
            avg(col("had_incident").cast("int")).alias("incident_rate"),
        )
    )
    incidents = sources.incidents.select(
        col("servicio_id").alias(SERVICE_ID), "tipo_novedad_id"
    )
    top_incident_types = (
        value_counts(
            services.join(incidents.distinct(), SERVICE_ID),
            "Cliente_Key",
            "tipo_novedad_id",
        )
        .groupBy("Cliente_Key")
        .agg(most_frequent("tipo_novedad_id").alias("top_incident_type_id"))
    )
    pickup_times = (
        phase_durations(star, keys=["Cliente_Key"])
        .filter((col("from_state") == ASSIGNED) & (col("to_state") == PICKED_UP))
        .groupBy("Cliente_Key")
        .agg(micros_to_hours(avg("micros")).alias("mean_pickup_hours"))
    )
    return (
        star.client.select(
            "Cliente_Key", col("Cliente_ID_Operacional").alias("cliente_id")
        )
        .join(incident_rates, "Cliente_Key")
        .join(top_incident_types, "Cliente_Key", "left")
        .join(pickup_times, "Cliente_Key", "left")
        .drop("Cliente_Key")
    )


def with_incident_flag(services: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``had_incident``, true if the service has any incident row regardless of type or date."""
    affected_ids = incidents.select(col("servicio_id").alias(SERVICE_ID)).distinct()
    flagged = services.join(
        affected_ids.withColumn("had_incident", lit(True)), SERVICE_ID, "left"
    )
    return flagged.fillna({"had_incident": False})


def _events_per_description(star: StarSchema) -> DataFrame:
    services = star.per_service(
        star.events, count("*").alias("events"), keys=["Novedad_Key"]
    )
    return (
        join_code_tables(services, star.incident)
        .groupBy("Descripcion_Novedad")
        .agg(F.sum("events").alias("Total_Ocurrencias"))
    )
