"""Courier workload, activity by hour and performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    row_number,
    sequence,
)

from recadero.analytics.incidents import with_incident_flag
from recadero.analytics.lifecycle import delivery_duration_micros, first_event_time
from recadero.domain import ASSIGNED, DELIVERED, FINISHED, REQUESTED
from recadero.functions.sets import bitset_contains, bitset_agg
from recadero.functions.temporal import micros_to_hours
from recadero.operators.joins import join_code_tables
from recadero.operators.picks import value_counts
from recadero.operators.quantiles import median, with_value_ranks
from recadero.operators.reshape import top_n, with_count_rank
from recadero.operators.spans import compute_overlap_stats
from recadero.session import materialize
from recadero.sources.operational import SourceLocation, open_sources
from recadero.sources.schemas import VEHICLE_LIST
from recadero.warehouse.model import EVENT_TIME, SERVICE_ID, STATE_NAME
from recadero.warehouse.star import LiveStarSchema, StarSchema, StarLocation, open_star

COURIER_KEY_COL = "Mensajero_Key"


def top_couriers(
    spark: SparkSession, source: StarLocation, *, limit: int = 15
) -> DataFrame:
    """Return the top courier names by service count, including unfinished services."""
    star = open_star(spark, source)
    totals = (
        star.active_services(COURIER_KEY_COL)
        .groupBy(COURIER_KEY_COL)
        .count()
        .join(star.courier, COURIER_KEY_COL)
        .groupBy("Nombre_Mensajero")
        .agg(F.sum("count").alias("Total_Servicios_Prestados"))
    )
    return top_n(totals, "Total_Servicios_Prestados", limit, "Nombre_Mensajero")


def courier_busy_hours(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count the couriers and services with a non-request event in each hour of the day."""
    star = open_star(spark, source)
    courier_events = star.events_in().filter(col(STATE_NAME) != REQUESTED)
    services = star.per_service(
        courier_events,
        bitset_agg(hour(EVENT_TIME)).alias("hours"),
        keys=[COURIER_KEY_COL],
    )
    return (
        services.withColumn("Hora_Del_Dia", explode(sequence(lit(0), lit(23))))
        .filter(bitset_contains(col("hours"), col("Hora_Del_Dia")))
        .groupBy("Hora_Del_Dia", COURIER_KEY_COL)
        .agg(count("*").alias("services"))
        .join(_courier_ids(star), COURIER_KEY_COL, "left")
        .groupBy("Hora_Del_Dia")
        .agg(
            count("mensajero_id").alias("couriers"), F.sum("services").alias("services")
        )
    )


def courier_peak_load(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Compute each courier's peak number of concurrent services and total busy time.

    A courier is busy with a service from its first assignment until its first delivery.
    """
    star = open_star(spark, source)
    intervals = star.per_service(
        star.events_in(ASSIGNED, DELIVERED),
        first_event_time(ASSIGNED).alias("start"),
        first_event_time(DELIVERED).alias("end"),
        keys=[COURIER_KEY_COL],
    ).filter(col(COURIER_KEY_COL).isNotNull() & (col("start") < col("end")))
    overlap_stats = compute_overlap_stats(
        materialize(intervals), COURIER_KEY_COL, SERVICE_ID, "start", "end"
    )
    return overlap_stats.join(_courier_ids(star), COURIER_KEY_COL).select(
        "mensajero_id",
        col("spans").alias("services"),
        col("peak").alias("peak_services"),
        "peak_at",
        micros_to_hours(col("covered_micros")).alias("busy_hours"),
    )


def courier_scorecard(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute volume, completion, incident and delivery time metrics for every courier."""
    sources = open_sources(spark, source)
    star = LiveStarSchema(sources)
    services = star.per_service(
        star.events_with_state(),
        bool_or(col(STATE_NAME) == FINISHED).alias("is_finished"),
        delivery_duration_micros().alias("micros"),
        keys=[COURIER_KEY_COL],
    ).dropna(subset=COURIER_KEY_COL)
    services = materialize(with_incident_flag(services, sources.incidents))
    count_exprs = {
        "services": count("*"),
        "finished": count_if("is_finished"),
        "with_incident": count_if("had_incident"),
    }
    metrics = (
        with_value_ranks(services, [COURIER_KEY_COL], "micros", SERVICE_ID)
        .groupBy(COURIER_KEY_COL)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            micros_to_hours(avg("micros")).alias("mean_hours"),
            micros_to_hours(median("micros")).alias("median_hours"),
        )
    )
    scorecards = (
        _courier_ids(star)
        .join(metrics, COURIER_KEY_COL, "left")
        .fillna(0, list(count_exprs))
        .drop(COURIER_KEY_COL)
    )
    return with_count_rank(materialize(scorecards), "services", "volume_rank")


def courier_vehicle_usage(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Rank each courier's vehicle types by usage, with each type's share of their services."""
    sources = open_sources(spark, source)
    usage_counts = value_counts(sources.services, "mensajero_id", "tipo_vehiculo_id")
    vehicle_types = sources.codes(VEHICLE_LIST, "tipo_vehiculo_id", "vehicle")
    courier_window = Window.partitionBy("mensajero_id")
    service_count = col("count")
    rank = row_number().over(
        courier_window.orderBy(service_count.desc(), "tipo_vehiculo_id")
    )
    return join_code_tables(
        usage_counts.join(_courier_ids(LiveStarSchema(sources)), "mensajero_id"),
        vehicle_types,
    ).select(
        "mensajero_id",
        "tipo_vehiculo_id",
        "vehicle",
        service_count.alias("services"),
        (service_count / F.sum(service_count).over(courier_window)).alias("share"),
        rank.alias("vehicle_rank"),
    )


def _courier_ids(star: StarSchema) -> DataFrame:
    return star.courier.select(
        COURIER_KEY_COL, col("Mensajero_ID_Operacional").alias("mensajero_id")
    )
