"""Persisted summary tables that answer common queries without rescanning the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from recadero.analytics.lifecycle import first_event_time
from recadero.domain import MAIN_FLOW, Calendar
from recadero.sources.targets import Target, overwrite_table
from recadero.warehouse.model import SERVICE_ID
from recadero.warehouse.star import StarSchema, StarLocation, open_star

SNAPSHOT = "service_snapshot"
DAILY_SKETCHES = "daily_sketches"

# Snapshot column names, one for each state in MAIN_FLOW.
MILESTONES = (
    "requested_at",
    "assigned_at",
    "picked_up_at",
    "delivered_at",
    "closed_at",
)

# HyperLogLog sketches with 2 ** 14 buckets: at most 16 kB each, with a standard error of 0.8%.
SKETCH_BITS = 14
PERIOD_LEVELS = ("month", "quarter", "year")


def accumulating_snapshot(
    spark: SparkSession, source: StarLocation, target: Target = None
) -> DataFrame:
    """Write one row per service with the time it first reached each main-flow state."""
    star = open_star(spark, source)
    milestones = (
        first_event_time(state).alias(name)
        for state, name in zip(MAIN_FLOW, MILESTONES)
    )
    event_count = count("*").alias("event_count")
    snapshot_df = star.per_service(star.events_with_state(), *milestones, event_count)
    return overwrite_table(spark, target, SNAPSHOT, snapshot_df)


def approx_period_counts(
    spark: SparkSession,
    source: StarLocation,
    target: Target = None,
    *,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Estimate distinct services and clients per month, quarter and year from daily sketches.

    Exact distinct counts are not additive across days, but the stored sketches can be merged.
    """
    sketches_df = build_daily_sketches(open_star(spark, source, calendar))
    return rollup_sketches(overwrite_table(spark, target, DAILY_SKETCHES, sketches_df))


def build_daily_sketches(star: StarSchema) -> DataFrame:
    """Return each day's event count and HLL sketches of its services and known clients."""
    service_days_df = star.per_service(
        star.dated(star.events),
        count("*").alias("events"),
        by=[col("Fecha_Completa").alias("day")],
        keys=["Cliente_Key"],
    )
    clients_df = star.client.select("Cliente_Key", "Cliente_ID_Operacional")
    return (
        star.lookup(service_days_df, clients_df, "left")
        .groupBy("day")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_agg(SERVICE_ID, SKETCH_BITS).alias("services"),
            hll_sketch_agg("Cliente_ID_Operacional", SKETCH_BITS).alias("clients"),
        )
    )


def rollup_sketches(sketches_df: DataFrame) -> DataFrame:
    """Roll up the output of ``build_daily_sketches`` by month, quarter and year."""
    return (
        sketches_df.withColumn("time_level", explode(lit(list(PERIOD_LEVELS))))
        .groupBy(
            "time_level",
            call_function("trunc", col("day"), col("time_level")).alias("period_start"),
        )
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("services")).alias("approx_services"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("approx_clients"),
        )
    )
