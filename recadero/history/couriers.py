"""SCD type 2 history of each courier's most used vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from recadero.analytics.lifecycle import requests
from recadero.domain import NO_VEHICLE
from recadero.functions.temporal import month_start
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.targets import Target, overwrite_table
from recadero.warehouse.star import LiveStarSchema

COURIER_HISTORY = "courier_history"


def scd2_courier_history(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Store the SCD type 2 history of each courier's most used vehicle as of each month end."""
    versions = build_vehicle_versions(open_sources(spark, source))
    return overwrite_table(spark, target, COURIER_HISTORY, versions)


def build_vehicle_versions(sources: Sources) -> DataFrame:
    """Build one row per courier and run of months with the same most used vehicle to date.

    Running counts never decrease, so the top vehicle at month end has the highest count seen so far
    and no month needs recomputing. The windows hold one row per courier, month and vehicle.
    """
    star = LiveStarSchema(sources)
    courier_ids = star.courier.select(
        col("Mensajero_ID_Operacional").alias("mensajero_id")
    )
    monthly_counts = (
        requests(star, keys=["mensajero_id", "tipo_vehiculo_id"])
        .dropna(subset="tipo_vehiculo_id")
        .withColumn("month", month_start(col("requested_at")))
        .groupBy("mensajero_id", "tipo_vehiculo_id", "month")
        .count()
        .join(courier_ids, "mensajero_id")
    )
    vehicle_window = Window.partitionBy("mensajero_id", "tipo_vehiculo_id").orderBy(
        "month"
    )
    courier_window = Window.partitionBy("mensajero_id").orderBy("month")
    sort_key = struct(
        (-F.sum("count").over(vehicle_window)).alias("behind"), "tipo_vehiculo_id"
    )
    top_vehicles = (
        monthly_counts.repartition("mensajero_id")
        .withColumn("standing", sort_key)
        .withColumn("leader", F.min("standing").over(courier_window))
        .select("mensajero_id", "month", "leader.tipo_vehiculo_id")
    )
    # All rows in a month share the same top vehicle, so only the first can differ from its lag.
    changes = top_vehicles.withColumn(
        "before", lag("tipo_vehiculo_id").over(courier_window)
    ).filter(~col("tipo_vehiculo_id").eqNullSafe(col("before")))
    vehicle_names = sources.codes(schemas.VEHICLE_LIST, "tipo_vehiculo_id", "vehicle")
    valid_to = add_months(lead("month").over(courier_window), 1)
    return changes.join(vehicle_names, "tipo_vehiculo_id", "left").select(
        "mensajero_id",
        row_number().over(courier_window).alias("version"),
        "tipo_vehiculo_id",
        coalesce("vehicle", lit(NO_VEHICLE)).alias("Tipo_Vehiculo"),
        add_months("month", 1).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
