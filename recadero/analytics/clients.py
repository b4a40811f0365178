"""Service usage and retention by client, site and industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    months_between,
)

from recadero.analytics.lifecycle import requests
from recadero.functions.temporal import month_start
from recadero.operators.joins import salted_join
from recadero.operators.picks import top_n_per_group
from recadero.operators.reshape import top_n
from recadero.operators.sizing import broadcast_if_small
from recadero.warehouse.star import StarSchema, StarLocation, open_star


def top_sites(
    spark: SparkSession, source: StarLocation, *, limit: int = 20
) -> DataFrame:
    """Return the top sites by service count, grouped by client name and site name."""
    totals = (
        _services_per_site(open_star(spark, source))
        .groupBy("Nombre_Cliente", "Nombre_Sede")
        .agg(F.sum("Total_Servicios").alias("Total_Servicios"))
    )
    return top_n(
        totals, "Total_Servicios", limit, "Nombre_Cliente", "Nombre_Sede"
    ).withColumn(
        "Sede_Cliente", concat("Nombre_Sede", lit(" ("), "Nombre_Cliente", lit(")"))
    )


def top_sites_per_client(
    spark: SparkSession, source: StarLocation, *, limit: int = 3
) -> DataFrame:
    """Return each client's top sites by service count."""
    sites = _services_per_site(open_star(spark, source))
    order_by = [desc("Total_Servicios"), asc("sede_id")]
    return top_n_per_group(sites, ["cliente_id"], order_by, limit, "site_rank")


def client_coverage(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count all clients, clients with services and clients without services."""
    star = open_star(spark, source)
    service_counts = star.active_services("Cliente_Key").groupBy("Cliente_Key").count()
    return star.client.join(service_counts, "Cliente_Key", "left").agg(
        count("*").alias("total_clients"),
        count("count").alias("clients_with_services"),
        count_if(col("count").isNull()).alias("clients_without_services"),
    )


def segment_usage(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count clients and services by industry and urgency category."""
    star = open_star(spark, source)
    return (
        star.active_services("Cliente_Key", "Urgencia_Servicio_Key")
        .join(broadcast_if_small(star.urgency), "Urgencia_Servicio_Key")
        .groupBy("Cliente_Key", "Categoria_Urgencia")
        .count()
        .join(star.client, "Cliente_Key")
        .groupBy("Industria_Cliente", "Categoria_Urgencia")
        .agg(count("*").alias("clients"), F.sum("count").alias("services"))
    )


def client_retention_cohorts(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Compute monthly client retention, with cohorts defined by the month of the first request."""
    star = open_star(spark, source)
    client_months = (
        requests(star, keys=["Cliente_Key"])
        .select("Cliente_Key", month_start(col("requested_at")).alias("month"))
        .distinct()
        .join(star.client.select("Cliente_Key"), "Cliente_Key")
    )
    cohorts = (
        client_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("Cliente_Key"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_clients"))
    )
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_clients"),
        "active_clients",
        (col("active_clients") / cohort_size).alias("retention"),
    )


def _services_per_site(star: StarSchema) -> DataFrame:
    """Count services per site with a known owner, which may differ from the paying client."""
    counts = (
        star.active_services("Sede_Origen_Key")
        .groupBy(col("Sede_Origen_Key").alias("Sede_Key"))
        .agg(count("*").alias("Total_Servicios"))
    )
    client_sites = salted_join(
        counts.join(star.site, "Sede_Key"),
        star.client,
        "Cliente_Key",
        spread_by="Sede_Key",
        like=star.site.select("Cliente_Key"),
    )
    return client_sites.select(
        col("Cliente_ID_Operacional").alias("cliente_id"),
        "Nombre_Cliente",
        col("Sede_ID_Operacional").alias("sede_id"),
        "Nombre_Sede",
        "Total_Servicios",
    )
