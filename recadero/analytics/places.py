"""Geographic analytics: routes between cities, city activity and hub ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    when,
)

from recadero.analytics.lifecycle import last_event_time
from recadero.domain import FINISHED, MAX_DELIVERY_HOURS
from recadero.functions.temporal import micros_to_hours, micros_between, within_hours
from recadero.operators.graph import page_rank
from recadero.operators.reshape import top_n
from recadero.warehouse.model import EVENT_TIME, STATE_NAME
from recadero.warehouse.star import StarSchema, StarLocation, open_star

_ROUTE_KEYS = ("Sede_Origen_Key", "Geografia_Destino_Key")


def top_routes(
    spark: SparkSession, source: StarLocation, *, limit: int = 20
) -> DataFrame:
    """Rank the most used routes from an origin city to a destination city."""
    star = open_star(spark, source)
    routes = _join_route_cities(star, _count_services_by_route(star))
    return top_n(routes, "services", limit, "origin_city_id", "destination_city_id")


def route_delivery_times(
    spark: SparkSession, source: StarLocation, *, max_hours: float = MAX_DELIVERY_HOURS
) -> DataFrame:
    """Compute the finished service count and the mean and maximum delivery time per route.

    ``deliveries`` counts every finished service, of which ``untimed`` have no valid closing time
    and ``outliers`` took ``max_hours`` or more. Outliers are excluded from the mean only.
    """
    star = open_star(spark, source)
    services = star.per_service(
        star.events_in(),
        bool_or(col(STATE_NAME) == FINISHED).alias("is_finished"),
        micros_between(F.min(EVENT_TIME), last_event_time(FINISHED)).alias("micros"),
        keys=_ROUTE_KEYS,
    )
    is_within_limit = within_hours(col("micros"), max_hours)
    routes = _group_by_route(star, services.filter("is_finished")).agg(
        count("*").alias("deliveries"),
        count_if(col("micros").isNull()).alias("untimed"),
        count_if(~is_within_limit).alias("outliers"),
        micros_to_hours(avg(when(is_within_limit, col("micros")))).alias("mean_hours"),
        micros_to_hours(F.max("micros")).alias("longest_hours"),
    )
    return _join_route_cities(star, routes)


def city_activity(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count outbound and inbound services per city; the total counts intra-city trips once."""
    star = open_star(spark, source)
    city = col("Geografia_Key")
    services = col("services")
    endpoints = _count_services_by_route(star).withColumn(
        "Geografia_Key", explode(array_distinct(array("origin", "destination")))
    )
    totals = endpoints.groupBy(city).agg(
        F.sum(when(col("origin") == city, services).otherwise(0)).alias("services_out"),
        F.sum(when(col("destination") == city, services).otherwise(0)).alias(
            "services_in"
        ),
        F.sum(services).alias("services_total"),
    )
    cities = star.geography.select(
        city, col("Ciudad_ID_Operacional").alias("ciudad_id"), "Ciudad", "Departamento"
    )
    return cities.join(totals, "Geografia_Key").drop("Geografia_Key")


def city_hub_rank(
    spark: SparkSession, source: StarLocation, *, damping: float = 0.85
) -> DataFrame:
    """Score cities as hubs using PageRank over inter-city routes, weighted by service count."""
    star = open_star(spark, source)
    edges = (
        _join_route_cities(star, _count_services_by_route(star))
        .select("origin_city_id", "destination_city_id", "services")
        .toDF("source", "target", "weight")
        .filter(col("source") != col("target"))
    )
    return page_rank(edges, damping).toDF("ciudad_id", "hub_score")


def _group_by_route(star: StarSchema, services: DataFrame) -> GroupedData:
    """Group services by ``origin`` and ``destination`` geography key, including unknown keys."""
    sites = star.site.select("Sede_Key", "Geografia_Key").toDF(
        "Sede_Origen_Key", "origin"
    )
    with_origin = star.lookup(services, sites, "left")
    return with_origin.groupBy(
        "origin", col("Geografia_Destino_Key").alias("destination")
    )


def _count_services_by_route(star: StarSchema) -> DataFrame:
    return _group_by_route(star, star.active_services(*_ROUTE_KEYS)).agg(
        count("*").alias("services")
    )


def _join_route_cities(star: StarSchema, routes: DataFrame) -> DataFrame:
    """Replace both route keys with city IDs and names, using geography as a role-playing dimension."""
    cities = star.geography.select("Geografia_Key", "Ciudad_ID_Operacional", "Ciudad")
    for role in ("destination", "origin"):
        routes = (
            cities.toDF(role, f"{role}_city_id", f"{role}_city")
            .join(routes, role)
            .drop(role)
        )
    return routes
