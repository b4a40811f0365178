"""Service demand by month, weekday, hour and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    explode,
    hour,
    lag,
    lit,
    row_number,
    when,
)

from recadero.analytics.lifecycle import requests, with_origin_city
from recadero.domain import DAY_PARTS, REQUESTED, WEEKDAY_NAMES, Calendar
from recadero.functions.classify import day_part
from recadero.functions.temporal import month_label, month_name, weekday_name
from recadero.operators.joins import join_code_tables
from recadero.operators.reshape import fill_missing_days
from recadero.warehouse.model import EVENT_TIME, SERVICE_ID
from recadero.warehouse.star import StarSchema, StarLocation, open_star

DAYS_IN_52_WEEKS = 364


def services_by_month(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Count the services with any event in each month, in calendar order."""
    star = open_star(spark, source, calendar)
    return (
        _count_services(star, star.dated(star.events), "Ano", "Numero_Mes")
        .orderBy("Ano", "Numero_Mes")
        .select(
            "Ano",
            month_name(col("Numero_Mes")).alias("Nombre_Mes"),
            "Total_Servicios",
            month_label(col("Ano"), col("Numero_Mes")).alias("Mes_Ano"),
        )
    )


def requests_by_weekday(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Count the services requested on each weekday, Monday first."""
    star = open_star(spark, source, calendar)
    return (
        _count_services(
            star, star.dated(star.events_in(REQUESTED)), "Numero_Dia_Semana"
        )
        .orderBy("Numero_Dia_Semana")
        .select(
            weekday_name(col("Numero_Dia_Semana")).alias("Nombre_Dia_Semana"),
            "Total_Servicios",
        )
    )


def requests_by_hour(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count the services requested in each hour of the day, using the fact table's time key.

    With the default exact time match, only requests recorded on a whole minute have a time key.
    """
    star = open_star(spark, source)
    request_events = join_code_tables(star.events_in(REQUESTED), star.time)
    return _count_services(star, request_events, "Hora_Del_Dia").orderBy("Hora_Del_Dia")


def requests_by_day_part(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Count requested services for every weekday and day part, whether or not on a whole minute."""
    star = open_star(spark, source, calendar)
    group_cols = ["Numero_Dia_Semana", "Franja_Horaria"]
    request_events = (
        star.dated(star.events_in(REQUESTED))
        .withColumn("hour", hour(EVENT_TIME))
        .withColumn("Franja_Horaria", day_part(col("hour")))
    )
    all_combinations = spark.range(1, len(WEEKDAY_NAMES) + 1, numPartitions=1).select(
        col("id").cast("int"), explode(lit(list(DAY_PARTS))), lit(True)
    )
    return (
        star.per_service(request_events, by=group_cols)
        .unionByName(
            all_combinations.toDF(*group_cols, "is_listed"), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(
            count(SERVICE_ID).alias("Total_Servicios"),
            bool_or("is_listed").alias("is_listed"),
        )
        .filter("is_listed")
        .select(
            "Numero_Dia_Semana",
            weekday_name(col("Numero_Dia_Semana")).alias("Nombre_Dia_Semana"),
            "Franja_Horaria",
            "Total_Servicios",
        )
    )


def daily_demand_trend(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Return daily requests per city with a 7-day moving average and the count 52 weeks earlier."""
    city_window = Window.partitionBy("ciudad_id").orderBy("day")
    has_full_week = row_number().over(city_window) >= 7
    return daily_requests(open_star(spark, source, calendar)).withColumns(
        {
            "mean_7_days": when(
                has_full_week, avg("requests").over(city_window.rowsBetween(-6, 0))
            ),
            "requests_year_before": lag("requests", DAYS_IN_52_WEEKS).over(city_window),
        }
    )


def daily_requests(star: StarSchema) -> DataFrame:
    """Count ``requests`` on every calendar ``day`` for each origin ``ciudad_id`` that has any."""
    start_date = star.calendar.first
    end_date = star.calendar.last
    counts = (
        with_origin_city(star, requests(star, keys=["Sede_Origen_Key"]))
        .withColumn("day", col("requested_at").cast("date"))
        .filter(col("day").between(start_date, end_date))
        .groupBy("ciudad_id", "day")
        .agg(count("*").alias("requests"))
    )
    return fill_missing_days(
        counts, "ciudad_id", "day", "requests", start_date, end_date
    )


def _count_services(star: StarSchema, events: DataFrame, *group_cols: str) -> DataFrame:
    """Return the exact distinct service count for each non-null group as ``Total_Servicios``."""
    counts = star.count_services(events, *group_cols)
    total = when(col(group_cols[-1]).isNotNull(), col("count")).otherwise(0)
    return counts.select(*group_cols, total.alias("Total_Servicios")).filter(
        "Total_Servicios > 0"
    )
