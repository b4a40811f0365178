"""Builders for the nine dimension tables. Surrogate keys start at 1, in natural key order.

The ``*_members`` functions return a dimension's rows without surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    dayofmonth,
    format_string,
    lit,
    month,
    quarter,
    row_number,
    year,
)

from recadero import domain
from recadero.domain import Calendar
from recadero.functions.classify import day_part, urgency_class
from recadero.functions.temporal import (
    is_weekend,
    iso_weekday,
    month_name,
    weekday_name,
)
from recadero.operators.joins import salted_join, join_code_tables, join_lookups
from recadero.operators.keys import with_dense_key
from recadero.operators.picks import most_frequent, value_counts
from recadero.sources import schemas
from recadero.sources.operational import Sources
from recadero.warehouse import model
from recadero.warehouse.model import TableReader, build_key_map

MINUTES_PER_DAY = 24 * 60


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build the date dimension: one row per calendar day, with Spanish month and weekday names."""
    day = col("Fecha_Completa")
    days = spark.range(0, calendar.day_count, numPartitions=1).select(
        (col("id") + 1).alias("Fecha_Key"),
        date_add(lit(calendar.first), col("id").cast("int")).alias("Fecha_Completa"),
    )
    return days.withColumns(
        {
            "Ano": year(day),
            "Trimestre": quarter(day),
            "Numero_Mes": month(day),
            "Nombre_Mes": month_name(month(day)),
            "Numero_Dia_Mes": dayofmonth(day),
            "Numero_Dia_Semana": iso_weekday(day),
            "Nombre_Dia_Semana": weekday_name(iso_weekday(day)),
            "Es_Fin_Semana": is_weekend(day),
        }
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per minute of the day, with its time-of-day category."""
    hour = (col("id") / 60).cast("int")
    minute = (col("id") % 60).cast("int")
    return spark.range(0, MINUTES_PER_DAY, numPartitions=1).select(
        (col("id") + 1).alias("Hora_Key"),
        format_string("%02d:%02d:00", hour, minute).alias("Hora_Completa"),
        hour.alias("Hora_Del_Dia"),
        minute.alias("Minuto_De_La_Hora"),
        day_part(hour).alias("Franja_Horaria"),
    )


def client_members(sources: Sources) -> DataFrame:
    return sources.clients.select(
        col("cliente_id").alias("Cliente_ID_Operacional"),
        col("nombre").alias("Nombre_Cliente"),
        col("sector").alias("Industria_Cliente"),
    )


def build_client_dimension(sources: Sources) -> DataFrame:
    """Build the client dimension, including industry. Clients are not deduplicated by name."""
    return _assign_surrogate_keys(
        model.DIM_CLIENT, client_members(sources), sources.clients
    )


def geography_members(sources: Sources) -> DataFrame:
    provinces = sources.codes(schemas.PROVINCE_LIST, "departamento_id", "Departamento")
    return sources.cities.join(provinces, "departamento_id").select(
        col("ciudad_id").alias("Ciudad_ID_Operacional"),
        col("nombre").alias("Ciudad"),
        "Departamento",
        lit(domain.COUNTRY).alias("Pais"),
    )


def geography_dimension(sources: Sources) -> DataFrame:
    """Build the geography dimension from cities that have a matching province."""
    return _assign_surrogate_keys(
        model.DIM_GEOGRAPHY, geography_members(sources), sources.cities
    )


def site_members(sources: Sources) -> DataFrame:
    return sources.sites.select(
        col("sede_id").alias("Sede_ID_Operacional"),
        col("nombre").alias("Nombre_Sede"),
        "cliente_id",
        col("direccion").alias("Direccion_Sede"),
        "ciudad_id",
    )


def resolve_site_keys(sources: Sources, read: TableReader) -> DataFrame:
    """Look up each site's client key (null if unmatched) and geography key (-1 if unmatched)."""
    client_keys = build_key_map(read, model.DIM_CLIENT, "cliente_id")
    sites = join_lookups(
        site_members(sources), client_keys, spread_by="Sede_ID_Operacional"
    )
    return join_code_tables(
        sites, build_key_map(read, model.DIM_GEOGRAPHY, "ciudad_id")
    ).select(
        "Sede_ID_Operacional",
        "Nombre_Sede",
        "Cliente_Key",
        "Direccion_Sede",
        coalesce("Geografia_Key", lit(domain.UNKNOWN_KEY)).alias("Geografia_Key"),
    )


def build_site_dimension(sources: Sources, read: TableReader) -> DataFrame:
    """Build the site dimension by adding surrogate keys to the output of ``resolve_site_keys``."""
    return _assign_surrogate_keys(
        model.DIM_SITE, resolve_site_keys(sources, read), sources.sites
    )


def get_most_used_vehicles(sources: Sources) -> DataFrame:
    """Return each courier's most frequent vehicle type. Its name is null if the type is unknown."""
    vehicle_names = sources.codes(schemas.VEHICLE_LIST, "tipo_vehiculo_id", "vehicle")
    return (
        join_code_tables(
            value_counts(sources.services, "mensajero_id", "tipo_vehiculo_id"),
            vehicle_names,
        )
        .groupBy("mensajero_id")
        .agg(
            most_frequent("tipo_vehiculo_id").alias("tipo_vehiculo_id"),
            most_frequent("tipo_vehiculo_id", pick="vehicle").alias("vehicle"),
        )
    )


def courier_members(sources: Sources) -> DataFrame:
    persons = sources.persons.select(
        col("id").alias("user_id"),
        concat("first_name", lit(" "), "last_name").alias("Nombre_Mensajero"),
    )
    couriers = sources.couriers.withColumnRenamed("id", "mensajero_id")
    return (
        salted_join(couriers, persons, "user_id", spread_by="mensajero_id")
        .join(get_most_used_vehicles(sources), "mensajero_id", "left")
        .select(
            col("mensajero_id").alias("Mensajero_ID_Operacional"),
            "Nombre_Mensajero",
            coalesce("vehicle", lit(domain.NO_VEHICLE)).alias("Tipo_Vehiculo"),
        )
    )


def build_courier_dimension(sources: Sources) -> DataFrame:
    """Build the courier dimension (full name, most used vehicle) for couriers with a person record."""
    return _assign_surrogate_keys(
        model.DIM_COURIER, courier_members(sources), sources.couriers
    )


def urgency_members(sources: Sources) -> DataFrame:
    return build_urgency_dimension(sources).drop("Urgencia_Servicio_Key")


def build_urgency_dimension(sources: Sources) -> DataFrame:
    """Build the urgency dimension, classifying service levels as high, medium or low by keyword."""
    return sources.code_list(schemas.SERVICE_LEVEL_LIST).select(
        _position_in_list().alias("Urgencia_Servicio_Key"),
        col("id").alias("Urgencia_ID_Operacional"),
        col("nombre").alias("Descripcion_Urgencia"),
        urgency_class(col("nombre")).alias("Categoria_Urgencia"),
    )


def state_members(sources: Sources) -> DataFrame:
    return build_state_dimension(sources).drop(model.STATE_KEY)


def build_state_dimension(sources: Sources) -> DataFrame:
    """Build the state dimension. A state's operational id also defines its lifecycle order."""
    return sources.code_list(schemas.STATE_LIST).select(
        _position_in_list().alias(model.STATE_KEY),
        col("id").alias("Orden_Estado"),
        col("nombre").alias(model.STATE_NAME),
    )


def build_incident_dimension(sources: Sources) -> DataFrame:
    """Build the incident dimension: a default "no incident" row followed by the incident types."""
    no_incident = sources.spark.range(0, 1, numPartitions=1).select(
        lit(domain.NO_INCIDENT_KEY).cast("bigint").alias("Novedad_Key"),
        lit(domain.NO_INCIDENT_ID).cast("bigint").alias("Novedad_ID_Operacional"),
        lit(domain.NO_INCIDENT).alias("Descripcion_Novedad"),
        lit(domain.NO_INCIDENT_CATEGORY).alias("Categoria_Novedad"),
    )
    incident_types = sources.code_list(schemas.INCIDENT_TYPE_LIST).select(
        _position_in_list() + domain.NO_INCIDENT_KEY,
        "id",
        "nombre",
        lit(domain.INCIDENT_CATEGORY),
    )
    return no_incident.union(incident_types)


def _position_in_list() -> Column:
    return row_number().over(Window.partitionBy("lista").orderBy("id")).cast("bigint")


def _assign_surrogate_keys(
    dimension: str, members: DataFrame, source: DataFrame
) -> DataFrame:
    """Add surrogate keys to ``members``, whose ids are a subset of ``source``'s first column."""
    surrogate_key, natural_key = model.DIMENSION_KEYS[dimension]
    source_ids = source.withColumnRenamed(source.columns[0], natural_key)
    return with_dense_key(members, surrogate_key, natural_key, like=source_ids)
