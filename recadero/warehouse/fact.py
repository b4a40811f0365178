"""Builders for the transaction fact table, whose grain is one row per service state change.

Six of its nine foreign keys depend on the service rather than the event. They are resolved once per
service and replicated to each event id range that references the service. As a result the events,
by far the largest table, are shuffled only once, before the service columns are joined on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_first,
    lit,
    when,
    zeroifnull,
)

from recadero.domain import NO_INCIDENT_KEY, UNKNOWN_KEY
from recadero.functions.temporal import event_time, minute_of_day
from recadero.operators.footprint import RangeFilter
from recadero.operators.idsets import has_duplicate_ids, find_missing_ids
from recadero.operators.joins import (
    salted_join,
    join_code_tables,
    join_key_maps,
    join_lookups,
)
from recadero.operators.keys import RANGE_ID, IdRanges
from recadero.operators.picks import first_per_group
from recadero.operators.sizing import (
    TableProfile,
    ids_fit_broadcast_hint,
    is_auto_broadcastable,
)
from recadero.session import materialize, run_concurrently
from recadero.sources import schemas
from recadero.sources.operational import Sources
from recadero.warehouse import model
from recadero.warehouse.model import (
    EVENT_ID,
    FACT_COLUMNS,
    FACT_KEY,
    TableReader,
    TimeMatch,
    build_key_map,
)


def count_linked(events: DataFrame, services: DataFrame, *group_cols: str) -> DataFrame:
    """Count events that have a matching service, grouped by ``group_cols``, as column ``count``."""
    return (
        events.groupBy("servicio_id", *group_cols)
        .count()
        .join(services.select(col("id").alias("servicio_id")), "servicio_id")
        .groupBy(*group_cols)
        .agg(zeroifnull(F.sum("count")).alias("count"))
    )


def get_latest_incidents(incidents: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the latest incident for each service.

    A null timestamp ranks as the latest. Ties are broken by type, then ``tiebreakers``, ascending.
    """
    sort_order = [
        desc_nulls_first("fecha_novedad"),
        asc_nulls_last("tipo_novedad_id"),
        *tiebreakers,
    ]
    return first_per_group(
        incidents.dropna(subset="servicio_id"), ["servicio_id"], sort_order
    )


def with_incident_key(df: DataFrame, incident_dimension: DataFrame) -> DataFrame:
    """Replace ``tipo_novedad_id`` with ``Novedad_Key``; null or unknown types map to "no incident"."""
    incident_keys = incident_dimension.filter(
        col("Novedad_Key") != NO_INCIDENT_KEY
    ).select(col("Novedad_ID_Operacional").alias("tipo_novedad_id"), "Novedad_Key")
    return (
        join_code_tables(df, incident_keys)
        .drop("tipo_novedad_id")
        .fillna({"Novedad_Key": NO_INCIDENT_KEY})
    )


def enrich_events(sources: Sources) -> DataFrame:
    """Join events to their service's header, origin, destination and latest incident.

    Events without a matching service are dropped.
    """
    latest_incidents = get_latest_incidents(sources.incidents).select(
        "servicio_id", "tipo_novedad_id"
    )
    services = join_lookups(
        sources.services.withColumnRenamed("id", "servicio_id").join(
            latest_incidents, "servicio_id", "left"
        ),
        sources.requesters.withColumnRenamed("id", "usuario_id"),
        sources.destinations.withColumnRenamed("id", "destino_id"),
        spread_by="servicio_id",
        like=sources.services,
    )
    return salted_join(sources.events, services, "servicio_id", spread_by="id").select(
        col("id").alias(EVENT_ID),
        col("servicio_id").alias(model.SERVICE_ID),
        "estado_id",
        "fecha",
        "hora",
        "cliente_id",
        "mensajero_id",
        "tipo_servicio_id",
        col("sede_id").alias("Sede_Origen_ID"),
        col("ciudad_id").alias("Geografia_Destino_ID"),
        col("direccion").alias("Direccion_Destino"),
        col("tipo_novedad_id").alias("Tipo_Novedad_ID"),
    )


def resolve_service_keys(
    sources: Sources, read: TableReader, ranges: IdRanges | None = None
) -> DataFrame:
    """Return the service-level fact columns, keyed by ``servicio_id``.

    If event id ``ranges`` are given, each service has one row per ``RANGE_ID`` that references it.
    """
    foreign_keys = ["usuario_id", "cliente_id", "mensajero_id", "destino_id"]
    profile = TableProfile(sources.services.select(foreign_keys))
    origins = join_lookups(
        sources.requesters.withColumnRenamed("id", "usuario_id"),
        build_key_map(read, model.DIM_SITE, "sede_id", "Sede_Origen_Key"),
        spread_by="usuario_id",
    )
    services = join_lookups(
        sources.services.withColumnRenamed("id", "servicio_id"),
        origins.select("usuario_id", "Sede_Origen_Key"),
        spread_by="servicio_id",
        like=profile,
    )
    services = join_key_maps(
        services,
        build_key_map(read, model.DIM_CLIENT, "cliente_id"),
        build_key_map(read, model.DIM_COURIER, "mensajero_id"),
        spread_by="servicio_id",
        like=profile,
    )
    if ranges is not None:
        services = services.join(
            ranges.references(sources.events, "servicio_id"), "servicio_id"
        )
    # Join destinations last so the wide address column goes through as few shuffles as possible.
    services = join_lookups(
        services.join(get_latest_incidents(sources.incidents), "servicio_id", "left"),
        sources.destinations.toDF("destino_id", "ciudad_id", "Direccion_Destino"),
        spread_by="servicio_id",
        like=profile,
    )
    services = join_code_tables(
        with_incident_key(services, read(model.DIM_INCIDENT)),
        build_key_map(read, model.DIM_URGENCY, "tipo_servicio_id"),
        build_key_map(read, model.DIM_GEOGRAPHY, "ciudad_id", "Geografia_Destino_Key"),
    )
    service_cols = [
        column for column in (RANGE_ID, *FACT_COLUMNS) if column in services.columns
    ]
    return services.select("servicio_id", *service_cols).fillna(
        {"Mensajero_Key": UNKNOWN_KEY, "Urgencia_Servicio_Key": UNKNOWN_KEY}
    )


def filter_sources_for_batch(sources: Sources, events: DataFrame) -> Sources:
    """Prune ``sources`` to a batch of ``events`` so that lookup cost scales with the batch size."""
    service_ids = events.select(col("servicio_id").alias("id"))
    service_filter = RangeFilter.of_ids(service_ids, "id")
    services = sources.services
    if not is_auto_broadcastable(services):
        pruned_services = service_filter.prune(services, "id")
        services = materialize(
            pruned_services.join(service_ids.distinct(), "id", "left_semi")
        )
    destination_filter = RangeFilter.of_ids(services, "destino_id")
    return sources.with_tables(
        {
            schemas.EVENTS: events,
            schemas.SERVICES: services,
            schemas.INCIDENTS: service_filter.prune(sources.incidents, "servicio_id"),
            schemas.DESTINATIONS: destination_filter.prune(sources.destinations, "id"),
        }
    )


def fact_rows(
    sources: Sources,
    read: TableReader,
    time_match: TimeMatch = TimeMatch.EXACT,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows for events with a matching service, keyed and range-partitioned by event id.

    If ``keyed`` provides the same events with a ``FACT_KEY`` column, that key is returned instead.
    """
    events, key_col = (sources.events, EVENT_ID) if keyed is None else (keyed, FACT_KEY)
    profile = TableProfile(events.select("id", "servicio_id"))
    fact_df = _with_service_columns(
        events, sources, read, IdRanges("id", profile.cuts("id")), profile
    )
    return _with_event_columns(fact_df, read, time_match).select(key_col, *FACT_COLUMNS)


@dataclass(frozen=True)
class KeyedFact:
    """Fact ``rows`` with a dense surrogate key, plus the id ``ranges`` and ``sizes`` used to assign it.

    The rows also include the event id, and the event date when it falls outside the calendar.
    """

    rows: DataFrame
    ranges: IdRanges
    sizes: dict[int, int]


def build_keyed_fact(
    sources: Sources,
    read: TableReader,
    time_match: TimeMatch = TimeMatch.EXACT,
    key_offset: int = 0,
) -> KeyedFact:
    """Build the fact rows with surrogate keys starting at ``key_offset + 1``, in event id order."""
    events = sources.events
    profile = TableProfile(events.select("id", "servicio_id"))
    ranges = IdRanges("id", profile.cuts("id"))
    fact_df, range_sizes = run_concurrently(
        sources.spark,
        partial(_with_service_columns, events, sources, read, ranges, profile),
        partial(linked_per_range, events, sources.services, ranges),
    )
    fact_df = _with_event_columns(
        ranges.number_dealt(fact_df, FACT_KEY, range_sizes, key_offset),
        read,
        time_match,
    )
    unmatched_date = when(col("Fecha_Key").isNull(), col("fecha")).alias(
        model.OUT_OF_CALENDAR_DATE
    )
    return KeyedFact(
        fact_df.select(EVENT_ID, FACT_KEY, *FACT_COLUMNS, unmatched_date),
        ranges,
        range_sizes,
    )


def build_fact_table(
    sources: Sources, read: TableReader, time_match: TimeMatch = TimeMatch.EXACT
) -> DataFrame:
    """Build the fact table in its storage layout.

    Rows are clustered by service within each file so that service-level columns compress well. In
    event order, a service's rows would be spread further apart as event volume grows.
    """
    fact_df = build_keyed_fact(sources, read, time_match).rows.drop(EVENT_ID)
    return fact_df.sortWithinPartitions(model.SERVICE_ID)


def linked_per_range(
    events: DataFrame, services: DataFrame, ranges: IdRanges
) -> dict[int, int]:
    """Count fact rows per id range without the expensive lookups. A single range needs no counts.

    If few services are missing and service ids are unique, a broadcast anti join avoids shuffling
    the events.
    """
    if len(ranges) == 1:
        return {}
    service_ids = services.select(col("id").alias("servicio_id"))
    missing_ids = find_missing_ids(events, service_ids, "servicio_id")
    if ids_fit_broadcast_hint(missing_ids) and not has_duplicate_ids(services, "id"):
        events_with_service_id = events.dropna(subset="servicio_id")
        matched_events = events_with_service_id.join(
            broadcast(missing_ids), "servicio_id", "left_anti"
        )
        return dict(ranges.assign(matched_events).groupBy(RANGE_ID).count().collect())
    return dict(count_linked(ranges.assign(events), services, RANGE_ID).collect())


def _with_service_columns(
    events: DataFrame,
    sources: Sources,
    read: TableReader,
    ranges: IdRanges,
    profile: TableProfile,
) -> DataFrame:
    """Inner-join the service-level columns to ``events``, partitioned by ``ranges``.

    A single range does not need the service-to-range mapping.
    """
    if len(ranges) > 1:
        return ranges.join(
            ranges.deal(events),
            resolve_service_keys(sources, read, ranges),
            "servicio_id",
        )
    services = resolve_service_keys(sources, read)
    return ranges.deal(
        salted_join(events, services, "servicio_id", spread_by="id", like=profile)
    )


def _with_event_columns(
    df: DataFrame, read: TableReader, time_match: TimeMatch
) -> DataFrame:
    """Add the event-level fact columns."""
    time_keys = read(model.DIM_TIME).selectExpr(
        "60 * Hora_Del_Dia + Minuto_De_La_Hora AS minute", "Hora_Key"
    )
    time_col = col("hora")
    parsed_df = df.withColumns(
        {
            "minute": minute_of_day(
                time_col, whole_minutes_only=time_match is TimeMatch.EXACT
            ),
            model.EVENT_TIME: event_time(col("fecha"), time_col),
            "Contador_Estados": lit(1),
        }
    )
    return join_code_tables(
        parsed_df.withColumnsRenamed({"id": EVENT_ID, "servicio_id": model.SERVICE_ID}),
        build_key_map(read, model.DIM_DATE, "fecha"),
        time_keys,
        build_key_map(read, model.DIM_STATE, "estado_id"),
    )
