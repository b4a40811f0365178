"""A common query interface to the star schema, whether or not it has been materialized.

Analyses are written once against ``StarSchema``. ``StoredStarSchema`` reads a published warehouse
and ``LiveStarSchema`` reads the operational tables directly. Both produce the same results.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from recadero.domain import Calendar
from recadero.functions.temporal import event_time, minute_of_day
from recadero.operators.idsets import bitmap_distinct_count, bitmap_bucket
from recadero.operators.joins import salted_join, join_code_tables, join_lookups
from recadero.operators.sizing import broadcast_if_small
from recadero.operators.slices import GroupSlices
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.schemas import SourceError
from recadero.sources.store import Store
from recadero.warehouse import dimensions, model
from recadero.warehouse.fact import get_latest_incidents, with_incident_key
from recadero.warehouse.model import (
    SERVICE_ID,
    STATE_KEY,
    STATE_NAME,
    LoadSettings,
    TimeMatch,
)


def _dimension_property(name: str) -> cached_property:
    return cached_property(lambda star: star._dimension(name))


class StarSchema(ABC):
    """Provides the dimensions, the state events and lookups from events to service-level keys.

    Key values are opaque until joined to their dimension, except that state keys sort in lifecycle
    order and event keys sort in the order the events were recorded.
    """

    calendar: Calendar
    events: DataFrame
    """Event-level fact columns. Use ``per_service`` or ``per_event`` to exclude orphan events."""

    date = _dimension_property(model.DIM_DATE)
    time = _dimension_property(model.DIM_TIME)
    client = _dimension_property(model.DIM_CLIENT)
    geography = _dimension_property(model.DIM_GEOGRAPHY)
    site = _dimension_property(model.DIM_SITE)
    courier = _dimension_property(model.DIM_COURIER)
    urgency = _dimension_property(model.DIM_URGENCY)
    state = _dimension_property(model.DIM_STATE)
    incident = _dimension_property(model.DIM_INCIDENT)

    def events_in(self, *state_names: str) -> DataFrame:
        """Return events in the given states (default: all known states), with the state name."""
        states = self.state.select(STATE_KEY, STATE_NAME)
        if state_names:
            states = states.filter(col(STATE_NAME).isin(*state_names))
        return self.events.join(broadcast_if_small(states), STATE_KEY)

    def events_with_state(self) -> DataFrame:
        """Return all events with their state name. Events in an unknown state get a null timestamp."""
        states = self.state.select(STATE_KEY, STATE_NAME, lit(True).alias("is_known"))
        timestamp = when(col("is_known"), col(model.EVENT_TIME))
        return join_code_tables(self.events, states).withColumn(
            model.EVENT_TIME, timestamp
        )

    def dated(self, events: DataFrame) -> DataFrame:
        """Join ``events`` to the date dimension, dropping those outside the calendar."""
        return events.join(broadcast_if_small(self.date), "Fecha_Key")

    def active_services(self, *keys: str) -> DataFrame:
        """Return one row per service with at least one event, with the service-level ``keys``."""
        return self.per_service(self.events, keys=keys)

    def count_services(self, events: DataFrame, *by: str) -> DataFrame:
        """Return the exact distinct ``count`` of existing services in each group of ``events``."""
        return self.per_service(events, by=by).groupBy(*by).count()

    def lookup(
        self, services: DataFrame, dimension_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join per-service rows to a potentially large dimension, on the dimension's first column."""
        join_key = dimension_df.columns[0]
        return salted_join(
            services,
            dimension_df,
            join_key,
            how,
            spread_by=SERVICE_ID,
            like=self._spread(join_key),
        )

    @abstractmethod
    def per_service(
        self,
        events: DataFrame,
        *aggregates: Column,
        by: Sequence[str | Column] = (),
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate rows derived from ``events`` per existing service and ``by``, and add ``keys``.

        Aggregation runs before any large join to limit skew: a service with a large share of the
        events is reduced to a few rows before the shuffle.
        """

    @abstractmethod
    def per_event(
        self, events: DataFrame, slices: GroupSlices, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Filter the sliced ``events`` to those with a matching service, and add ``keys``."""

    @abstractmethod
    def _dimension(self, name: str) -> DataFrame:
        """Return the named dimension with all its columns."""

    @abstractmethod
    def _spread(self, key: str) -> DataFrame:
        """Return a single-column DataFrame used to detect skew in a service-level key."""


class StoredStarSchema(StarSchema):
    """A snapshot of one published warehouse version, isolated from later loads.

    ``date_range`` restricts the stored calendar to a subrange.
    """

    def __init__(self, store: Store, date_range: Calendar | None = None) -> None:
        self._store = store.require(model.TABLES)
        self.events = store.read(model.FACT).select(model.FACT_KEY, *model.FACT_COLUMNS)
        if date_range is not None:
            self.date = self.date.filter(
                col("Fecha_Completa").between(date_range.first, date_range.last)
            )
            if self.date.count() < date_range.day_count:
                raise SourceError(
                    f"{store.root} lacks some of those days; run calendar_extension"
                )

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar(
            *self.date.agg(F.min("Fecha_Completa"), F.max("Fecha_Completa")).first()
        )

    def count_services(self, events, *by):
        bucket_counts = events.groupBy(*by, bitmap_bucket(SERVICE_ID)).agg(
            bitmap_distinct_count(SERVICE_ID).alias("count")
        )
        return bucket_counts.groupBy(*by).agg(F.sum("count").alias("count"))

    def per_service(self, events, *aggregates, by=(), keys=()):
        return _aggregate_events(events, [SERVICE_ID, *by, *keys], aggregates)

    def per_event(self, events, slices, keys=()):
        return events

    def _dimension(self, name):
        return self._store.read(name).drop(model.LOADED_AT)

    def _spread(self, key):
        return self.events.select(key)


class LiveStarSchema(StarSchema):
    """A star schema view over the operational tables, using natural keys in place of surrogate keys.

    No keys are generated, nothing is persisted, and only the tables needed for the requested keys
    are read. In addition to the fact's keys, ``per_service`` can add any service header column.
    """

    _KEY_SOURCES = {
        "Cliente_Key": "cliente_id",
        "Sede_Origen_Key": "sede_id",
        "Geografia_Destino_Key": "ciudad_id",
        "Mensajero_Key": "mensajero_id",
        "Urgencia_Servicio_Key": "tipo_servicio_id",
    }

    def __init__(
        self, sources: Sources, settings: LoadSettings = LoadSettings()
    ) -> None:
        self.sources = sources
        self.calendar = calendar = settings.calendar
        date_col, time_col = col("fecha"), col("hora")
        day_offset = datediff(date_col, lit(calendar.first))
        minute = minute_of_day(
            time_col, whole_minutes_only=settings.time_match is TimeMatch.EXACT
        )
        self.events = sources.events.select(
            col("id").alias(model.FACT_KEY),
            (day_offset + 1).cast("bigint").alias("Fecha_Key"),
            (minute + 1).cast("bigint").alias("Hora_Key"),
            col("estado_id").alias(STATE_KEY),
            col("servicio_id").alias(SERVICE_ID),
            event_time(date_col, time_col).alias(model.EVENT_TIME),
        )

    def per_service(self, events, *aggregates, by=(), keys=()):
        aggregated = _aggregate_events(events, [SERVICE_ID, *by], aggregates)
        return aggregated.join(self._service_keys(keys), SERVICE_ID)

    def per_event(self, events, slices, keys=()):
        return slices.join(events, self._service_keys(keys))

    def _dimension(self, name):
        sources = self.sources
        if name == model.DIM_DATE:
            return dimensions.build_date_dimension(sources.spark, self.calendar)
        if name == model.DIM_TIME:
            return dimensions.build_time_dimension(sources.spark)
        if name == model.DIM_INCIDENT:
            return dimensions.build_incident_dimension(sources)
        members = {
            model.DIM_CLIENT: dimensions.client_members,
            model.DIM_GEOGRAPHY: dimensions.geography_members,
            model.DIM_SITE: dimensions.site_members,
            model.DIM_COURIER: dimensions.courier_members,
            model.DIM_URGENCY: dimensions.urgency_members,
            model.DIM_STATE: dimensions.state_members,
        }[name](sources)
        surrogate_key, natural_key = model.DIMENSION_KEYS[name]
        foreign_key_renames = {
            "cliente_id": "Cliente_Key",
            "ciudad_id": "Geografia_Key",
        }
        return members.select(
            col(natural_key).alias(surrogate_key), "*"
        ).withColumnsRenamed(foreign_key_renames)

    def _spread(self, key):
        return self._service_keys([key]).select(key)

    def _service_keys(self, keys: Sequence[str]) -> DataFrame:
        sources = self.sources
        services = sources.services.withColumnRenamed("id", SERVICE_ID)
        lookups = []
        if "Sede_Origen_Key" in keys:
            lookups.append(sources.requesters.withColumnRenamed("id", "usuario_id"))
        if "Geografia_Destino_Key" in keys:
            destinations = sources.destinations.withColumnRenamed("id", "destino_id")
            lookups.append(destinations.select("destino_id", "ciudad_id"))
        services = join_lookups(services, *lookups, spread_by=SERVICE_ID)
        if "Novedad_Key" in keys:
            latest_incidents = get_latest_incidents(
                sources.incidents
            ).withColumnRenamed("servicio_id", SERVICE_ID)
            services = with_incident_key(
                services.join(latest_incidents, SERVICE_ID, "left"), self.incident
            )
        key_cols = (col(self._KEY_SOURCES.get(key, key)).alias(key) for key in keys)
        return services.select(SERVICE_ID, *key_cols)


def _aggregate_events(
    events: DataFrame, group_cols: Sequence[str | Column], aggregates: Sequence[Column]
) -> DataFrame:
    if aggregates:
        return events.groupBy(*group_cols).agg(*aggregates)
    return events.select(*group_cols).distinct()


StarLocation = SourceLocation | StarSchema


def find_warehouse(spark: SparkSession, source: SourceLocation) -> Store | None:
    """Return the warehouse published at ``source``, or None if there is none."""
    if isinstance(source, str | os.PathLike) and model.FACT in (
        store := Store(spark, source)
    ):
        return store
    return None


def open_star(
    spark: SparkSession, source: StarLocation, calendar: Calendar | None = None
) -> StarSchema:
    """Open the warehouse published at ``source``, falling back to its operational tables.

    If ``calendar`` is omitted, a warehouse uses its stored one and operational tables the default.
    """
    if isinstance(source, StarSchema):
        if calendar is not None and calendar != source.calendar:
            raise ValueError("a star that is already open keeps its own calendar")
        return source
    if (warehouse := find_warehouse(spark, source)) is not None:
        return StoredStarSchema(warehouse, calendar)
    return LiveStarSchema(
        open_sources(spark, source), LoadSettings(calendar or Calendar())
    )
