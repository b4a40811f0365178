"""Table names, column names, constraints and load settings for the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame

from recadero.domain import Calendar

DIM_DATE = "Dim_Fecha"
DIM_TIME = "Dim_Hora"
DIM_CLIENT = "Dim_Cliente"
DIM_GEOGRAPHY = "Dim_Geografia"
DIM_SITE = "Dim_Sede"
DIM_COURIER = "Dim_Mensajero"
DIM_URGENCY = "Dim_Urgencia_Servicio"
DIM_STATE = "Dim_Estado_Servicio"
DIM_INCIDENT = "Dim_Novedad"
FACT = "Fact_Cambio_Estado_Servicio"
LIVE_FACT = "live_fact"

# (surrogate key, natural key) for each dimension, in load order.
DIMENSION_KEYS = {
    DIM_DATE: ("Fecha_Key", "Fecha_Completa"),
    DIM_TIME: ("Hora_Key", "Hora_Completa"),
    DIM_CLIENT: ("Cliente_Key", "Cliente_ID_Operacional"),
    DIM_GEOGRAPHY: ("Geografia_Key", "Ciudad_ID_Operacional"),
    DIM_SITE: ("Sede_Key", "Sede_ID_Operacional"),
    DIM_COURIER: ("Mensajero_Key", "Mensajero_ID_Operacional"),
    DIM_URGENCY: ("Urgencia_Servicio_Key", "Urgencia_ID_Operacional"),
    DIM_STATE: ("Estado_Servicio_Key", "Orden_Estado"),
    DIM_INCIDENT: ("Novedad_Key", "Novedad_ID_Operacional"),
}
DIMENSIONS = tuple(DIMENSION_KEYS)
TABLES = (*DIMENSIONS, FACT)

FACT_KEY = "Servicio_Estado_Key"
EVENT_ID = "Servicio_Estado_ID"
SERVICE_ID = "Servicio_ID_Operacional"
STATE_KEY = "Estado_Servicio_Key"
STATE_NAME = "Nombre_Estado"
EVENT_TIME = "Timestamp_Estado"
LOADED_AT = "loaded_at"
# Internal fact table column that holds the event date when the date dimension has no key for it.
OUT_OF_CALENDAR_DATE = "_unlisted_date"

# Fact table schema, excluding its surrogate key.
FACT_TYPES = {
    "Fecha_Key": "bigint",
    "Hora_Key": "bigint",
    "Cliente_Key": "bigint",
    "Sede_Origen_Key": "bigint",
    "Geografia_Destino_Key": "bigint",
    "Mensajero_Key": "bigint",
    STATE_KEY: "bigint",
    "Urgencia_Servicio_Key": "bigint",
    "Novedad_Key": "bigint",
    SERVICE_ID: "bigint",
    "Direccion_Destino": "string",
    EVENT_TIME: "timestamp_ntz",
    "Contador_Estados": "int",
}
FACT_COLUMNS = tuple(FACT_TYPES)

# Integrity constraints. Loads enforce them only on request; data quality reports count violations.
FOREIGN_KEYS = {
    FACT: {
        "Fecha_Key": DIM_DATE,
        "Hora_Key": DIM_TIME,
        "Cliente_Key": DIM_CLIENT,
        "Sede_Origen_Key": DIM_SITE,
        "Geografia_Destino_Key": DIM_GEOGRAPHY,
        "Mensajero_Key": DIM_COURIER,
        STATE_KEY: DIM_STATE,
        "Urgencia_Servicio_Key": DIM_URGENCY,
        "Novedad_Key": DIM_INCIDENT,
    },
    DIM_SITE: {"Cliente_Key": DIM_CLIENT, "Geografia_Key": DIM_GEOGRAPHY},
}
NOT_NULL_COLUMNS = {
    DIM_CLIENT: ("Nombre_Cliente",),
    DIM_GEOGRAPHY: ("Ciudad",),
    DIM_SITE: ("Cliente_Key", "Direccion_Sede"),
    DIM_COURIER: ("Nombre_Mensajero",),
    DIM_URGENCY: ("Descripcion_Urgencia",),
    DIM_STATE: (STATE_NAME,),
    DIM_INCIDENT: ("Descripcion_Novedad",),
    FACT: (
        "Fecha_Key",
        "Hora_Key",
        "Cliente_Key",
        "Sede_Origen_Key",
        "Geografia_Destino_Key",
        STATE_KEY,
        "Direccion_Destino",
        EVENT_TIME,
    ),
}
UNIQUE_COLUMNS = {
    DIM_DATE: ("Fecha_Completa",),
    DIM_URGENCY: ("Descripcion_Urgencia",),
    DIM_STATE: (STATE_NAME,),
    DIM_INCIDENT: ("Descripcion_Novedad",),
}

# A function that reads a table by name, such as ``Store.read``.
TableReader = Callable[[str], DataFrame]


class TimeMatch(Enum):
    """How event times are matched to a ``Hora_Key`` in the time dimension."""

    EXACT = "exact"
    """Match only times that fall exactly on a minute boundary."""

    MINUTE = "minute"
    """Match every valid time by truncating it to the minute."""


@dataclass(frozen=True)
class LoadSettings:
    """Warehouse load options. If ``loaded_at`` is set, it is added to every row as a timestamp."""

    calendar: Calendar = Calendar()
    time_match: TimeMatch = TimeMatch.EXACT
    loaded_at: datetime | None = None


class LoadKind(Enum):
    """The fact table's load strategy. Each value is the name of the job that implements it."""

    FULL = "warehouse_refresh"
    AUDITED = "load_audit"
    BY_PERIOD = "load_by_period"
    VALIDATED = "fact_validated_load"
    INCREMENTAL = "fact_incremental_load"
    WITH_PLACEHOLDERS = "load_with_placeholders"


class RefusedLoadError(ValueError):
    """Raised when a job is incompatible with the way the existing warehouse was loaded."""


@dataclass(frozen=True)
class LoadMetadata:
    """Load strategy and settings, saved in the commit metadata so later jobs stay consistent."""

    kind: LoadKind = LoadKind.FULL
    settings: LoadSettings = LoadSettings()

    @classmethod
    def noted_in(cls, commit_metadata: Mapping[str, Any]) -> LoadMetadata:
        if (load_info := commit_metadata.get("load")) is None:
            return cls()
        calendar = Calendar(*map(date.fromisoformat, load_info["calendar"]))
        loaded_at = load_info["loaded_at"] and datetime.fromisoformat(
            load_info["loaded_at"]
        )
        settings = LoadSettings(calendar, TimeMatch(load_info["time_match"]), loaded_at)
        return cls(LoadKind(load_info["kind"]), settings)

    def note(self) -> dict[str, Any]:
        calendar = self.settings.calendar
        loaded_at = self.settings.loaded_at
        return {
            "kind": self.kind.value,
            "calendar": [calendar.first.isoformat(), calendar.last.isoformat()],
            "time_match": self.settings.time_match.value,
            "loaded_at": loaded_at and loaded_at.isoformat(),
        }


def get_surrogate_key_column(table: str) -> str:
    """Return the name of a warehouse table's surrogate key, which is its first column."""
    return FACT_KEY if table == FACT else DIMENSION_KEYS[table][0]


def build_key_map(
    read: TableReader, dimension: str, id_column: str, key_alias: str | None = None
) -> DataFrame:
    """Build a lookup from ``id_column`` to a dimension's surrogate key, named ``key_alias`` if given."""
    surrogate_key, natural_key = DIMENSION_KEYS[dimension]
    return (
        read(dimension)
        .select(natural_key, surrogate_key)
        .toDF(id_column, key_alias or surrogate_key)
    )
