"""Names and declared schemas of the operational tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENTS = "mensajeria_estadosservicio"
SERVICES = "mensajeria_servicio"
DESTINATIONS = "mensajeria_destinoservicio"
INCIDENTS = "mensajeria_novedadesservicio"
CLIENTS = "cliente"
SITES = "sede"
REQUESTERS = "clientes_usuario"
COURIERS = "clientes_mensajero"
PERSONS = "auth_user"
CITIES = "ciudad"
CATALOG = "catalogo"
EDITS = "maestro_cambios"

# Names of the code lists stored in the catalog table.
PROVINCE_LIST = "departamento"
VEHICLE_LIST = "tipovehiculo"
SERVICE_LEVEL_LIST = "tiposervicio"
INCIDENT_TYPE_LIST = "tiponovedad"
STATE_LIST = "estado"

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    EVENTS: _build_schema(
        id=_ID, servicio_id=_ID, estado_id=_ID, fecha=_DATE, hora=_TEXT
    ),
    SERVICES: _build_schema(
        id=_ID,
        cliente_id=_ID,
        usuario_id=_ID,
        mensajero_id=_ID,
        tipo_vehiculo_id=_ID,
        tipo_servicio_id=_ID,
        destino_id=_ID,
    ),
    DESTINATIONS: _build_schema(id=_ID, ciudad_id=_ID, direccion=_TEXT),
    INCIDENTS: _build_schema(
        servicio_id=_ID, tipo_novedad_id=_ID, fecha_novedad=_TIMESTAMP
    ),
    CLIENTS: _build_schema(cliente_id=_ID, nombre=_TEXT, sector=_TEXT),
    SITES: _build_schema(
        sede_id=_ID, nombre=_TEXT, direccion=_TEXT, cliente_id=_ID, ciudad_id=_ID
    ),
    REQUESTERS: _build_schema(id=_ID, sede_id=_ID),
    COURIERS: _build_schema(id=_ID, user_id=_ID),
    PERSONS: _build_schema(id=_ID, first_name=_TEXT, last_name=_TEXT),
    CITIES: _build_schema(ciudad_id=_ID, nombre=_TEXT, departamento_id=_ID),
    CATALOG: _build_schema(id=_ID, lista=_TEXT, nombre=_TEXT),
    EDITS: _build_schema(
        cambio_id=_ID,
        entidad=_TEXT,
        operacion=_TEXT,
        fecha_cambio=_TIMESTAMP,
        cliente_id=_ID,
        sede_id=_ID,
        nombre=_TEXT,
        sector=_TEXT,
        direccion=_TEXT,
        ciudad_id=_ID,
    ),
}

# Source tables of the star schema. The change log only feeds the slowly changing dimensions.
WAREHOUSE_SOURCES = tuple(name for name in SCHEMAS if name != EDITS)


class SourceError(Exception):
    """An operational table is missing or does not match its declared schema."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SourceError`` if a declared column is missing or mistyped. Ignore extra columns."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SourceError(f"table {table}: {'; '.join(errors)}")
