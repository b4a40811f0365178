"""Normalize event date and time columns whose source types differ from the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    overlay,
    raise_error,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    TimestampNTZType,
    TimestampType,
    TimeType,
)

from recadero.functions.temporal import parse_time_of_day
from recadero.sources.schemas import EVENTS, SCHEMAS, validate_schema

_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)


def normalize_event_times(events_df: DataFrame) -> DataFrame:
    """Convert events to the declared schema, based on the actual types of their columns.

    ``fecha`` may be a date, a timestamp or an ISO string, and is truncated to a date. An invalid
    date string fails the job that reads it. ``hora`` may be a string, a time or a timestamp, and is
    formatted as ``HH:mm:ss.ffffff``, or set to null if malformed. Time-zone-aware timestamps are
    interpreted in the session time zone. Any other type raises ``SourceError``.
    """
    dtypes = {field.name: field.dataType for field in events_df.schema}
    converters = {"fecha": _to_date, "hora": _to_time_string}
    converted_df = events_df.withColumns(
        {
            name: convert(col(name), dtypes[name])
            for name, convert in converters.items()
            if name in dtypes
        }
    )
    validate_schema(EVENTS, converted_df.schema)
    return converted_df.select(SCHEMAS[EVENTS].names)


def _to_date(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        # A plain cast would also accept a bare year, or a date followed by arbitrary text.
        is_full_date = value.rlike(r"\A\d{4}-\d\d-\d\d([ T]|\z)")
        parsed_date = when(is_full_date, value.try_cast("timestamp_ntz").cast("date"))
        parse_error = raise_error(concat(lit("fecha is no date: "), value))
        return when(value.isNotNull(), coalesce(parsed_date, parse_error))
    return value.cast("date") if isinstance(kind, _TIMESTAMP_TYPES) else value


def _to_time_string(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | TimeType):
        value = parse_time_of_day(value.cast("string"))
    elif not isinstance(kind, _TIMESTAMP_TYPES):
        return value
    time_of_day = substring_index(value.cast("string"), " ", -1)
    return overlay(lit("00:00:00.000000"), time_of_day, 1)
