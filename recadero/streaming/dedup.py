"""Streaming deduplication of resent state events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from recadero.functions.temporal import event_time
from recadero.operators.footprint import RangeFilter
from recadero.sources import schemas
from recadero.sources.operational import FolderSources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.streaming.feed import Feed, SourceFolder

DISTINCT_EVENTS = "distinct_events"
EVENT_QUARANTINE = "event_quarantine"

_DEDUP_KEY = ["servicio_id", "estado_id", "event_time"]
_SCHEMA = "servicio_id bigint, estado_id bigint, event_time timestamp_ntz, event_id bigint, day date"


def stream_event_dedup(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Deduplicate events by service, state and event time, however late a duplicate arrives.

    Events with a null in any key column cannot be compared and go to a quarantine table.
    """
    sources = FolderSources(spark, source)
    store = open_target(spark, target, DISTINCT_EVENTS)
    store.declare(DISTINCT_EVENTS, _SCHEMA, ranges=feed.by_day("day"))
    store.declare(
        EVENT_QUARANTINE, schemas.SCHEMAS[schemas.EVENTS], ranges=feed.by_id("id")
    )
    feed.run("stream_event_dedup", sources, store, _merge_batch)
    return store.read(DISTINCT_EVENTS).drop("day")


def _merge_batch(events: DataFrame, store: Store) -> None:
    timestamped = events.withColumn("event_time", event_time(col("fecha"), col("hora")))
    has_null_key = greatest(*(col(column).isNull() for column in _DEDUP_KEY))
    store.append(EVENT_QUARANTINE, timestamped.filter(has_null_key))

    existing = store.read(DISTINCT_EVENTS, RangeFilter.of_days(events, "fecha"))
    new_events = (
        timestamped.groupBy(*_DEDUP_KEY)
        .agg(F.min(when(~has_null_key, col("id"))).alias("event_id"))
        .dropna(subset="event_id")
        .join(existing, _DEDUP_KEY, "left_anti")
        .withColumn("day", col("event_time").cast("date"))
    )
    store.append(DISTINCT_EVENTS, new_events)
