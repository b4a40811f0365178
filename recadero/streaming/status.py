"""Streaming table of each service's current state, for client shipment tracking."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, zeroifnull

from recadero.operators.footprint import RangeFilter
from recadero.operators.joins import join_code_tables
from recadero.sources import schemas
from recadero.sources.operational import FolderSources, Sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.streaming.feed import Feed, SourceFolder, build_batch_star
from recadero.warehouse.model import EVENT_TIME, SERVICE_ID, STATE_KEY

SERVICE_STATUS = "service_status"

_SCHEMA = (
    "servicio_id bigint, estado_id bigint, state_name string, updated_at timestamp_ntz, "
    "first_seen_at timestamp_ntz, event_count bigint"
)


def stream_service_status(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Upsert each service's latest state. Late events are counted but never overwrite newer ones."""
    sources = FolderSources(spark, source)
    store = open_target(spark, target, SERVICE_STATUS)
    store.declare(SERVICE_STATUS, _SCHEMA, ["servicio_id"], feed.by_id("servicio_id"))
    feed.run_linked(
        "stream_service_status", sources, store, partial(_merge_batch, sources)
    )
    return store.read(SERVICE_STATUS)


def _merge_batch(sources: Sources, events: DataFrame, store: Store) -> None:
    service_filter = RangeFilter.of_ids(events, "servicio_id")
    star = build_batch_star(sources, events, service_filter)
    sort_key = struct(
        col(EVENT_TIME).alias("updated_at"), col(STATE_KEY).alias("estado_id")
    )
    updates = star.per_service(
        star.events_in(),
        F.max(sort_key).alias("newest"),
        F.min(EVENT_TIME).alias("earliest"),
        count(EVENT_TIME).alias("added"),
    )
    status = (
        updates.filter(col("added") > 0)
        .withColumnRenamed(SERVICE_ID, "servicio_id")
        .join(store.read(SERVICE_STATUS, service_filter), "servicio_id", "left")
        .withColumn("current", greatest("newest", struct("updated_at", "estado_id")))
        .select(
            "servicio_id",
            "current.*",
            least("earliest", "first_seen_at").alias("first_seen_at"),
            (col("added") + zeroifnull("event_count")).alias("event_count"),
        )
    )
    state_names = sources.codes(schemas.STATE_LIST, "estado_id", "state_name")
    store.upsert(SERVICE_STATUS, join_code_tables(status, state_names))
