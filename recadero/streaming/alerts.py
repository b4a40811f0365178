"""Streaming alerts for requests that are not assigned to a courier by their deadline."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from recadero.analytics.lifecycle import first_event_time
from recadero.domain import ASSIGNED, REQUESTED
from recadero.functions.temporal import instant
from recadero.operators.footprint import RangeFilter
from recadero.operators.joins import join_code_tables
from recadero.sources.operational import FolderSources, Sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.streaming.feed import Feed, SourceFolder, build_batch_star
from recadero.warehouse.model import EVENT_TIME, SERVICE_ID

ALERTS = "unassigned_alerts"
WAITING = "waiting_requests"
MILESTONES = "assignment_milestones"

_ALERT_SCHEMA = (
    "servicio_id bigint, requested_at timestamp_ntz, deadline timestamp_ntz, "
    "assigned_at timestamp_ntz"
)
_MILESTONE_SCHEMA = (
    "servicio_id bigint, requested_at timestamp_ntz, assigned_at timestamp_ntz, "
    "last_event_at timestamp_ntz"
)


def stream_unassigned_alerts(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    *,
    minutes: int = 30,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain an alert for each request that was not assigned a courier within ``minutes``.

    Deadlines are compared with a watermark, the maximum event time across all services. Requests
    not yet due are kept in a small state table that every batch checks, so an alert can fire
    without another event for that service. Late events update or retract alerts.
    """
    sources = FolderSources(spark, source)
    store = open_target(spark, target, ALERTS)
    store.declare(ALERTS, _ALERT_SCHEMA, ["servicio_id"], feed.by_id("servicio_id"))
    store.declare(WAITING, _ALERT_SCHEMA)
    store.declare(
        MILESTONES, _MILESTONE_SCHEMA, ["servicio_id"], feed.by_id("servicio_id")
    )
    merge = partial(_merge_batch, sources, timedelta(minutes=minutes))
    feed.run_linked(f"stream_unassigned_alerts({minutes})", sources, store, merge)
    return store.read(ALERTS)


def _merge_batch(
    sources: Sources, patience: timedelta, events: DataFrame, store: Store
) -> None:
    service_filter = RangeFilter.of_ids(events, "servicio_id")
    milestones = _update_milestones(sources, events, service_filter, store)
    watermark = _advance_watermark(milestones, store)

    milestones = milestones.dropna(subset="requested_at").drop("last_event_at")
    milestones = milestones.withColumn("deadline", col("requested_at") + lit(patience))
    is_on_time = col("assigned_at").isNotNull() & (
        col("assigned_at") <= col("deadline")
    )
    still_waiting = store.read(WAITING).join(milestones, "servicio_id", "left_anti")
    candidates = milestones.filter(~is_on_time).unionByName(still_waiting)
    existing_alerts = store.read(ALERTS, service_filter)
    retractions = milestones.filter(is_on_time).join(
        existing_alerts, "servicio_id", "left_semi"
    )

    is_overdue = col("deadline") < watermark
    store.upsert(
        ALERTS,
        candidates.filter(is_overdue).unionByName(retractions),
        deleted=is_on_time,
    )
    store.replace(WAITING, candidates.filter(~is_overdue))


def _update_milestones(
    sources: Sources, events: DataFrame, service_filter: RangeFilter, store: Store
) -> DataFrame:
    """Upsert the milestones of the services in the batch and return the upserted rows."""
    star = build_batch_star(sources, events, service_filter)
    updates = star.per_service(
        join_code_tables(star.events, star.state),
        first_event_time(REQUESTED).alias("new_request"),
        first_event_time(ASSIGNED).alias("new_assignment"),
        F.max(EVENT_TIME).alias("newest"),
    )
    existing = store.read(MILESTONES, service_filter)
    joined = updates.withColumnRenamed(SERVICE_ID, "servicio_id").join(
        existing, "servicio_id", "left"
    )
    milestones = joined.select(
        "servicio_id",
        least("requested_at", "new_request").alias("requested_at"),
        least("assigned_at", "new_assignment").alias("assigned_at"),
        greatest("last_event_at", "newest").alias("last_event_at"),
    )
    return store.upsert(MILESTONES, milestones)


def _advance_watermark(milestones: DataFrame, store: Store) -> Column:
    watermark = datetime.fromisoformat(
        store.notes.get("clock", datetime.min.isoformat())
    )
    watermark = max(
        watermark, milestones.agg(F.max("last_event_at")).first()[0] or watermark
    )
    store.notes["clock"] = watermark.isoformat()
    return instant(watermark)
