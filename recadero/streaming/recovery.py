"""Streaming as-of join of incident reports to their service's next delivery."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from recadero.domain import DELIVERED
from recadero.functions.temporal import event_time, hours_between
from recadero.operators.asof import as_of_join
from recadero.operators.footprint import RangeFilter
from recadero.operators.sizing import broadcast_if_small
from recadero.sources import schemas
from recadero.sources.operational import FolderSources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.streaming.feed import Feed, SourceFolder

RECOVERIES = "incident_recoveries"
DELIVERIES = "deliveries"

_REPORT_KEY = ["day", "servicio_id", "fecha_novedad"]


def stream_incident_recovery(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    *,
    within_hours: float = 2.0,
    feed: Feed = Feed(),
) -> DataFrame:
    """Match each incident report to its service's first delivery within ``within_hours``, if any.

    Reports and events are separate streams, so either side of a match may arrive first or late.
    """
    sources = FolderSources(spark, source)
    store = open_target(spark, target, RECOVERIES)
    delivery_schema = "day date, servicio_id bigint, delivered_at timestamp_ntz"
    day_partitioning = feed.by_day("day")
    store.declare(DELIVERIES, delivery_schema, ranges=day_partitioning)
    store.declare(
        RECOVERIES,
        f"{delivery_schema}, fecha_novedad timestamp_ntz",
        _REPORT_KEY,
        day_partitioning,
    )

    states = sources.codes(schemas.STATE_LIST, "estado_id", "name")
    deliveries = (
        feed.read(sources, schemas.EVENTS)
        .join(broadcast_if_small(states.filter(col("name") == DELIVERED)), "estado_id")
        .select(
            "servicio_id", event_time(col("fecha"), col("hora")).alias("delivered_at")
        )
    )
    reports = feed.read(sources, schemas.INCIDENTS).select(
        "servicio_id", "fecha_novedad"
    )
    combined_stream = reports.unionByName(deliveries, allowMissingColumns=True)

    merge_batch = partial(_merge_batch, timedelta(hours=within_hours))
    feed.run(
        f"stream_incident_recovery({within_hours:g})",
        sources,
        store,
        merge_batch,
        combined_stream,
    )
    return store.read(RECOVERIES).select(
        "servicio_id",
        "fecha_novedad",
        "delivered_at",
        hours_between(col("fecha_novedad"), col("delivered_at")).alias(
            "recovery_hours"
        ),
    )


def _merge_batch(limit: timedelta, arrivals: DataFrame, store: Store) -> None:
    day = coalesce("fecha_novedad", "delivered_at").cast("date")
    arrivals = arrivals.withColumn("day", day).dropna(subset=["servicio_id", "day"])
    deliveries = arrivals.dropna(subset="delivered_at").distinct()
    store.append(DELIVERIES, deliveries)

    day_filter = RangeFilter.of_days(arrivals, "day", margin_days=limit.days + 1)
    stored_reports = store.read(RECOVERIES, day_filter).withColumn(
        "is_stored", lit(True)
    )
    reports = (
        arrivals.dropna(subset="fecha_novedad")
        .unionByName(stored_reports, allowMissingColumns=True)
        .groupBy(*_REPORT_KEY)
        .agg(
            F.max("delivered_at").alias("stored_match"),
            F.max("is_stored").alias("is_stored"),
        )
    )
    matched = as_of_join(
        reports,
        store.read(DELIVERIES, day_filter),
        "servicio_id",
        "fecha_novedad",
        "delivered_at",
        ["delivered_at"],
        forward=True,
    )
    match_time = when(
        col("delivered_at") <= col("fecha_novedad") + limit, col("delivered_at")
    )
    changes = matched.filter(
        col("is_stored").isNull() | ~match_time.eqNullSafe(col("stored_match"))
    )
    store.upsert(RECOVERIES, changes.withColumn("delivered_at", match_time))
