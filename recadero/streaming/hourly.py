"""Streaming count of requested services by origin city and hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from recadero.analytics.lifecycle import with_origin_city
from recadero.domain import REQUESTED
from recadero.functions.temporal import truncate_to_hour
from recadero.operators.footprint import RangeFilter
from recadero.sources.operational import FolderSources, Sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.streaming.feed import Feed, SourceFolder, build_batch_star
from recadero.warehouse.model import EVENT_TIME, SERVICE_ID

HOURLY_REQUESTS = "hourly_requests"
COUNTED_REQUESTS = "counted_requests"

_GROUP_KEY = ["day", "hour_start", "ciudad_id"]


def stream_hourly_requests(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain a count of requested services per hour and city. Unknown cities are null."""
    sources = FolderSources(spark, source)
    store = open_target(spark, target, HOURLY_REQUESTS)
    key_schema = "day date, hour_start timestamp_ntz, ciudad_id bigint"
    store.declare(
        HOURLY_REQUESTS,
        f"{key_schema}, services bigint",
        _GROUP_KEY,
        feed.by_day("day"),
    )
    store.declare(
        COUNTED_REQUESTS,
        f"{key_schema}, {SERVICE_ID} bigint",
        ranges=feed.by_day("day"),
    )
    feed.run_linked(
        "stream_hourly_requests", sources, store, partial(_merge_batch, sources)
    )
    return store.read(HOURLY_REQUESTS).drop("day")


def _merge_batch(sources: Sources, events: DataFrame, store: Store) -> None:
    star = build_batch_star(sources, events)
    day_filter = RangeFilter.of_days(events, "fecha")
    hour_start = truncate_to_hour(col(EVENT_TIME)).alias("hour_start")
    counted_requests = store.read(COUNTED_REQUESTS, day_filter)
    request_events = star.events_in(REQUESTED)
    timestamp_count = count(EVENT_TIME).alias("timed")
    services = star.per_service(
        request_events, timestamp_count, by=[hour_start], keys=["Sede_Origen_Key"]
    )
    new_requests = (
        with_origin_city(star, services.filter("timed > 0"), "left")
        .join(counted_requests, [SERVICE_ID, "hour_start"], "left_anti")
        .withColumn("day", col("hour_start").cast("date"))
    )
    appended_requests = store.append(COUNTED_REQUESTS, new_requests)

    batch_counts = appended_requests.groupBy(*_GROUP_KEY).agg(count("*").alias("added"))
    totals = (
        batch_counts.unionByName(
            store.read(HOURLY_REQUESTS, day_filter), allowMissingColumns=True
        )
        .groupBy(*_GROUP_KEY)
        .agg((F.sum("added") + zeroifnull(F.sum("services"))).alias("services"))
        .dropna(subset="services")
    )
    store.upsert(HOURLY_REQUESTS, totals)
