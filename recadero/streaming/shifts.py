"""Streaming sessionization of courier activity into work shifts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from recadero.domain import REQUESTED
from recadero.functions.temporal import time_slot
from recadero.operators.footprint import RangeFilter
from recadero.operators.spans import merge_intervals
from recadero.sources.operational import FolderSources, Sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.streaming.feed import Feed, SourceFolder, build_batch_star
from recadero.warehouse.model import EVENT_TIME, STATE_NAME

SHIFTS = "courier_shifts"

_KEY = ["mensajero_id", "shift_start"]
_COLUMNS = [*_KEY, "shift_end", "event_count"]
_SCHEMA = (
    "mensajero_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz, event_count bigint, "
    "first_day date, last_day date"
)


def stream_courier_shifts(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    *,
    idle_hours: float = 2.0,
    feed: Feed = Feed(),
) -> DataFrame:
    """Sessionize each courier's events into shifts with no gap longer than ``idle_hours``.

    A late-arriving event can extend a stored shift or merge two shifts.
    """
    sources = FolderSources(spark, source)
    store = open_target(spark, target, SHIFTS)
    store.declare(SHIFTS, _SCHEMA, ["first_day", *_KEY], feed.by_day("first_day"))
    merge_batch = partial(_merge_batch, sources, timedelta(hours=idle_hours))
    feed.run_linked(
        f"stream_courier_shifts({idle_hours:g})", sources, store, merge_batch
    )
    return store.read(SHIFTS).select(*_COLUMNS)


def _merge_batch(
    sources: Sources, gap: timedelta, events: DataFrame, store: Store
) -> None:
    star = build_batch_star(sources, events)
    activity = star.per_service(
        star.events_in().filter(col(STATE_NAME) != REQUESTED),
        F.min(EVENT_TIME).alias("shift_start"),
        F.max(EVENT_TIME).alias("shift_end"),
        count(EVENT_TIME).alias("event_count"),
        by=[time_slot(col(EVENT_TIME), gap).alias("slot")],
        keys=["mensajero_id"],
    )
    # Shifts are partitioned by start date, so the lookback must cover the longest stored shift.
    max_shift_days = store.notes.get("longest_shift_days", 0)
    day_filter = RangeFilter.of_days(
        events, "fecha", margin_days=max_shift_days + gap.days + 1
    )
    stored_shifts = store.read(SHIFTS, day_filter).select(*_COLUMNS)
    intervals = activity.select(*_COLUMNS).dropna().unionByName(stored_shifts)
    courier_ids = star.courier.select(
        col("Mensajero_ID_Operacional").alias("mensajero_id")
    )
    shifts = merge_intervals(intervals, *_COLUMNS, gap).join(
        courier_ids, "mensajero_id"
    )

    # Events are only ever added to a shift, so comparing counts is enough to detect changes.
    stored_counts = stored_shifts.select(
        *_KEY, col("event_count").alias("stored_count")
    )
    changes = (
        shifts.join(stored_counts, _KEY, "full")
        .filter(~col("event_count").eqNullSafe(col("stored_count")))
        .withColumn("first_day", col("shift_start").cast("date"))
        .withColumn("last_day", col("shift_end").cast("date"))
    )
    upserted = store.upsert(SHIFTS, changes, deleted=col("event_count").isNull())
    (max_upserted_days,) = upserted.agg(
        F.max(datediff("last_day", "first_day"))
    ).first()
    store.notes["longest_shift_days"] = max(max_shift_days, max_upserted_days or 0)
