"""Micro-batch runner shared by all streaming jobs.

State events can arrive weeks late and must still be processed, so a watermark could never evict
anything from Spark's state store. The jobs keep their state in stored tables instead: a micro-batch
reads the state it can affect and writes the rows that change. The batch id is committed atomically
with those rows, so a batch replayed after a restart is skipped, giving exactly-once semantics.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from recadero.operators.footprint import RangeFilter
from recadero.operators.joins import salted_join
from recadero.operators.sizing import fits_broadcast_hint
from recadero.session import dropping_intermediates, materialize
from recadero.sources import schemas
from recadero.sources.files import Folder
from recadero.sources.operational import FolderSources, Sources
from recadero.sources.store import RangePartitioning, Store
from recadero.warehouse.star import LiveStarSchema

logger = logging.getLogger(__name__)

EARLY_EVENTS = "early_events"

SourceFolder = str | os.PathLike
MergeFunction = Callable[[DataFrame, Store], None]


@dataclass(frozen=True)
class Feed:
    """Settings for ingesting the Parquet files that arrive in a table's directory.

    Without ``poll_seconds`` the job processes the available files and stops; with it, the job
    runs until stopped. Batch size is limited by ``batch_files`` if given, else by ``batch_bytes``.
    ``inbox`` is the folder of the streamed tables, if they are not stored with the static ones.

    A new target's tables are partitioned by ``partition_ids`` ids or ``partition_days`` days. A
    batch rewrites each partition in which it changes a row, so use narrow ones at high volumes.
    """

    poll_seconds: int | None = None
    batch_files: int | None = None
    batch_bytes: int = 256 << 30
    inbox: SourceFolder | None = None
    partition_ids: int = 1 << 20
    partition_days: int = 32

    def by_id(self, column: str) -> RangePartitioning:
        return RangePartitioning(column, self.partition_ids)

    def by_day(self, column: str) -> RangePartitioning:
        return RangePartitioning(column, self.partition_days)

    def read(self, sources: FolderSources, table: str) -> DataFrame:
        """Read an operational table as a stream with its declared schema."""
        if self.inbox is not None:
            sources = FolderSources(sources.spark, self.inbox)
        if self.batch_files:
            return sources.stream(table, {"maxFilesPerTrigger": str(self.batch_files)})
        return sources.stream(table, {"maxBytesPerTrigger": str(self.batch_bytes)})

    def run(
        self,
        job_id: str,
        sources: FolderSources,
        store: Store,
        merge: MergeFunction,
        stream_df: DataFrame | None = None,
    ) -> None:
        """Merge each micro-batch of ``stream_df`` (the event stream by default) into ``store``.

        ``job_id`` identifies the job and the settings that its tables depend on. Only one job can
        own a target. ``sources`` are refreshed before each batch, so new services are visible.
        """
        stream_df = (
            self.read(sources, schemas.EVENTS) if stream_df is None else stream_df
        )
        checkpoint = f"{store.root}/_checkpoint"
        _check_owner(store, job_id)
        if "batch" in store.notes and not Folder(store.spark, checkpoint).exists():
            raise ValueError(
                f"{checkpoint} is gone, so it is unknown which files have been loaded"
            )
        store.commit(stream=job_id)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.notes.get("batch", -1):
                logger.info(
                    "%s: batch %d was stored before the last stop", job_id, batch_id
                )
                return
            sources.reopen()
            with dropping_intermediates():
                merge(batch_df, store)
            store.commit(batch=batch_id)
            logger.info("%s: stored batch %d", job_id, batch_id)

        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        writer.start().awaitTermination()

    def run_linked(
        self, job_id: str, sources: FolderSources, store: Store, merge: MergeFunction
    ) -> None:
        """Like ``run``, for jobs that join each event to its service.

        An event that arrives before its service is buffered in ``EARLY_EVENTS``. The first batch
        or restart that finds the service merges the event and unbuffers it in the same commit.
        """
        _check_owner(store, job_id)
        schema = schemas.SCHEMAS[schemas.EVENTS]
        ranges = self.by_id("servicio_id")
        store.declare(EARLY_EVENTS, schema, ["servicio_id", "id"], ranges)
        with dropping_intermediates():
            if (matched := _pop_matched_early_events(sources, store)) is not None:
                merge(matched, store)
        self.run(job_id, sources, store, partial(_merge_linked_events, sources, merge))


def build_batch_star(
    sources: Sources, events: DataFrame, service_filter: RangeFilter | None = None
) -> LiveStarSchema:
    """Build the star schema for a batch of events, pruning services to the batch's id ranges."""
    service_filter = service_filter or RangeFilter.of_ids(events, "servicio_id")
    services = service_filter.prune(sources.services, "id")
    return LiveStarSchema(
        sources.with_tables({schemas.EVENTS: events, schemas.SERVICES: services})
    )


def _check_owner(store: Store, job_id: str) -> None:
    if store.notes.get("stream", job_id) != job_id:
        raise ValueError(
            f"{store.root} belongs to {store.notes['stream']}, not to {job_id}"
        )


def _merge_linked_events(
    sources: Sources, merge: MergeFunction, events: DataFrame, store: Store
) -> None:
    """Merge the batch and any newly matched early events, then buffer the unmatched events.

    Both steps use the same snapshot of the services, so each event is either merged or buffered.
    """
    matched = _pop_matched_early_events(sources, store)
    merge(events if matched is None else events.union(matched), store)
    if (
        unmatched := _filter_by_known_service(sources, events, "left_anti")
    ) is not None:
        store.append(EARLY_EVENTS, unmatched)


def _pop_matched_early_events(sources: Sources, store: Store) -> DataFrame | None:
    """Remove and return the buffered events whose service has arrived, without committing."""
    if "batch" not in store.notes:
        return None
    if (
        matched := _filter_by_known_service(
            sources, store.read(EARLY_EVENTS), "left_semi"
        )
    ) is not None:
        store.upsert(EARLY_EVENTS, matched, deleted=lit(True))
    return matched


def _filter_by_known_service(
    sources: Sources, events: DataFrame, how: str
) -> DataFrame | None:
    """Return events with a known (semi) or unknown (anti) non-null service id, or None if empty."""
    service_ids = events.select("servicio_id").dropna().distinct()
    services = RangeFilter.of_ids(events, "servicio_id").prune(sources.services, "id")
    selected_ids = materialize(
        service_ids.join(services, col("servicio_id") == col("id"), how)
    )
    if selected_ids.isEmpty():
        return None
    if fits_broadcast_hint(selected_ids):
        filtered = events.join(broadcast(selected_ids), "servicio_id", "left_semi")
    else:
        filtered = salted_join(
            events, selected_ids, "servicio_id", "left_semi", spread_by="id"
        )
    return filtered.select(events.columns)
