"""Incrementally merge new events and late-arriving incidents into the stored fact table."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from recadero.operators.footprint import RangeFilter
from recadero.operators.keys import IdRanges
from recadero.plans.steps import validate_sources
from recadero.plans.tables import write_missing_dimensions
from recadero.session import dropping_intermediates, materialize, run_concurrently
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.store import RangePartitioning, Store
from recadero.sources.targets import Target, resolve_target_folder
from recadero.warehouse import model
from recadero.warehouse.fact import (
    count_linked,
    filter_sources_for_batch,
    get_latest_incidents,
    build_keyed_fact,
    with_incident_key,
)
from recadero.warehouse.model import (
    EVENT_ID,
    FACT,
    SERVICE_ID,
    LoadMetadata,
    LoadKind,
    LoadSettings,
)

logger = logging.getLogger(__name__)

LATEST_INCIDENTS = "latest_incidents"
SERVICES_PER_PARTITION = 1 << 18
MAX_FILES_PER_RANGE = 32
DEFAULT_CUTOFFS = (date(2025, 1, 1), date(2025, 12, 1))

Batch = tuple[int, DataFrame, DataFrame]


def fact_incremental_load(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    settings: LoadSettings | None = None,
) -> DataFrame:
    """Load all history in batches split at ``cutoffs``, preserving the keys of earlier batches."""
    sources = open_sources(spark, source)
    folder = resolve_target_folder(spark, target, "warehouse")
    for batch in split_batches_by_date(sources, cutoffs):
        fact_df = merge_batch(sources, folder, *batch, settings=settings)
    return fact_df


def merge_recent(
    spark: SparkSession,
    source: SourceLocation,
    target: str,
    *,
    since: date,
    settings: LoadSettings | None = None,
) -> DataFrame:
    """Merge events and incidents dated ``since`` or later, plus undated ones, as the next batch.

    The merge is idempotent, so use a lookback window long enough to cover late-arriving rows.
    """
    sources = open_sources(spark, source)
    _, (_, events, incidents) = split_batches_by_date(sources, [since])
    batch = Store(spark, target).notes.get("last_batch", 0) + 1
    return merge_batch(sources, target, batch, events, incidents, settings=settings)


def split_batches_by_date(sources: Sources, cutoffs: Sequence[date]) -> Iterator[Batch]:
    """Yield each batch's number, events and incidents.

    The last batch is open-ended and also includes rows with a null date.
    """

    def in_date_range(
        date_col: Column, since: date | None, before: date | None
    ) -> Column:
        meets_lower_bound = lit(True) if since is None else date_col >= since
        return (
            meets_lower_bound | date_col.isNull()
            if before is None
            else meets_lower_bound & (date_col < before)
        )

    boundaries = [None, *sorted(cutoffs), None]
    for batch_number, bounds in enumerate(zip(boundaries, boundaries[1:]), start=1):
        events = sources.events.filter(in_date_range(col("fecha"), *bounds))
        incidents = sources.incidents.filter(
            in_date_range(col("fecha_novedad").cast("date"), *bounds)
        )
        yield batch_number, events, incidents


@dropping_intermediates()
def merge_batch(
    sources: Sources,
    target: str,
    batch: int,
    events: DataFrame,
    incidents: DataFrame,
    *,
    settings: LoadSettings | None = None,
) -> DataFrame:
    """Insert new events into the fact table, update rows whose latest incident changed, and
    return the table.

    New rows get the next surrogate keys in event id order and use the first batch's ``settings``.
    The table is range-partitioned by service id, and only partitions with an updated row are
    rewritten. The merge is atomic and idempotent: a failure leaves the previous version intact,
    and replaying a batch changes no rows.
    """
    warehouse = Store(sources.spark, target)
    metadata = LoadMetadata(
        LoadKind.INCREMENTAL,
        settings or LoadMetadata.noted_in(warehouse.notes).settings,
    )
    if FACT in warehouse and metadata != LoadMetadata.noted_in(warehouse.notes):
        raise model.RefusedLoadError(
            f"the fact at {target} was not loaded in batches, or under other settings"
        )
    validate_sources(sources, model.TABLES)
    write_missing_dimensions(sources, warehouse, metadata.settings)

    # The batch may be a filter on a much larger table; materialize it to scan that table only once.
    events, superseding = run_concurrently(
        sources.spark,
        partial(materialize, events),
        partial(_merge_incidents, warehouse, incidents),
    )
    if FACT in warehouse:
        _, events = run_concurrently(
            sources.spark,
            partial(_update_incident_keys, warehouse, superseding, batch),
            partial(_find_new_events, warehouse.read(FACT), events),
        )
    inserted_count = _insert_events(
        sources, warehouse, events, batch, metadata.settings
    )
    warehouse.commit(
        load=metadata.note(),
        last_fact_key=warehouse.notes.get("last_fact_key", 0) + inserted_count,
        last_batch=max(batch, warehouse.notes.get("last_batch", 0)),
    )
    logger.info("batch %d: inserted %d fact rows", batch, inserted_count)
    return warehouse.read(FACT)


def _merge_incidents(warehouse: Store, incidents: DataFrame) -> DataFrame:
    """Upsert the latest incident for each service, and return those that came from this batch."""
    partitioning = RangePartitioning("servicio_id", SERVICES_PER_PARTITION)
    warehouse.declare(
        LATEST_INCIDENTS,
        schemas.SCHEMAS[schemas.INCIDENTS],
        ["servicio_id"],
        partitioning,
    )
    existing_df = warehouse.read(
        LATEST_INCIDENTS, RangeFilter.of_ids(incidents, "servicio_id")
    )
    candidates_df = existing_df.withColumn("new", lit(False)).unionByName(
        incidents.withColumn("new", lit(True))
    )
    return warehouse.upsert(
        LATEST_INCIDENTS, get_latest_incidents(candidates_df, "new").filter("new")
    )


def _update_incident_keys(warehouse: Store, superseding: DataFrame, batch: int) -> None:
    """Update the fact rows whose incident key is changed by a superseding incident."""
    if superseding.isEmpty():
        return
    incident_types_df = superseding.select(
        col("servicio_id").alias(SERVICE_ID), "tipo_novedad_id"
    )
    pruned_fact_df = warehouse.read(
        FACT, RangeFilter.of_ids(incident_types_df, SERVICE_ID)
    )
    keys_df = with_incident_key(incident_types_df, warehouse.read(model.DIM_INCIDENT))
    keys_df = keys_df.withColumnRenamed("Novedad_Key", "new_key")
    key_changed = col("Novedad_Key") != col("new_key")
    changed_df = (
        pruned_fact_df.select(SERVICE_ID, "Novedad_Key")
        .distinct()
        .join(keys_df, SERVICE_ID)
        .filter(key_changed)
    )
    column_updates = {
        "Novedad_Key": col("new_key"),
        "changed_batch": when(key_changed, batch).otherwise(col("changed_batch")),
    }
    warehouse.update(
        FACT, changed_df.select(SERVICE_ID, "new_key").distinct(), column_updates
    )


def _find_new_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``events`` not yet in ``stored``. If all are new, only their ids are shuffled."""
    pruned_fact_df = RangeFilter.of_ids(events, "id").prune(stored, EVENT_ID)
    # Force a sort-merge join: sorted ids compress so well that Spark would broadcast millions.
    loaded_ids_df = pruned_fact_df.select(col(EVENT_ID).alias("id")).hint("merge")
    duplicate_ids_df = materialize(
        events.select("id").join(loaded_ids_df, "id", "left_semi")
    )
    if duplicate_ids_df.isEmpty():
        return events
    return materialize(events.join(duplicate_ids_df.hint("merge"), "id", "left_anti"))


def _has_linked_events(sources: Sources, events: DataFrame) -> bool:
    services_df = RangeFilter.of_ids(events, "servicio_id").prune(
        sources.services, "id"
    )
    return count_linked(events, services_df).first()["count"] > 0


def _is_clustered(events: DataFrame, ranges: IdRanges) -> bool:
    """Return whether the id ranges span few enough partitions to be written without a shuffle."""
    partition = floor(col("servicio_id") / SERVICES_PER_PARTITION)
    file_count = ranges.references(
        events.withColumn("partition", partition), "partition"
    ).count()
    return file_count <= MAX_FILES_PER_RANGE * len(ranges)


def _insert_events(
    sources: Sources,
    warehouse: Store,
    events: DataFrame,
    batch: int,
    settings: LoadSettings,
) -> int:
    """Append fact rows for the new ``events``, and return the number of rows inserted."""
    if FACT in warehouse and not _has_linked_events(sources, events):
        return 0
    merged_sources = sources.with_tables(
        {schemas.INCIDENTS: warehouse.read(LATEST_INCIDENTS)}
    )
    last_key = warehouse.notes.get("last_fact_key", 0)
    keyed_fact = build_keyed_fact(
        filter_sources_for_batch(merged_sources, events),
        warehouse.read,
        settings.time_match,
        last_key,
    )
    inserts_df = keyed_fact.rows.withColumns(
        {"inserted_batch": lit(batch), "changed_batch": lit(batch)}
    )
    partitioning = RangePartitioning(SERVICE_ID, SERVICES_PER_PARTITION)
    warehouse.declare(FACT, inserts_df.schema, [SERVICE_ID, EVENT_ID], partitioning)
    return warehouse.append(
        FACT, inserts_df, clustered=_is_clustered(events, keyed_fact.ranges)
    ).count()
