"""Jobs that load a single warehouse table.

Each job overwrites its table in the warehouse at ``target`` and returns the stored rows. Upstream
tables used for key lookups are read from storage, and built first only if they are missing. If no
settings are passed, the job reuses the settings the warehouse was loaded with.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from recadero.plans.steps import STAGES, STEPS, validate_sources, run_steps
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.warehouse import model
from recadero.warehouse.fact import enrich_events
from recadero.warehouse.model import (
    LoadMetadata,
    LoadKind,
    LoadSettings,
    RefusedLoadError,
)

logger = logging.getLogger(__name__)


def dim_date(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    settings: LoadSettings | None = None,
) -> DataFrame:
    """Load the date dimension: one row per calendar day."""
    return load_table(spark, source, target, model.DIM_DATE, settings)


def dim_time(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Load the time dimension: one row per minute of the day."""
    return load_table(spark, source, target, model.DIM_TIME)


def dim_client(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Load the client dimension: every client with its industry."""
    return load_table(spark, source, target, model.DIM_CLIENT)


def dim_geography(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Load the geography dimension: city, province and country."""
    return load_table(spark, source, target, model.DIM_GEOGRAPHY)


def dim_site(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Load the site dimension, which references the stored client and geography dimensions."""
    return load_table(spark, source, target, model.DIM_SITE)


def dim_courier(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Load the courier dimension: full name and usual vehicle."""
    return load_table(spark, source, target, model.DIM_COURIER)


def dim_urgency(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Load the service-level dimension with its urgency classes."""
    return load_table(spark, source, target, model.DIM_URGENCY)


def dim_state(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Load the state dimension in process order."""
    return load_table(spark, source, target, model.DIM_STATE)


def dim_incident(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Load the incident-type dimension, including the special "no incident" member."""
    return load_table(spark, source, target, model.DIM_INCIDENT)


def fact_state_change(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    settings: LoadSettings | None = None,
) -> DataFrame:
    """Load the fact table: one row per state change, with keys from the nine stored dimensions."""
    return load_table(spark, source, target, model.FACT, settings)


def state_events_enriched(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return the fact table's input: each event enriched with its service's operational IDs."""
    sources = open_sources(spark, source)
    validate_sources(sources, [model.FACT])
    return enrich_events(sources)


def load_table(
    spark: SparkSession,
    source: SourceLocation,
    target: Target,
    table: str,
    settings: LoadSettings | None = None,
) -> DataFrame:
    """Overwrite one table, and rebuild its stored dependents if its surrogate keys change.

    The date dimension uses ``settings.calendar`` and the fact table uses ``settings.time_match``.
    Raises ``RefusedLoadError`` without committing if the load would rebuild a fact table that
    was not loaded by a full refresh, or write unaudited rows to an audited warehouse.
    """
    warehouse = open_target(spark, target, table)
    metadata = LoadMetadata.noted_in(warehouse.notes)
    if metadata.kind is LoadKind.AUDITED:
        raise RefusedLoadError(
            f"{warehouse.root} is audited; reload it with {metadata.kind.value}"
        )
    settings = settings or metadata.settings
    if table != model.FACT and model.FACT in warehouse:
        settings = replace(settings, time_match=metadata.settings.time_match)
    if table != model.DIM_DATE and model.DIM_DATE in warehouse:
        settings = replace(settings, calendar=metadata.settings.calendar)
    write_tables(open_sources(spark, source), warehouse, [table], settings)
    warehouse.commit(load=LoadMetadata(metadata.kind, settings).note())
    return warehouse.read(table)


def rewrite_dimensions(
    sources: Sources, warehouse: Store, settings: LoadSettings
) -> None:
    """Overwrite all dimensions without committing. The caller must then write the fact table."""
    validate_sources(sources, model.TABLES)
    warehouse.forget(model.FACT)
    write_tables(sources, warehouse, model.DIMENSIONS, settings)


def write_missing_dimensions(
    sources: Sources, warehouse: Store, settings: LoadSettings = LoadSettings()
) -> None:
    """Write the dimensions missing from ``warehouse``, without committing."""
    missing = [table for table in model.DIMENSIONS if table not in warehouse]
    write_tables(sources, warehouse, missing, settings)


def write_tables(
    sources: Sources, warehouse: Store, tables: Iterable[str], settings: LoadSettings
) -> None:
    """Write ``tables``, their missing dependencies and any stale dependents, without committing."""
    to_build = set(tables)
    for table in reversed(model.TABLES):
        if table in to_build:
            to_build.update(dep for dep in STEPS[table].needs if dep not in warehouse)
    validate_sources(sources, [table for table in model.TABLES if table in to_build])

    before = warehouse.copy()
    for stage in STAGES:
        _check_fact_rebuildable(before, to_build)
        for table, _ in run_steps(
            sources, warehouse, [t for t in stage if t in to_build], settings
        ):
            dependents = {
                t for t in _get_dependent_tables(table) if t in before
            } - to_build
            if dependents and _have_keys_changed(table, before, warehouse):
                logger.info(
                    "keys of %s moved; they are in %s",
                    table,
                    ", ".join(sorted(dependents)),
                )
                to_build |= dependents


def _get_dependent_tables(table: str) -> list[str]:
    dependents = [other for other in model.TABLES if table in STEPS[other].needs]
    return [*dependents, model.LIVE_FACT] if dependents else []


def _check_fact_rebuildable(warehouse: Store, to_build: set[str]) -> None:
    """Reject a fact rebuild that would lose its periods, batches, quarantine or stream position."""
    if model.LIVE_FACT in to_build:
        raise RefusedLoadError(
            f"the live fact at {warehouse.root} holds keys that would move"
        )
    load_kind = LoadMetadata.noted_in(warehouse.notes).kind
    if model.FACT in to_build and load_kind is not LoadKind.FULL:
        raise RefusedLoadError(
            f"only {load_kind.value} can rebuild the fact at {warehouse.root}"
        )


def _have_keys_changed(dimension: str, before: Store, after: Store) -> bool:
    """Return whether any existing surrogate key was removed or reassigned to another member."""
    join_keys = list(model.DIMENSION_KEYS[dimension])
    return (
        not before.read(dimension)
        .join(after.read(dimension), join_keys, "left_anti")
        .isEmpty()
    )
