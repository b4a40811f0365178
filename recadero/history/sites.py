"""SCD type 2 site history, maintained from full snapshots of the site table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from recadero.functions.temporal import instant
from recadero.history.edits import EDIT_ORDER, SITE_ATTRIBUTES, site_edits
from recadero.operators.keys import get_max_key, with_dense_key
from recadero.operators.picks import first_per_group
from recadero.operators.versioning import as_initial_versions, compute_scd2_changes
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target

SITE_HISTORY = "site_history"
DEFAULT_SNAPSHOTS = (datetime(2024, 1, 1), datetime(2025, 1, 1), datetime(2026, 1, 1))


def scd2_site_history(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    snapshots: Sequence[datetime] = DEFAULT_SNAPSHOTS,
) -> DataFrame:
    """Maintain the SCD type 2 site history by merging site table snapshots in time order.

    Snapshots older than the latest one in the stored history are skipped.
    """
    sources = open_sources(spark, source)
    sources.check(schemas.SITES, schemas.EDITS)
    store = open_target(spark, target, SITE_HISTORY)
    if SITE_HISTORY not in store:
        initial_versions = as_initial_versions(
            with_dense_key(sources.sites, "Sede_Key", "sede_id")
        )
        store.commit(
            last_site_key=store.replace(
                SITE_HISTORY, initial_versions, key=["Sede_Key"]
            ).count()
        )
    for as_of in sorted(snapshots):
        if as_of >= _last_snapshot_time(store):
            merge_site_snapshot(store, sites_as_of(sources, as_of), as_of)
    return store.read(SITE_HISTORY)


def sites_as_of(sources: Sources, as_of: datetime) -> DataFrame:
    """Return the site table with all edits effective before ``as_of`` applied."""
    edits = site_edits(sources.edits).filter(col("fecha_cambio") < instant(as_of))
    latest_edits = first_per_group(
        edits, ["sede_id"], [desc(column) for column in EDIT_ORDER]
    )
    upserts = latest_edits.filter(~col("is_deleted")).select(*sources.sites.columns)
    return sources.sites.join(latest_edits, "sede_id", "left_anti").unionByName(upserts)


def merge_site_snapshot(store: Store, snapshot: DataFrame, as_of: datetime) -> None:
    """Merge a full snapshot of the site table into the stored history and commit."""
    if as_of < _last_snapshot_time(store):
        raise ValueError(f"the history already holds a snapshot later than {as_of}")
    last_key = store.notes["last_site_key"]
    changes = compute_scd2_changes(
        store.read(SITE_HISTORY),
        snapshot,
        "Sede_Key",
        "sede_id",
        SITE_ATTRIBUTES,
        as_of,
        last_key,
    )
    upserted = store.upsert(SITE_HISTORY, changes)
    store.commit(
        last_site_key=max(last_key, get_max_key(upserted, "Sede_Key")),
        last_site_snapshot=as_of.isoformat(),
    )


def _last_snapshot_time(store: Store) -> datetime:
    return datetime.fromisoformat(
        store.notes.get("last_site_snapshot", datetime.min.isoformat())
    )
