"""SCD type 2 client history, and the point-in-time join of events to client versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from recadero.functions.temporal import event_time
from recadero.history.edits import (
    CLIENT_ATTRIBUTES,
    CLIENT_ID,
    client_edits,
    ingest_client_edits,
)
from recadero.operators.joins import salted_join
from recadero.operators.keys import fill_missing_keys
from recadero.operators.picks import first_per_group
from recadero.operators.sizing import sample_for_slicing_or_empty
from recadero.operators.versioning import (
    as_initial_versions,
    build_versions_from_log,
    join_version_as_of,
)
from recadero.session import materialize
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, open_sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.warehouse.dimensions import build_client_dimension, client_members
from recadero.warehouse.model import EVENT_ID, EVENT_TIME

CLIENT_HISTORY = "client_history"
CLIENT_EDITS_TABLE = "client_history_edits"


def scd2_client_history(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Maintain the SCD type 2 client history, with a validity period for each version.

    The first run creates an initial version of each client under its dimension key; every run then
    merges the captured edits. Stored versions keep their surrogate keys.
    """
    sources = open_sources(spark, source)
    sources.check(schemas.CLIENTS, schemas.EDITS)
    store = open_target(spark, target, CLIENT_HISTORY)
    if CLIENT_HISTORY not in store:
        clients = build_client_dimension(sources).select(
            "Cliente_Key", CLIENT_ID, lit(1).alias("version"), *CLIENT_ATTRIBUTES
        )
        initial_versions = store.replace(
            CLIENT_HISTORY, as_initial_versions(clients), key=["Cliente_Key"]
        )
        store.commit(last_client_version_key=initial_versions.count())
    return merge_client_edits(store, sources.edits)


def merge_client_edits(store: Store, log: DataFrame) -> DataFrame:
    """Merge change log rows into the stored client history, commit, and return the history.

    A version is identified by its client ID and ``valid_from``. New versions get the next surrogate
    keys in the capture order of their edits. A version made redundant by a backdated edit is
    deleted, and its key is never reused.
    """
    edits = ingest_client_edits(store, CLIENT_EDITS_TABLE, log)
    stored_versions = salted_join(
        store.read(CLIENT_HISTORY),
        edits.select(CLIENT_ID).distinct(),
        CLIENT_ID,
        "left_semi",
        spread_by="Cliente_Key",
    )
    rebuilt_versions = build_client_versions(
        stored_versions.filter(col("valid_from").isNull()), edits
    )

    merge_key = struct(CLIENT_ID, "valid_from").alias("identity")
    payload = struct(*rebuilt_versions.drop("cambio_id").columns)
    joined = stored_versions.select(
        merge_key, "Cliente_Key", payload.alias("old")
    ).join(
        rebuilt_versions.select(merge_key, "cambio_id", payload.alias("new")),
        "identity",
        "full",
    )
    changes = materialize(
        joined.filter(~col("old").eqNullSafe(col("new")))
        .withColumn("row", coalesce("new", "old"))
        .select(
            "Cliente_Key", "row.*", "cambio_id", col("new").isNull().alias("removed")
        )
    )
    last_key = store.notes["last_client_version_key"]
    keyed_changes = fill_missing_keys(changes, "Cliente_Key", "cambio_id", last_key)
    store.upsert(CLIENT_HISTORY, keyed_changes, deleted=col("removed"))
    store.commit(
        last_client_version_key=last_key + changes.filter("Cliente_Key IS NULL").count()
    )
    return store.read(CLIENT_HISTORY)


def build_client_versions(initial_clients: DataFrame, edits: DataFrame) -> DataFrame:
    """Build client versions, without surrogate keys, by applying ``edits`` to ``initial_clients``."""
    deduplicated_edits = first_per_group(
        edits, [CLIENT_ID, "fecha_cambio"], [desc("cambio_id")]
    )
    initial_rows = initial_clients.select(
        CLIENT_ID, lit(False).alias("is_deleted"), *CLIENT_ATTRIBUTES
    )
    log = deduplicated_edits.unionByName(initial_rows, allowMissingColumns=True)
    return build_versions_from_log(
        log, CLIENT_ID, "fecha_cambio", "is_deleted", CLIENT_ATTRIBUTES, edits
    )


def fact_client_as_of(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Join each state event to the client version that was valid at the event time."""
    sources = open_sources(spark, source)
    versions = materialize(
        build_client_versions(client_members(sources), client_edits(sources.edits))
    )
    service_clients = sources.services.select("id", "cliente_id").toDF(
        "servicio_id", CLIENT_ID
    )
    events = sources.events.select(
        col("id").alias(EVENT_ID),
        "servicio_id",
        event_time(col("fecha"), col("hora")).alias(EVENT_TIME),
    )
    columns = [EVENT_ID, CLIENT_ID, EVENT_TIME]
    client_events = salted_join(
        events, service_clients, "servicio_id", spread_by=EVENT_ID
    ).select(columns)
    # Detect skewed client keys by joining a small sample, so the large join runs only once.
    sample = (
        sample_for_slicing_or_empty(events)
        .join(service_clients, "servicio_id")
        .select(columns)
    )
    value_cols = ["version", *CLIENT_ATTRIBUTES]
    matched = join_version_as_of(
        client_events, versions, CLIENT_ID, EVENT_TIME, value_cols, sample=sample
    )
    return matched.withColumnRenamed(CLIENT_ID, "cliente_id")
