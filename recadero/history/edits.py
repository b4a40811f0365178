"""Read and ingest client and site edits from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recadero.operators.joins import salted_join
from recadero.sources.store import RangePartitioning, Store

CLIENT_ID = "Cliente_ID_Operacional"
CLIENT_ATTRIBUTES = ("Nombre_Cliente", "Industria_Cliente")
SITE_ATTRIBUTES = ("nombre", "direccion", "cliente_id", "ciudad_id")

# Edits are ordered by effective time, then by capture order.
EDIT_ORDER = ("fecha_cambio", "cambio_id")


def client_edits(log: DataFrame) -> DataFrame:
    """Select the client edits from the change log, using the dimension's column names."""
    edits = _select_entity_edits(log, "cliente", "cliente_id", ("nombre", "sector"))
    return edits.toDF(CLIENT_ID, *EDIT_ORDER, "is_deleted", *CLIENT_ATTRIBUTES)


def ingest_client_edits(store: Store, table: str, log: DataFrame) -> DataFrame:
    """Append new client edits to ``table`` and return all edits of the affected clients.

    A backdated edit can change the effect of later ones, so a client is always rebuilt from its
    full edit history. The result is empty if the log has no new edits.
    """
    edits = client_edits(log)
    store.declare(table, edits.schema, ranges=RangePartitioning("cambio_id"))
    new_edits = store.append(
        table, edits.distinct().join(store.read(table), "cambio_id", "left_anti")
    )
    affected_clients = new_edits.select(CLIENT_ID).distinct()
    return salted_join(
        store.read(table),
        affected_clients,
        CLIENT_ID,
        "left_semi",
        spread_by="cambio_id",
    )


def site_edits(log: DataFrame) -> DataFrame:
    """Select the site edits from the change log, using the site table's column names."""
    return _select_entity_edits(log, "sede", "sede_id", SITE_ATTRIBUTES)


def _select_entity_edits(
    log: DataFrame, entity: str, key: str, attributes: tuple[str, ...]
) -> DataFrame:
    """Select the edits for ``entity``. Operation ``D`` is a delete; any other is a full-row upsert."""
    return log.filter((col("entidad") == entity) & col(key).isNotNull()).select(
        key, *EDIT_ORDER, (col("operacion") == "D").alias("is_deleted"), *attributes
    )
