"""Type 1 slowly changing client dimension, updated in place with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from recadero.history.edits import (
    CLIENT_ATTRIBUTES,
    CLIENT_ID,
    EDIT_ORDER,
    ingest_client_edits,
)
from recadero.operators.keys import get_max_key, fill_missing_keys
from recadero.session import materialize
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, open_sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.warehouse.dimensions import build_client_dimension
from recadero.warehouse.model import DIM_CLIENT

APPLIED_EDITS = "client_edits_applied"


def dim_client_upsert(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Apply the captured edits to the stored client dimension, building it first if it is missing.

    New clients get the next surrogate keys. Deletes are soft, since facts still reference the rows.
    """
    sources = open_sources(spark, source)
    sources.check(schemas.CLIENTS, schemas.EDITS)
    warehouse = open_target(spark, target, DIM_CLIENT)
    if DIM_CLIENT not in warehouse:
        _reset_client_dimension(warehouse, build_client_dimension(sources))
        warehouse.commit()
    return upsert_clients(warehouse, sources.edits)


def upsert_clients(warehouse: Store, change_log: DataFrame) -> DataFrame:
    """Merge change log rows into the stored client dimension, commit, and return the dimension."""
    if "updated_at" not in warehouse.read(DIM_CLIENT).columns:
        _reset_client_dimension(warehouse, warehouse.read(DIM_CLIENT))
    existing_df = warehouse.read(DIM_CLIENT)

    edit_order = struct(*EDIT_ORDER)
    attributes = struct(*CLIENT_ATTRIBUTES)
    latest_edits_df = (
        ingest_client_edits(warehouse, APPLIED_EDITS, change_log)
        .groupBy(CLIENT_ID)
        .agg(
            max_by(attributes, when(~col("is_deleted"), edit_order)).alias("saved"),
            max_by("is_deleted", edit_order).alias("is_deleted"),
            F.max("fecha_cambio").alias("updated_at"),
        )
    )
    updates_df = materialize(
        latest_edits_df.join(
            existing_df.drop("is_deleted", "updated_at"), CLIENT_ID, "left"
        )
        .filter(col("Cliente_Key").isNotNull() | col("saved").isNotNull())
        .withColumn("saved", coalesce("saved", attributes))
        .select("Cliente_Key", CLIENT_ID, "saved.*", "is_deleted", "updated_at")
    )
    max_key = get_max_key(existing_df, "Cliente_Key")
    warehouse.upsert(
        DIM_CLIENT, fill_missing_keys(updates_df, "Cliente_Key", CLIENT_ID, max_key)
    )
    warehouse.commit()
    return warehouse.read(DIM_CLIENT)


def _reset_client_dimension(warehouse: Store, dimension: DataFrame) -> None:
    """Overwrite the stored dimension with a freshly built one and clear the applied edits."""
    initial_df = dimension.select(
        "Cliente_Key",
        CLIENT_ID,
        *CLIENT_ATTRIBUTES,
        lit(False).alias("is_deleted"),
        lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    warehouse.replace(DIM_CLIENT, initial_df, key=[CLIENT_ID])
    warehouse.forget(APPLIED_EDITS)
