"""Keep fact rows joinable by adding placeholder members for late-arriving clients and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when, zeroifnull

from recadero.history.edits import EDIT_ORDER, SITE_ATTRIBUTES, client_edits, site_edits
from recadero.operators.idsets import get_distinct_ids, find_missing_ids
from recadero.operators.keys import get_max_key, with_dense_key
from recadero.operators.picks import first_per_group
from recadero.operators.reshape import union_all
from recadero.operators.sizing import broadcast_if_small
from recadero.plans.tables import rewrite_dimensions
from recadero.session import dropping_intermediates, materialize
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.warehouse import model
from recadero.warehouse.dimensions import resolve_site_keys
from recadero.warehouse.fact import build_fact_table
from recadero.warehouse.model import (
    DIM_CLIENT,
    DIM_SITE,
    FACT,
    LoadMetadata,
    LoadKind,
    LoadSettings,
)

# One row per placeholder, with the last CDC record applied to it, if any.
PLACEHOLDERS = "placeholder_members"

# For each dimension that supports placeholders: its foreign key in the fact, and its name column.
_FACT_KEYS = {DIM_CLIENT: "Cliente_Key", DIM_SITE: "Sede_Origen_Key"}
_NAME_COLUMNS = {DIM_CLIENT: "Nombre_Cliente", DIM_SITE: "Nombre_Sede"}
_EDIT_TYPE = "struct<fecha_cambio: timestamp_ntz, cambio_id: bigint>"


def late_dimension_members(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Run ``load_with_placeholders`` and then ``fill_placeholders`` on the same source."""
    sources = open_sources(spark, source)
    warehouse = open_target(spark, target, "warehouse")
    sources.check(schemas.EDITS)
    load_with_placeholders(spark, sources, warehouse.root, settings=settings)
    return fill_placeholders(spark, sources, warehouse.root)


@dropping_intermediates()
def load_with_placeholders(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Load the warehouse with a placeholder for each missing client or site that events reference.

    Placeholders get the next surrogate keys in natural key order. Returns the result of
    ``build_member_report``.
    """
    sources = open_sources(spark, source)
    warehouse = open_target(spark, target, "warehouse")
    rewrite_dimensions(sources, warehouse, settings)
    referenced_ids = _get_referenced_member_ids(sources)
    placeholder_dfs = [
        _add_placeholders(warehouse, table, referenced_ids[table])
        for table in _FACT_KEYS
    ]
    warehouse.replace(
        PLACEHOLDERS, union_all(placeholder_dfs), key=["member_id", "table_name"]
    )
    warehouse.replace(
        FACT, build_fact_table(sources, warehouse.read, settings.time_match)
    )
    warehouse.commit(load=LoadMetadata(LoadKind.WITH_PLACEHOLDERS, settings).note())
    return build_member_report(warehouse)


@dropping_intermediates()
def fill_placeholders(
    spark: SparkSession, source: SourceLocation, target: str
) -> DataFrame:
    """Backfill each placeholder in place from its latest CDC record, leaving the fact unchanged.

    Deletes and records no newer than the one already applied are ignored, so changes can be
    replayed in any order. Returns the result of ``build_member_report``.
    """
    sources = open_sources(spark, source)
    warehouse = Store(spark, target).require([PLACEHOLDERS])
    if LoadMetadata.noted_in(warehouse.notes).kind is not LoadKind.WITH_PLACEHOLDERS:
        raise model.RefusedLoadError(
            f"{warehouse.root} has been loaded without placeholders since"
        )
    sources.check(schemas.EDITS)
    if any([_backfill_placeholders(sources, warehouse, table) for table in _FACT_KEYS]):
        warehouse.commit()
    return build_member_report(warehouse)


def build_member_report(warehouse: Store) -> DataFrame:
    """Return each client and site with its fact row count and placeholder status."""

    def summarize_members(table: str) -> DataFrame:
        surrogate_key, natural_key = model.DIMENSION_KEYS[table]
        status = when(col("filled_by").isNull(), "placeholder").otherwise("filled")
        statuses_df = _read_placeholders(warehouse, table).select(
            natural_key, status.alias("status")
        )
        fact_counts_df = (
            warehouse.read(FACT)
            .groupBy(col(_FACT_KEYS[table]).alias(surrogate_key))
            .count()
        )
        return (
            warehouse.read(table)
            .join(statuses_df, natural_key, "left")
            .join(fact_counts_df, surrogate_key, "left")
            .select(
                lit(table).alias("table_name"),
                col(natural_key).alias("member_id"),
                col(surrogate_key).alias("member_key"),
                col(_NAME_COLUMNS[table]).alias("member_name"),
                coalesce("status", lit("source")).alias("status"),
                zeroifnull("count").alias("fact_rows"),
            )
        )

    return union_all(map(summarize_members, _FACT_KEYS))


def _get_referenced_member_ids(sources: Sources) -> dict[str, DataFrame]:
    """By dimension, the ids that services with an event refer to, with repeats and nulls."""
    event_service_ids_df = sources.events.select(col("servicio_id").alias("id"))
    inactive_ids_df = materialize(
        find_missing_ids(sources.services, event_service_ids_df, "id")
    )
    active_services_df = sources.services.dropna(subset="id").join(
        broadcast_if_small(inactive_ids_df), "id", "left_anti"
    )
    requesters_df = sources.requesters.join(
        get_distinct_ids(active_services_df, "usuario_id").toDF("id"), "id"
    )
    return {
        DIM_CLIENT: active_services_df.select("cliente_id"),
        DIM_SITE: requesters_df.select("sede_id"),
    }


def _add_placeholders(
    warehouse: Store, table: str, referenced_ids_df: DataFrame
) -> DataFrame:
    (surrogate_key, natural_key), dimension_df = model.DIMENSION_KEYS[
        table
    ], warehouse.read(table)
    missing_df = materialize(
        find_missing_ids(referenced_ids_df.toDF(natural_key), dimension_df, natural_key)
    )
    keyed_df = with_dense_key(
        missing_df,
        surrogate_key,
        natural_key,
        after=get_max_key(dimension_df, surrogate_key),
    )
    return warehouse.append(table, keyed_df).select(
        col(natural_key).alias("member_id"),
        lit(table).alias("table_name"),
        lit(None).cast(_EDIT_TYPE).alias("filled_by"),
    )


def _read_placeholders(warehouse: Store, table: str) -> DataFrame:
    placeholders_df = warehouse.read(PLACEHOLDERS).filter(col("table_name") == table)
    return placeholders_df.withColumn(model.DIMENSION_KEYS[table][1], col("member_id"))


def _backfill_placeholders(sources: Sources, warehouse: Store, table: str) -> bool:
    """Apply newer CDC records to one dimension's placeholders; return whether any were applied."""
    (surrogate_key, natural_key), dimension_df = model.DIMENSION_KEYS[
        table
    ], warehouse.read(table)
    edits_df = (client_edits if table == DIM_CLIENT else site_edits)(sources.edits)
    upserts_df = edits_df.filter(~col("is_deleted")).withColumn(
        natural_key, col(edits_df.columns[0])
    )
    edit_version = struct(*EDIT_ORDER)
    updates_df = materialize(
        first_per_group(
            upserts_df, [natural_key], [desc(column) for column in EDIT_ORDER]
        )
        .join(_read_placeholders(warehouse, table), natural_key)
        .filter(col("filled_by").isNull() | (edit_version > col("filled_by")))
        .withColumn("filled_by", edit_version)
    )
    if updates_df.isEmpty():
        return False
    members_df = updates_df
    if table == DIM_SITE:
        sites_df = updates_df.select("sede_id", *SITE_ATTRIBUTES)
        members_df = resolve_site_keys(
            sources.with_tables({schemas.SITES: sites_df}), warehouse.read
        )
    backfilled_df = members_df.join(
        dimension_df.select(surrogate_key, natural_key), natural_key
    ).select(dimension_df.columns)
    unchanged_df = dimension_df.join(updates_df, natural_key, "left_anti").select(
        dimension_df.columns
    )
    warehouse.replace(table, unchanged_df.union(backfilled_df))
    warehouse.upsert(PLACEHOLDERS, updates_df)
    return True
