"""Audited refresh: adds a load timestamp to every row and writes a lineage record per table."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, zeroifnull

from recadero.functions.temporal import instant
from recadero.operators.idsets import find_missing_ids
from recadero.operators.reshape import union_all
from recadero.operators.sizing import ids_fit_broadcast_hint
from recadero.plans.refresh import prepare, publish
from recadero.sources import schemas
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, resolve_target_folder
from recadero.warehouse import model
from recadero.warehouse.model import LOADED_AT, LoadSettings

AUDIT_LOG = "load_audit"
DRY_RUN_LOAD_TIME = datetime(2026, 1, 15, 2)


def load_audit(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    loaded_at: datetime | None = None,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Refresh with ``loaded_at`` on every row, and log the counts of rows read, dropped and written.

    The caller supplies the timestamp so that reruns produce identical tables. It may be omitted
    only for a dry run, which has no target. Audit rows are appended to the audit log in the same
    commit that publishes the tables.

    Dropped rows are counted using the rule that drops them rather than by subtraction, so any
    other row loss appears as a discrepancy in the counts.
    """
    if loaded_at is None and target is not None:
        raise model.RefusedLoadError("an audited load needs its load time")
    sources = open_sources(spark, source)
    folder = resolve_target_folder(spark, target, "warehouse")
    settings = replace(settings, loaded_at=loaded_at or DRY_RUN_LOAD_TIME)
    staging_store = prepare(sources, folder, settings, kind=model.LoadKind.AUDITED)
    warehouse = Store(spark, folder)
    audit_df = warehouse.append(
        AUDIT_LOG, _build_audit_record(sources, staging_store, settings).repartition(1)
    )
    publish(staging_store, warehouse)
    return audit_df


def _build_audit_record(
    sources: Sources, store: Store, settings: LoadSettings
) -> DataFrame:
    primary_sources = {
        model.DIM_CLIENT: sources.clients,
        model.DIM_GEOGRAPHY: sources.cities,
        model.DIM_SITE: sources.sites,
        model.DIM_COURIER: sources.couriers,
        model.DIM_URGENCY: sources.code_list(schemas.SERVICE_LEVEL_LIST),
        model.DIM_STATE: sources.code_list(schemas.STATE_LIST),
        model.DIM_INCIDENT: sources.code_list(schemas.INCIDENT_TYPE_LIST),
        model.FACT: sources.events,
    }
    # Table -> (foreign key, parent table). Source rows without a matching parent id are dropped.
    required_foreign_keys = {
        model.DIM_GEOGRAPHY: (
            "departamento_id",
            sources.code_list(schemas.PROVINCE_LIST),
        ),
        model.DIM_COURIER: ("user_id", sources.persons),
        model.FACT: ("servicio_id", sources.services),
    }
    load_timestamp = instant(settings.loaded_at)

    def build_audit_row(table_name: str) -> DataFrame:
        rows_read = rows_dropped = lit(0).cast("bigint")
        if table_name in primary_sources:
            rows_read = primary_sources[table_name].agg(count("*")).scalar()
        if table_name in required_foreign_keys:
            rows_dropped = _count_unmatched(
                primary_sources[table_name], *required_foreign_keys[table_name]
            )
        rows_written = count_if(col(LOADED_AT) == load_timestamp).alias("rows_written")
        return (
            store.read(table_name)
            .agg(rows_written)
            .select(
                lit(table_name).alias("table_name"),
                load_timestamp.alias(LOADED_AT),
                rows_read.alias("rows_read"),
                rows_dropped.alias("rows_dropped"),
                "rows_written",
            )
        )

    return union_all(map(build_audit_row, model.TABLES))


def _count_unmatched(df: DataFrame, foreign_key: str, parent_df: DataFrame) -> Column:
    """Count the rows whose ``foreign_key`` is null or has no match in ``parent_df``.

    Broadcast the missing ids if there are few; otherwise count rows per id and anti-join.
    """
    ids_df = df.select(col(foreign_key).alias("id"))
    if ids_fit_broadcast_hint(
        missing_ids_df := find_missing_ids(ids_df, parent_df, "id")
    ):
        flagged_df = ids_df.join(
            broadcast(missing_ids_df.withColumn("is_missing", lit(True))), "id", "left"
        )
        return flagged_df.agg(count_if(col("id").isNull() | col("is_missing"))).scalar()
    counts_df = ids_df.groupBy("id").count()
    return (
        counts_df.join(parent_df, "id", "left_anti")
        .agg(zeroifnull(F.sum("count")))
        .scalar()
    )
