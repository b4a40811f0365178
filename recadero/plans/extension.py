"""Extend a stored warehouse's calendar without rereading the operational tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from recadero.analytics.demand import services_by_month
from recadero.domain import Calendar
from recadero.operators.idsets import bitmap_distinct_count, bitmap_bucket
from recadero.operators.joins import join_code_tables
from recadero.operators.keys import get_max_key, with_dense_key
from recadero.plans.refresh import published_or_built
from recadero.sources.operational import SourceLocation
from recadero.sources.store import Store
from recadero.sources.targets import Target, overwrite_table
from recadero.warehouse import model
from recadero.warehouse.dimensions import build_date_dimension
from recadero.warehouse.model import (
    DIM_DATE,
    FACT,
    SERVICE_ID,
    OUT_OF_CALENDAR_DATE,
    LoadMetadata,
    LoadKind,
)
from recadero.warehouse.star import StoredStarSchema

logger = logging.getLogger(__name__)

EXTENDED_CALENDAR = Calendar(date(2022, 12, 1), date(2026, 12, 31))
MONTHLY_SERVICES = "services_by_month"


def calendar_extension(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    calendar: Calendar = EXTENDED_CALENDAR,
) -> DataFrame:
    """Extend the calendar, backfill the fact table's date keys, and return daily activity counts.

    ``source`` is a warehouse, or operational tables from which a temporary one is built. Monthly
    service counts for the extended calendar are written to ``target``, which defaults to the
    warehouse's ``report`` directory.
    """
    warehouse = published_or_built(spark, source)
    extend_calendar(warehouse, calendar)
    monthly_df = services_by_month(spark, StoredStarSchema(warehouse))
    overwrite_table(
        spark, target or f"{warehouse.root}/report", MONTHLY_SERVICES, monthly_df
    )

    count_exprs = {
        "fact_rows": count("*"),
        "services": bitmap_distinct_count(SERVICE_ID),
    }
    activity_df = (
        warehouse.read(FACT)
        .groupBy("Fecha_Key", bitmap_bucket(SERVICE_ID))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("Fecha_Key")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return (
        warehouse.read(DIM_DATE)
        .join(activity_df, "Fecha_Key", "left")
        .fillna(0, list(count_exprs))
    )


def extend_calendar(warehouse: Store, calendar: Calendar) -> None:
    """Extend the date dimension to cover ``calendar`` in a single commit.

    Existing dates keep their surrogate keys, and new dates get the next keys in date order. The
    fact table retains out-of-calendar dates, so only files containing a newly added date are
    rewritten, without a shuffle. Nothing is written if no dates are missing.
    """
    metadata = LoadMetadata.noted_in(warehouse.notes)
    stored_calendar = StoredStarSchema(warehouse).calendar
    extended_calendar = Calendar(
        min(stored_calendar.first, calendar.first),
        max(stored_calendar.last, calendar.last),
    )
    if extended_calendar == stored_calendar:
        return
    dates_df = warehouse.read(DIM_DATE)
    fact_df = warehouse.read(FACT, hidden=True)
    is_supported_load = metadata.kind in (LoadKind.FULL, LoadKind.WITH_PLACEHOLDERS)
    if (
        not is_supported_load
        or OUT_OF_CALENDAR_DATE not in fact_df.columns
        or model.LIVE_FACT in warehouse
    ):
        raise model.RefusedLoadError(
            f"run {metadata.kind.value} with the wider calendar instead"
        )

    missing_df = build_date_dimension(warehouse.spark, extended_calendar).join(
        dates_df, "Fecha_Completa", "left_anti"
    )
    max_key = get_max_key(dates_df, "Fecha_Key")
    missing_df = missing_df.withColumnRenamed("Fecha_Key", "place")
    keyed_df = with_dense_key(missing_df, "Fecha_Key", "place", after=max_key)
    appended_df = warehouse.append(DIM_DATE, keyed_df)

    new_keys_df = appended_df.select("Fecha_Completa", "Fecha_Key").toDF(
        OUT_OF_CALENDAR_DATE, "new_key"
    )
    column_updates = {
        "Fecha_Key": coalesce("Fecha_Key", "new_key"),
        OUT_OF_CALENDAR_DATE: when(col("new_key").isNull(), col(OUT_OF_CALENDAR_DATE)),
    }
    warehouse.rewrite_files(
        FACT,
        col(OUT_OF_CALENDAR_DATE).between(
            extended_calendar.first, extended_calendar.last
        ),
        lambda df: join_code_tables(df, new_keys_df).withColumns(column_updates),
    )
    warehouse.commit(
        load=LoadMetadata(
            metadata.kind, replace(metadata.settings, calendar=extended_calendar)
        ).note()
    )
    logger.info(
        "the calendar now runs from %s to %s",
        extended_calendar.first,
        extended_calendar.last,
    )
