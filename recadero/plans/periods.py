"""Partition the fact table by month so that each period can be read or reloaded independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from recadero.functions.temporal import UNKNOWN_PERIOD, period_label
from recadero.operators.footprint import RangeFilter
from recadero.operators.idsets import bitmap_distinct_count, bitmap_bucket
from recadero.operators.joins import join_code_tables
from recadero.operators.keys import RANGE_ID, IdRanges
from recadero.plans.tables import rewrite_dimensions
from recadero.session import dropping_intermediates, materialize
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, resolve_target_folder
from recadero.warehouse import model
from recadero.warehouse.fact import (
    fact_rows,
    filter_sources_for_batch,
    linked_per_range,
    build_keyed_fact,
)
from recadero.warehouse.model import (
    FACT,
    FACT_KEY,
    SERVICE_ID,
    LoadMetadata,
    LoadKind,
    LoadSettings,
)

PERIOD = "period"


def period_partitioned_load(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    period: str = "2024-06",
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Load the fact table partitioned by month, then reload one period to simulate a correction."""
    sources = open_sources(spark, source)
    folder = resolve_target_folder(spark, target, "warehouse")
    _write_by_period(sources, folder, settings)
    reload_period(spark, sources, folder, period=period)
    return summarize_periods(Store(spark, folder).read(FACT))


def load_by_period(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Load the warehouse with the fact table partitioned by month, and summarize each period.

    Rows with a null date key go to the ``unknown`` partition.
    """
    folder = resolve_target_folder(spark, target, "warehouse")
    return summarize_periods(
        _write_by_period(open_sources(spark, source), folder, settings)
    )


@dropping_intermediates()
def reload_period(
    spark: SparkSession, source: SourceLocation, target: str, *, period: str
) -> DataFrame:
    """Overwrite one period's fact partition, leaving the others untouched, and return its summary.

    The settings of the full load are reused. Surrogate keys are still numbered across all events,
    so if earlier events were added or removed, the period's keys may collide with those of another
    period. In that case the reload raises ``RefusedLoadError``.
    """
    sources = open_sources(spark, source)
    warehouse = Store(spark, target).require(model.TABLES)
    metadata = LoadMetadata.noted_in(warehouse.notes)
    if metadata.kind is not LoadKind.BY_PERIOD:
        raise model.RefusedLoadError(
            f"the fact at {warehouse.root} is not stored by period"
        )
    events_df = _get_keyed_period_events(sources, warehouse, period)
    period_df = fact_rows(
        filter_sources_for_batch(sources, events_df),
        warehouse.read,
        metadata.settings.time_match,
        events_df,
    )
    period_df = period_df.withColumn(PERIOD, lit(period))
    warehouse.replace_partitions(
        FACT, period_df.sortWithinPartitions(PERIOD, FACT_KEY), PERIOD, period
    )

    fact_df = warehouse.read(FACT)
    in_period = col(PERIOD) == period
    other_periods_df = RangeFilter.of_ids(events_df, FACT_KEY).prune(
        fact_df.filter(~in_period), FACT_KEY
    )
    if not other_periods_df.join(events_df, FACT_KEY, "left_semi").isEmpty():
        raise model.RefusedLoadError(
            f"the keys of {period} now clash with others; run a full load"
        )
    warehouse.commit()
    return summarize_periods(fact_df.filter(in_period))


def summarize_periods(fact_df: DataFrame) -> DataFrame:
    """Return the row count, distinct service count and key range of each period."""
    bucket_stats_df = fact_df.groupBy(PERIOD, bitmap_bucket(SERVICE_ID)).agg(
        count("*").alias("row_count"),
        bitmap_distinct_count(SERVICE_ID).alias("services"),
        F.min(FACT_KEY).alias("min_key"),
        F.max(FACT_KEY).alias("max_key"),
    )
    return bucket_stats_df.groupBy(PERIOD).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("services").alias("services"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
    )


def _write_by_period(
    sources: Sources, folder: str, settings: LoadSettings
) -> DataFrame:
    warehouse = Store(sources.spark, folder)
    rewrite_dimensions(sources, warehouse, settings)
    keyed_fact = build_keyed_fact(sources, warehouse.read, settings.time_match)
    fact_df = _with_period(keyed_fact.rows, warehouse)
    warehouse.replace_partitions(
        FACT, fact_df.select(FACT_KEY, *model.FACT_COLUMNS, PERIOD), PERIOD
    )
    warehouse.commit(
        load=LoadMetadata(LoadKind.BY_PERIOD, settings).note(),
        id_cuts=keyed_fact.ranges.cuts,
        range_sizes=list(keyed_fact.sizes.items()),
    )
    return warehouse.read(FACT)


def _with_period(rows: DataFrame, warehouse: Store) -> DataFrame:
    """Add the period column by looking up each row's ``Fecha_Key`` in the date dimension."""
    period_col = period_label(col("Fecha_Completa")).alias(PERIOD)
    periods_df = warehouse.read(model.DIM_DATE).select("Fecha_Key", period_col)
    return join_code_tables(rows, periods_df).fillna({PERIOD: UNKNOWN_PERIOD})


def _is_in_period(period: str, warehouse: Store) -> Column:
    """Return a filter for events in ``period``, as a date range to allow predicate pushdown."""
    dates_df = warehouse.read(model.DIM_DATE)
    date_col = col("Fecha_Completa")
    if period != UNKNOWN_PERIOD:
        dates_df = dates_df.filter(period_label(date_col) == period)
    in_date_range = col("fecha").between(
        *map(lit, dates_df.agg(F.min(date_col), F.max(date_col)).first())
    )
    return (
        ~in_date_range.eqNullSafe(True) if period == UNKNOWN_PERIOD else in_date_range
    )


def _get_keyed_period_events(
    sources: Sources, warehouse: Store, period: str
) -> DataFrame:
    """Return the period's events that reference an existing service, with their fact keys.

    Only id ranges containing an event from the period are recounted, with no dimension lookups and
    a single shuffle of their events. The other ranges use the sizes recorded by the last load.
    """
    ranges = IdRanges("id", warehouse.notes["id_cuts"])
    in_period = _is_in_period(period, warehouse)
    period_events_df = ranges.assign(sources.events.filter(in_period))
    range_events_df = ranges.within(
        sources.events,
        [
            range_id
            for (range_id,) in period_events_df.select(RANGE_ID).distinct().collect()
        ],
    )
    services_df = RangeFilter.of_ids(range_events_df, "servicio_id").prune(
        sources.services, "id"
    )
    range_sizes = dict(warehouse.notes["range_sizes"]) | linked_per_range(
        range_events_df, services_df, ranges
    )
    warehouse.notes["range_sizes"] = list(range_sizes.items())
    service_ids_df = services_df.select(col("id").alias("servicio_id"))
    valid_refs_df = ranges.references(range_events_df, "servicio_id").join(
        service_ids_df, "servicio_id", "left_semi"
    )
    linked_events_df = ranges.join(
        ranges.deal(range_events_df), valid_refs_df, "servicio_id"
    )
    return materialize(
        ranges.number_dealt(linked_events_df, FACT_KEY, range_sizes).filter(in_period)
    )
