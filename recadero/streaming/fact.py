"""Streaming load of state events into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recadero.plans.tables import write_missing_dimensions
from recadero.sources.operational import FolderSources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.streaming.feed import Feed, SourceFolder
from recadero.warehouse.fact import fact_rows, filter_sources_for_batch
from recadero.warehouse.model import EVENT_ID, FACT_TYPES, LIVE_FACT, LoadSettings


def stream_fact_load(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    *,
    feed: Feed = Feed(),
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Append each event to the live fact table exactly once, with keys from the stored dimensions.

    Rows use the source event id, because a dense surrogate key would depend on arrival order. Any
    dimensions missing from ``target`` are built first.
    """
    sources = FolderSources(spark, source)
    warehouse = open_target(spark, target, LIVE_FACT)
    write_missing_dimensions(sources, warehouse, settings)
    column_types = {EVENT_ID: "bigint", **FACT_TYPES}
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    warehouse.declare(LIVE_FACT, schema, ranges=feed.by_id(EVENT_ID))

    def merge_batch(events: DataFrame, store: Store) -> None:
        fact_df = fact_rows(
            filter_sources_for_batch(sources, events), store.read, settings.time_match
        )
        store.append(LIVE_FACT, fact_df, clustered=True)

    feed.run_linked(
        f"stream_fact_load({settings.time_match.value})",
        sources,
        warehouse,
        merge_batch,
    )
    return warehouse.read(LIVE_FACT)
