"""Validated load: write complete rows to the fact table and quarantine the rest."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from recadero.domain import Calendar
from recadero.plans.tables import rewrite_dimensions
from recadero.sources.operational import SourceLocation, open_sources
from recadero.sources.targets import Target, open_target
from recadero.warehouse import model
from recadero.warehouse.fact import build_keyed_fact
from recadero.warehouse.model import (
    EVENT_ID,
    FACT,
    FACT_COLUMNS,
    FACT_KEY,
    LoadSettings,
    TimeMatch,
)

logger = logging.getLogger(__name__)

QUARANTINE = "fact_quarantine"


def fact_validated_load(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Load fact rows that pass the not-null constraints and return the rejects with their reasons.

    Times are truncated to the minute for the time key lookup; otherwise most events would be
    rejected for having nonzero seconds. The quarantine table stores the full rejected rows,
    including their keys.
    """
    sources = open_sources(spark, source)
    warehouse = open_target(spark, target, "warehouse")
    settings = LoadSettings(calendar, TimeMatch.MINUTE)
    rewrite_dimensions(sources, warehouse, settings)

    fact_df = build_keyed_fact(sources, warehouse.read, settings.time_match).rows
    fact_df = fact_df.withColumn(
        "reasons", null_column_names(model.NOT_NULL_COLUMNS[FACT])
    )
    warehouse.replace_routed(
        fact_df,
        when(col("reasons") == "", FACT).otherwise(QUARANTINE),
        {FACT: [FACT_KEY, *FACT_COLUMNS], QUARANTINE: fact_df.columns},
    )
    warehouse.commit(load=model.LoadMetadata(model.LoadKind.VALIDATED, settings).note())
    accepted_df = warehouse.read(FACT)
    rejected_df = warehouse.read(QUARANTINE)
    logger.info(
        "accepted %d fact rows, rejected %d", accepted_df.count(), rejected_df.count()
    )
    return rejected_df.select(EVENT_ID, model.SERVICE_ID, "reasons")


def null_column_names(columns: tuple[str, ...]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null in each row."""
    return concat_ws(",", *(when(col(name).isNull(), name) for name in columns))
