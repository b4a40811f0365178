"""Extract a raw copy of the operational tables to the landing zone.

The landing zone is a valid source directory for every job, so one extract can serve them all
without additional load on the production system.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StringType

from recadero.operators.reshape import union_all
from recadero.session import map_concurrently
from recadero.sources.conversion import normalize_event_times
from recadero.sources.operational import SourceLocation, open_sources
from recadero.sources.schemas import EVENTS, WAREHOUSE_SOURCES
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target, replace_tables_concurrently

logger = logging.getLogger(__name__)


def source_extract(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    tables: Sequence[str] = WAREHOUSE_SOURCES,
    convert_times: bool = False,
) -> DataFrame:
    """Copy the operational tables from a database or directory, and profile each extracted column.

    Nothing is written if a table or column is missing or has the wrong type. The new tables
    atomically replace the previous extract once all are written. With ``convert_times``, the event
    date and time columns may be strings, timestamps or SQL times, and are normalized.
    """
    landing = copy_to_landing(spark, source, target, tables, convert_times)
    return union_all(profile_columns(table, landing.read(table)) for table in tables)


def copy_to_landing(
    spark: SparkSession,
    source: SourceLocation,
    target: Target,
    tables: Sequence[str] = WAREHOUSE_SOURCES,
    convert_times: bool = False,
) -> Store:
    """Run the copy step of ``source_extract`` without profiling, and return the landing store."""
    sources = open_sources(spark, source)
    converted_dfs = {}
    if convert_times and EVENTS in tables:
        converted_dfs[EVENTS] = normalize_event_times(sources.as_found(EVENTS))
    sources.check(*(table for table in tables if table not in converted_dfs))

    def read_table(table: str) -> DataFrame:
        return (
            converted_dfs[table]
            if table in converted_dfs
            else sources.for_one_scan(table)
        )

    landing = open_target(spark, target, "landing")
    replace_tables_concurrently(landing, tables, read_table)
    landing.commit()
    row_counts = map_concurrently(
        spark, lambda table: landing.read(table).count(), tables
    )
    for table, row_count in zip(tables, row_counts):
        logger.info("extracted %d rows of %s", row_count, table)
    return landing


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and, for strings, total length in one pass."""
    profiles = []
    for field in df.schema:
        total_length = lit(None).cast("bigint")
        if isinstance(field.dataType, StringType):
            total_length = zeroifnull(F.sum(length(field.name)))
        profiles.append(
            struct(
                lit(table).alias("table_name"),
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(field.name).isNull()).alias("null_count"),
                total_length.alias("text_length"),
            )
        )
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))
