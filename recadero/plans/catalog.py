"""Publish the warehouse as plain Parquet directories for tools that look up tables by name."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from recadero.operators.reshape import union_all
from recadero.plans.refresh import published_or_built
from recadero.session import map_concurrently
from recadero.sources.files import Folder
from recadero.sources.operational import SourceLocation
from recadero.sources.store import Store
from recadero.sources.targets import Target, resolve_target_folder
from recadero.warehouse import model

CURRENT, DICTIONARY = "current", "data_dictionary"


def warehouse_catalog(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Run ``publish_catalog``, first building a temporary warehouse if given operational tables."""
    return publish_catalog(spark, published_or_built(spark, source).root, target)


def publish_catalog(
    spark: SparkSession, warehouse: str | os.PathLike, target: Target = None
) -> DataFrame:
    """Publish each table at ``<target>/current/<name>`` and as a view; return the data dictionary.

    The ten tables and their ``data_dictionary`` are written to a staging directory that then
    replaces ``current``, so readers never see a mix of two loads and a failure changes nothing.
    The previous version is retained under ``retired-...`` until removed manually. The swap requires
    storage that supports atomic directory renames.
    """
    store = Store(spark, warehouse).require(model.TABLES)
    catalog_dir = Folder(spark, resolve_target_folder(spark, target, "catalog"))
    version_id = uuid.uuid4().hex
    staging_name = f"staged-{version_id}"

    def stage_and_profile(table: str) -> DataFrame:
        path = f"{catalog_dir.path}/{staging_name}/{table}"
        store.read(table).write.parquet(path)
        return build_column_dictionary(table, spark.read.parquet(path))

    dictionary_df = union_all(
        list(map_concurrently(spark, stage_and_profile, model.TABLES))
    )
    dictionary_df.repartition(1).write.parquet(
        f"{catalog_dir.path}/{staging_name}/{DICTIONARY}"
    )
    catalog_dir.exchange(CURRENT, staging_name, keep_as=f"retired-{version_id}")
    register_views(spark, catalog_dir.path)
    return spark.read.parquet(f"{catalog_dir.path}/{CURRENT}/{DICTIONARY}")


def register_views(spark: SparkSession, catalog_path: str | os.PathLike) -> None:
    """Register the ten tables as temporary views that always read the latest published version."""
    for table in model.TABLES:
        path = f"{os.fspath(catalog_path)}/{CURRENT}/{table}".replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table} AS SELECT * FROM parquet.`{path}`"
        )


def build_column_dictionary(table: str, df: DataFrame) -> DataFrame:
    """Return each column's position and its exact row, null and distinct counts.

    Each column is scanned and aggregated separately. In a single aggregation, every distinct value
    would take as much space as a full row, and one task would hold the values of all columns.
    """
    return union_all(
        _compute_column_counts(df, column).select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("position"),
            "*",
        )
        for position, column in enumerate(df.columns, start=1)
    )


def _compute_column_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows, nulls and distinct values, packing integers into 64-bit bitmap buckets."""
    group_key = col("value")
    distinct_count = col("value").isNotNull().cast("int")
    if isinstance(df.schema[column].dataType, IntegralType):
        group_key = shiftright("value", 6)
        distinct_count = expr("bit_count(bit_or(shiftleft(1L, int(value & 63))))")
    group_counts_df = (
        df.select(col(column).alias("value"))
        .groupBy(group_key.alias("group"))
        .agg(count("*").alias("rows"), distinct_count.alias("values"))
    )
    return group_counts_df.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        zeroifnull(F.sum(when(isnull("group"), col("rows")))).alias("null_count"),
        zeroifnull(F.sum("values")).alias("distinct_count"),
    )
