"""Helpers for resolving a job's output location and writing its tables."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from recadero.session import new_scratch_folder, map_concurrently
from recadero.sources.store import Store

logger = logging.getLogger(__name__)

Target = str | os.PathLike | None


def resolve_target_folder(spark: SparkSession, target: Target, label: str) -> str:
    """Return the ``target`` path, or a new scratch folder for a trial run without a target."""
    if target is not None:
        return os.fspath(target)
    folder = new_scratch_folder(spark, label)
    logger.info(
        "no target given; this trial run keeps its tables in %s until it ends", folder
    )
    return folder


def open_target(spark: SparkSession, target: Target, label: str) -> Store:
    return Store(spark, resolve_target_folder(spark, target, label))


def overwrite_table(
    spark: SparkSession, target: Target, name: str, df: DataFrame
) -> DataFrame:
    """Overwrite one table at ``target``, commit, and return the stored result."""
    store = open_target(spark, target, name)
    stored_df = store.replace(name, df)
    store.commit()
    return stored_df


def replace_tables_concurrently(
    store: Store, names: Collection[str], build_table: Callable[[str], DataFrame]
) -> None:
    """Overwrite independent tables concurrently, without committing."""

    def write_table(name: str) -> Store:
        staging = store.copy()
        staging.replace(name, build_table(name))
        return staging

    for name, staging in zip(
        names, list(map_concurrently(store.spark, write_table, names))
    ):
        store.adopt(staging, [name])
