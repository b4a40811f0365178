"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from recadero.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site per column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_APP_FOLDER_NAME = f"recadero-{uuid.uuid4().hex}"

# Folders written by ``materialize`` within the current ``dropping_intermediates`` block.
_intermediate_folders: ContextVar[list[Folder]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Any other session works too; the defaults do not affect results."""
    builder = SparkSession.builder.appName("recadero")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs in one process may go without one; it then uses the machine's folder
    for temporary files. The session's settings are never changed.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder, which is deleted on exit."""
    app_folder = Folder(spark, f"{get_shared_folder(spark)}/{_APP_FOLDER_NAME}")
    app_folder.create_until_exit()
    return f"{app_folder.path}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, truncating their lineage.

    Like ``checkpoint()``, this survives executor loss. Using Parquet also enables column pruning
    downstream and gives Spark accurate size statistics. The files are deleted on application exit.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_folder(spark, "intermediate"))
    rows.write.parquet(folder.path)
    _intermediate_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def dropping_intermediates() -> Iterator[None]:
    """On leaving the block, delete the files ``materialize`` wrote in it, e.g. after each batch."""
    folders: list[Folder] = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            folder.remove()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> Iterator[Result]:
    """Map independent Spark actions over ``items`` concurrently, so small jobs share the cluster.

    Results are yielded in input order. An exception is raised at the failed item's position, after
    running actions have finished; pending actions are cancelled.
    """
    if max_workers == 1:
        yield from map(action, items)
        return
    pool = ThreadPoolExecutor(max_workers)
    try:
        tasks = (
            inheritable_thread_target(spark)(partial(action, item)) for item in items
        )
        futures = [pool.submit(copy_context().run, task) for task in tasks]
        yield from (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run ``actions`` with ``map_concurrently`` and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions))
