"""Find unreferenced data left in a target by earlier loads."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from recadero.sources.files import Folder
from recadero.sources.store import DATA_FILE_SUFFIX, PROGRESS_LOG, Store


def superseded_folders(spark: SparkSession, target: str | os.PathLike) -> DataFrame:
    """List data directories referenced by neither the published tables nor an unfinished refresh.

    Loads never delete data, because a reader may still be using the previous version. These
    directories are safe to delete once no such reader and no load is running. For a directory that
    is still partly referenced, its superseded partitions or files are listed instead.
    """
    stores = (Store(spark, target), Store(spark, target, PROGRESS_LOG))
    table_paths = {f"{store.root}/{name}" for store in stores for name in store.names}
    data_dirs = {
        f"{table_path}/{name}"
        for table_path in table_paths
        for name in Folder(spark, table_path).names()
    }
    unreferenced_paths = data_dirs.difference(*(store.folders() for store in stores))
    referenced_paths = set().union(
        *(store.partitions() | store.single_files() for store in stores)
    )
    fully_referenced_dirs = set().union(*(store.whole_folders() for store in stores))
    for folder in set(map(posixpath.dirname, referenced_paths)) - fully_referenced_dirs:
        names = Folder(spark, folder).names()
        child_paths = {
            f"{folder}/{name}"
            for name in names
            if "=" in name or name.endswith(DATA_FILE_SUFFIX)
        }
        unreferenced_paths |= child_paths - referenced_paths
    return spark.createDataFrame(
        [(path,) for path in sorted(unreferenced_paths)], "folder string"
    )
