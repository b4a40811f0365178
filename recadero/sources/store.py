"""Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder empties it first, so a failure loses the table and readers can see
partial data. Here every write goes to a new folder, and a small versioned JSON commit file then
lists the folders that make up each table. Readers use the latest commit, and a read is always a
plain Parquet scan.

Incrementally loaded tables are range-partitioned by an id or a date. A batch reads and writes only
the affected partitions, so its cost does not grow with the table's history.
"""

from __future__ import annotations

import copy
import json
import os
import posixpath
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, StructType

from recadero.operators.footprint import RangeFilter
from recadero.session import materialize, map_concurrently
from recadero.sources.files import Folder

PUBLISHED_LOG = "_published"
PROGRESS_LOG = "_progress"

# Compact a partition into one folder once appends have spread it over more folders than this.
MAX_FOLDERS_PER_PARTITION = 8

_PARTITION, _DELETED = "_range", "_deleted"
DATA_FILE_SUFFIX = ".parquet"


class MissingTableError(LookupError):
    """A required table does not exist in the store."""


class RangePartitioning(NamedTuple):
    """Range partitioning on ``column``, with ``width`` consecutive ids or days per partition."""

    column: str
    width: int = 1 << 20


class Store:
    """The tables under ``root`` as of the last commit, plus this instance's uncommitted writes.

    Opening a store creates nothing. It supports many readers but only one writer at a time.
    ``notes`` holds metadata, such as the last batch id, committed atomically with the tables.
    """

    def __init__(
        self, spark: SparkSession, root: str | os.PathLike, log: str = PUBLISHED_LOG
    ):
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self._log = Folder(spark, f"{self.root}/{log}")
        self.version = self._last_version()
        state = (
            json.loads(self._log.read_text(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = state.get("notes", {})
        self._tables: dict[str, dict] = state.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    def require(self, names: Iterable[str]) -> Store:
        """Return this store, or raise ``MissingTableError`` if any of the tables is missing."""
        missing = [name for name in names if name not in self]
        if missing:
            raise MissingTableError(
                f"{self.root} holds no published table {', '.join(missing)}"
            )
        return self

    def read(
        self,
        name: str,
        range_filter: RangeFilter | None = None,
        *,
        hidden: bool = False,
    ) -> DataFrame:
        """Read a table, dropping columns prefixed with ``_`` unless ``hidden`` is set.

        ``range_filter`` applies to the partition column. Rows outside it may be skipped, and
        pruned partitions are never listed.
        """
        table = self.require([name])._tables[name]
        if table.get("changes"):
            raise ValueError(
                f"{name} at {self.root} is in an older layout; load it afresh"
            )
        if range_filter is None:
            df = self._scan(name, table["rows"])
        else:
            column, width = table["ranges"]
            folders = self._folders_of(
                name, lambda n: range_filter.meets(n * width, (n + 1) * width - 1)
            )
            df = range_filter.prune(self._scan(name, folders), column)
        hidden_columns = [
            column for column in self._schema(name).names if column.startswith("_")
        ]
        return df if hidden or not hidden_columns else df.drop(*hidden_columns)

    def declare(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        ranges: RangePartitioning | None = None,
    ) -> None:
        """Create an empty table if it does not exist.

        Only a table with a ``key`` supports upserts. It is partitioned by ``ranges`` of a key
        column, by default the first.
        """
        if name not in self:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            nullable_schema = StructType()
            for field in schema:
                nullable_schema.add(field.name, field.dataType)
            self._tables[name] = {
                "schema": nullable_schema.jsonValue(),
                "key": list(key),
                "ranges": ranges or (RangePartitioning(key[0]) if key else None),
                "rows": [],
            }

    def replace(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        staging = self.copy()
        staging._redefine(name, rows.schema, key, [])
        staging._tables[name]["rows"] = staging._write_rows(name, rows)
        self.adopt(staging, [name])
        return self.read(name)

    def replace_routed(
        self,
        rows: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in a single pass, routing each row by ``target_table``."""
        folder = self._write(
            next(iter(columns_by_table)),
            rows.withColumn("table", target_table),
            "table",
        )
        written = self._partitions(folder)
        for name, columns in columns_by_table.items():
            table_folders = [
                partition for partition in written if partition.endswith(f"={name}")
            ]
            self._redefine(name, rows.select(*columns).schema, (), table_folders)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        partition_value: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, partitioned by ``column``.

        If ``partition_value`` is given, overwrite only that partition and retain the others.
        """
        retained = []
        if partition_value is not None:
            rows = rows.filter(col(column) == partition_value)
            current = self.require([name])._tables[name]["rows"]
            retained = [
                folder
                for folder in current
                if not folder.endswith(f"/{column}={partition_value}")
            ]
        written = self._partitions(self._write(name, rows, column))
        self._redefine(name, rows.schema, (), retained + written)

    def append(
        self, name: str, rows: DataFrame, *, clustered: bool = False
    ) -> DataFrame:
        """Append rows and return them as stored. Their keys must be new to the table.

        Set ``clustered`` to skip the shuffle when each task's rows fall in only a few partitions.
        """
        self.declare(name, rows.schema)
        new_folders = self._write_rows(name, rows.to(self._schema(name)), clustered)
        self._tables[name]["rows"] += new_folders
        folder_counts = Counter(map(_parse_partition_id, self._tables[name]["rows"]))
        if to_compact := self._folders_of(
            name, lambda n: folder_counts[n] > MAX_FOLDERS_PER_PARTITION
        ):
            self._exchange(name, to_compact, self._scan(name, to_compact))
        return self._scan(name, new_folders)

    def upsert(
        self, name: str, rows: DataFrame, deleted: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key, deleting the keys for which ``deleted`` is true.

        ``rows`` must have one row per key. Only the affected partitions are rewritten.
        Returns the inserted and updated rows.
        """
        table = self._tables[name]
        if not table["key"]:
            raise ValueError(f"table {name} was declared without a key")
        deleted = lit(False) if deleted is None else deleted
        if not table["rows"]:
            return self.append(name, rows.filter(~deleted))
        columns = (
            rows[field.name].cast(field.dataType) for field in self._schema(name)
        )
        changes = materialize(rows.select(*columns, deleted.alias(_DELETED)))
        upserts = changes.filter(~col(_DELETED)).drop(_DELETED)
        if affected_ids := {
            n for (n,) in changes.select(self._partition(name)).distinct().collect()
        }:
            folders = self._folders_of(name, affected_ids.__contains__)
            existing = self._scan(name, folders)
            join_condition = [
                existing[column].eqNullSafe(changes[column]) for column in table["key"]
            ]
            self._exchange(
                name,
                folders,
                existing.join(changes, join_condition, "left_anti").union(upserts),
            )
        return upserts

    def update(
        self, name: str, changes: DataFrame, values: Mapping[str, Column]
    ) -> None:
        """Set columns to ``values`` in the rows matched by ``changes``, without a shuffle.

        ``changes`` must have one row per value of the partition column, plus any new columns that
        ``values`` reference. Each affected partition is rewritten using a broadcast join with its
        own changes, so the broadcast row count is bounded by the partition width.
        """
        (column, _), columns = self._tables[name]["ranges"], self._schema(name).names
        changes = materialize(changes.select("*", self._partition(name)))
        is_matched = col(_PARTITION).isNotNull()
        updates = {
            c: when(is_matched, value).otherwise(col(c)) for c, value in values.items()
        }

        def rewrite_partition(partition_id: int) -> str:
            existing = self._scan(
                name, self._folders_of(name, lambda n: n == partition_id)
            )
            partition_changes = broadcast(
                changes.filter(col(_PARTITION) == partition_id)
            )
            df = (
                existing.join(partition_changes, column, "left")
                .withColumns(updates)
                .select(columns)
            )
            return self._write(
                name, df.to(self._schema(name)), as_partition=partition_id
            )

        affected_ids = {n for (n,) in changes.select(_PARTITION).distinct().collect()}
        written = list(
            map_concurrently(self.spark, rewrite_partition, sorted(affected_ids))
        )
        self._tables[name]["rows"] = (
            self._folders_of(name, lambda n: n not in affected_ids) + written
        )

    def rewrite_files(
        self, name: str, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to all rows of the files that contain a row matching ``condition``.

        The table must be unpartitioned. Its other files are retained unchanged.
        """
        table = self.require([name])._tables[name]
        if table.get("ranges") or any("=" in folder for folder in table["rows"]):
            raise ValueError(f"table {name} is partitioned")
        if not table["rows"]:
            return
        matches = (
            self._scan(name, table["rows"])
            .filter(condition)
            .select("_metadata.file_name")
        )
        matched_names = {file_name for (file_name,) in matches.distinct().collect()}
        files = {file for folder in table["rows"] for file in self._files(folder)}
        if affected_files := {
            file for file in files if posixpath.basename(file) in matched_names
        }:
            df = transform(self._scan(name, sorted(affected_files))).to(
                self._schema(name)
            )
            table["rows"] = [*sorted(files - affected_files), self._write(name, df)]

    def forget(self, name: str) -> None:
        """Drop the table as of the next commit, without deleting its files."""
        self._tables.pop(name, None)

    def copy(self) -> Store:
        """Return an independent copy of the store's state for another thread to write to."""
        clone = copy.copy(self)
        clone.notes = copy.deepcopy(dict(self.notes))
        clone._tables = copy.deepcopy(dict(self._tables))
        return clone

    def adopt(self, other: Store, names: Iterable[str]) -> None:
        """Import table metadata from another store with the same root; no data is copied."""
        self._tables.update({name: other._tables[name] for name in names})

    def commit(self, **notes: Any) -> None:
        """Atomically publish this instance's pending writes together with ``notes``."""
        self.notes.update(notes)
        state = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        self._log.create_text(_commit_file_name(self.version + 1), json.dumps(state))
        self.version += 1

    def folders(self) -> set[str]:
        """Return the paths of the data folders that the tables fully or partially reference."""
        return {
            "/".join([self.root, *folder.split("/")[:2]])
            for folder in self._all_folders()
        }

    def whole_folders(self) -> set[str]:
        """Return the subset of ``folders`` in which every file is referenced."""
        return self.folders() & {
            f"{self.root}/{folder}" for folder in self._all_folders()
        }

    def partitions(self) -> set[str]:
        """Return the paths of the referenced partitions within the data folders."""
        return {
            f"{self.root}/{folder}" for folder in self._all_folders() if "=" in folder
        }

    def single_files(self) -> set[str]:
        """Return the paths of the files still referenced in partially rewritten folders."""
        return {
            f"{self.root}/{path}"
            for path in self._all_folders()
            if path.endswith(DATA_FILE_SUFFIX)
        }

    def _all_folders(self) -> list[str]:
        return [folder for table in self._tables.values() for folder in table["rows"]]

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._log.exists(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _partition(self, name: str) -> Column:
        column, width = self._tables[name]["ranges"]
        is_date = self._schema(name)[column].dataType == DateType()
        value = zeroifnull(unix_date(column) if is_date else col(column))
        return call_function("div", value - pmod(value, width), lit(width)).alias(
            _PARTITION
        )

    def _folders_of(self, name: str, predicate: Callable[[int], bool]) -> list[str]:
        return [
            folder
            for folder in self._tables[name]["rows"]
            if predicate(_parse_partition_id(folder))
        ]

    def _exchange(self, name: str, folders: Sequence[str], rows: DataFrame) -> None:
        """Replace the data in ``folders`` with ``rows``."""
        retained = sorted(set(self._tables[name]["rows"]).difference(folders))
        self._tables[name]["rows"] = retained + self._write_rows(name, rows)

    def _redefine(
        self, name: str, schema: StructType, key: Sequence[str], folders: list[str]
    ) -> None:
        self.forget(name)
        self.declare(name, schema, key)
        self._tables[name]["rows"] = folders

    def _write_rows(
        self, name: str, rows: DataFrame, clustered: bool = False
    ) -> list[str]:
        """Write ``rows`` to one new folder per partition and return the folders."""
        if not (ranges := self._tables[name].get("ranges")):
            return [self._write(name, rows)]
        partitioned_df = rows.select("*", self._partition(name))
        if not clustered:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION)
        sorted_df = partitioned_df.sortWithinPartitions(_PARTITION, ranges[0])
        return self._partitions(self._write(name, sorted_df, _PARTITION))

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        as_partition: int | None = None,
    ) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        if as_partition is not None:
            folder += f"/{_PARTITION}={as_partition}"
        rows.write.parquet(
            f"{self.root}/{folder}", partitionBy=partition_by, compression="zstd"
        )
        return folder

    def _partitions(self, folder: str) -> list[str]:
        entries = Folder(self.spark, f"{self.root}/{folder}").names()
        return [f"{folder}/{entry}" for entry in entries if "=" in entry]

    def _files(self, path: str) -> list[str]:
        if path.endswith(DATA_FILE_SUFFIX):
            return [path]
        entries = Folder(self.spark, f"{self.root}/{path}").names()
        return [
            f"{path}/{entry}" for entry in entries if entry.endswith(DATA_FILE_SUFFIX)
        ]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = self._schema(name)
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).filter(lit(False))
        paths = [f"{self.root}/{folder}" for folder in folders]
        if self._tables[name].get("ranges") or "=" not in folders[0]:
            return self.spark.read.schema(schema).parquet(*paths)
        # Spark's partition discovery supports only one base path per read.
        scans = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partitions)
            for base_path, partitions in groupby(paths, key=posixpath.dirname)
        )
        return reduce(DataFrame.union, scans).select(*schema.names)


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _parse_partition_id(folder: str) -> int:
    """Return a folder's range partition id, or 0 if the table is not range-partitioned."""
    return int(folder.partition(f"/{_PARTITION}=")[2] or 0)
