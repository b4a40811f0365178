"""Readers for the operational tables that apply the declared schemas across storage backends."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.types import IntegralType, StructType

from recadero.session import new_scratch_folder, map_concurrently
from recadero.sources import schemas
from recadero.sources.database import Database
from recadero.sources.files import Folder
from recadero.sources.schemas import SCHEMAS, SourceError, validate_schema
from recadero.sources.store import Store


def _table_property(name: str) -> property:
    return property(lambda sources: sources.table(name))


class Sources(ABC):
    """The operational tables of a source system, exposed as lazy DataFrames."""

    events = _table_property(schemas.EVENTS)
    services = _table_property(schemas.SERVICES)
    destinations = _table_property(schemas.DESTINATIONS)
    incidents = _table_property(schemas.INCIDENTS)
    clients = _table_property(schemas.CLIENTS)
    sites = _table_property(schemas.SITES)
    requesters = _table_property(schemas.REQUESTERS)
    couriers = _table_property(schemas.COURIERS)
    persons = _table_property(schemas.PERSONS)
    cities = _table_property(schemas.CITIES)
    edits = _table_property(schemas.EDITS)

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        self._opening = Lock()
        self._checked: set[str] = set()

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of the table that yields the same rows on every scan."""
        with self._opening:
            if name not in self._opened:
                self._opened[name] = self._read(name)
            return self._opened[name]

    def for_one_scan(self, name: str) -> DataFrame:
        """Return the table without guaranteeing repeatable reads, for jobs that only copy it."""
        return self.table(name)

    def reopen(self) -> None:
        """Clear the cached snapshots so that later calls to ``table`` see newly added rows."""
        self._opened.clear()

    def code_list(self, name: str) -> DataFrame:
        """Return a code list's catalog rows. Lists are manually maintained and stay small."""
        return self.table(schemas.CATALOG).filter(col("lista") == name)

    def codes(self, name: str, id_column: str, label_column: str) -> DataFrame:
        """Return a code list with its id and label columns renamed for a join."""
        return self.code_list(name).select("id", "nombre").toDF(id_column, label_column)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Sources:
        """Return these sources with some tables overridden, e.g. the events with a single batch."""
        return FrameSources(self.spark, tables, others=self)

    def check(self, *names: str) -> None:
        """Raise ``SourceError`` for a missing table, a missing column or a type mismatch."""
        pending = [name for name in dict.fromkeys(names) if name not in self._checked]
        actual_schemas = list(map_concurrently(self.spark, self._found_schema, pending))
        for name, schema in zip(pending, actual_schemas):
            validate_schema(name, schema)
            self._checked.add(name)

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes when the table changes.

        If the storage has no change metadata, this scans the table for a row count and checksum.
        """
        df = self.table(name)
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast(
            "decimal(20, 0)"
        )
        count, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
        return f"{name} rows={count} checksum={checksum}"

    @abstractmethod
    def as_found(self, name: str) -> DataFrame:
        """Read the table with its actual source schema, for a single scan."""

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read the table with exactly its declared columns."""

    def _found_schema(self, name: str) -> StructType:
        return self.as_found(name).schema


class FolderSources(Sources):
    """Sources read from a folder with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        super().__init__(spark)
        self._folder = Folder(spark, os.fspath(path))

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}.parquet"

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read the table as a file stream covering both existing and newly added files."""
        self.check(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
        if self._folder.is_file(f"{name}.parquet"):
            # The file source accepts a directory or a glob, but not the path of a single file.
            return reader.parquet(f"{self._folder.path}/{{{name}}}.parquet")
        return reader.parquet(self.path(name))

    def stamp(self, name: str) -> str:
        self._require(name)
        return self._folder.stamp(f"{name}.parquet")

    def as_found(self, name: str) -> DataFrame:
        self._require(name)
        return self.spark.read.parquet(self.path(name))

    def _read(self, name: str) -> DataFrame:
        self._require(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _require(self, name: str) -> None:
        if not self._folder.exists(f"{name}.parquet"):
            raise SourceError(f"table {name} is missing: there is no {self.path(name)}")


class LandedSources(Sources):
    """Sources read from one version of a landing area written by ``source_extract``."""

    def __init__(self, landing: Store) -> None:
        super().__init__(landing.spark)
        self._landing = landing

    def stamp(self, name: str) -> str:
        return f"{self._landing.root}/{name} version={self._landing.version}"

    def as_found(self, name: str) -> DataFrame:
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        if name not in self._landing:
            raise SourceError(f"table {name} is missing from {self._landing.root}")
        return self._landing.read(name)


class FrameSources(Sources):
    """Sources backed by DataFrames from a catalog or any reader, falling back to ``others``."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        others: Sources | None = None,
    ) -> None:
        super().__init__(spark)
        self._tables, self._others = tables, others

    def stamp(self, name: str) -> str:
        return (
            super().stamp(name)
            if name in self._tables
            else self._fallback(name).stamp(name)
        )

    def as_found(self, name: str) -> DataFrame:
        return (
            self._tables[name]
            if name in self._tables
            else self._fallback(name).as_found(name)
        )

    def _read(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name].select(*SCHEMAS[name].names)
        return self._fallback(name).table(name)

    def _found_schema(self, name: str) -> StructType:
        if name in self._tables:
            return self._tables[name].schema
        return self._fallback(name)._found_schema(name)

    def _fallback(self, name: str) -> Sources:
        if self._others is None:
            raise SourceError(f"table {name} is missing")
        return self._others


class DatabaseSources(Sources):
    """Sources read from the live database. It keeps changing, so jobs use table snapshots.

    ``relations`` maps a table to its name in the database, or to an aliased subquery, where they
    differ. ``code_lists`` is for systems that store each list in a separate table: it maps a list
    to a relation with ``id`` and ``nombre``. Integer columns of any width are read as ``bigint``;
    ``source_extract`` can also convert the events' dates and times.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        relations: Mapping[str, str] | None = None,
        code_lists: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self._database = database
        self._relations = relations or {}
        self._code_lists = code_lists or {}

    def as_found(self, name: str) -> DataFrame:
        id_column = SCHEMAS[name].names[0]
        return self._load(
            name,
            split_by=id_column if id_column in self._found_schema(name).names else None,
        )

    def for_one_scan(self, name: str) -> DataFrame:
        self.check(name)
        return self.as_found(name).select(SCHEMAS[name].names)

    def _read(self, name: str) -> DataFrame:
        df = self.for_one_scan(name)
        snapshot_path = new_scratch_folder(self.spark, name)
        df.write.parquet(snapshot_path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(snapshot_path)

    def _found_schema(self, name: str) -> StructType:
        try:
            return self._load(name, split_by=None).schema
        except (Py4JJavaError, PySparkException) as error:
            # Suppress the original message because it can contain the JDBC URL and its password.
            raise SourceError(
                f"table {name} is missing or cannot be read ({_describe_error(error)})"
            ) from None

    def _load(self, name: str, split_by: str | None) -> DataFrame:
        if name == schemas.CATALOG and self._code_lists:
            df = self._stacked_code_lists()
        else:
            df = self._database.read(self.spark, self._relation(name), split_by)
        int_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        return df.withColumns(
            {column: df[column].cast("bigint") for column in int_columns}
        )

    def _stacked_code_lists(self) -> DataFrame:
        code_list_dfs = [
            self._database.read(self.spark, relation).select(
                "id", lit(name).alias("lista"), "nombre"
            )
            for name, relation in self._code_lists.items()
        ]
        return reduce(DataFrame.unionByName, code_list_dfs)

    def _relation(self, name: str) -> str:
        return self._relations.get(name, self._database.quoted(name))


def _describe_error(error: Exception) -> str:
    if isinstance(error, Py4JJavaError):
        return error.java_exception.getClass().getName()
    return type(error).__name__


SourceLocation = str | os.PathLike | Database | Sources


def open_sources(spark: SparkSession, source: SourceLocation) -> Sources:
    """Open the operational tables in a database, a landing area or a plain folder."""
    if isinstance(source, Sources):
        return source
    if isinstance(source, Database):
        return DatabaseSources(spark, source)
    if (landing := Store(spark, source)).version:
        return LandedSources(landing)
    return FolderSources(spark, source)
