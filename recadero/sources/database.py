"""Parallel reads and writes of a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, always supplied by the caller.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. They are excluded from
    ``repr``, as is the URL, which may also contain a password.
    ``connections`` is the maximum number of concurrent connections per read or write.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    quote_mark: str = '"'

    @classmethod
    def embedded(cls) -> Database:
        """Return a config for a new in-memory Derby database, for testing in local mode only."""
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def quoted(self, identifier: str) -> str:
        quote = self.quote_mark
        return quote + identifier.replace(quote, 2 * quote) + quote

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self._reader(spark).option("query", statement).load()

    def read(
        self, spark: SparkSession, relation: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery, optionally range-partitioned on an integer column."""
        reader = self._reader(spark).option("dbtable", relation)
        if partition_column:
            column = self.quoted(partition_column)
            bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {relation}"
            lower_bound, upper_bound = self.query(spark, bounds_query).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load()

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite ``table`` with ``rows``, dropping and recreating it if it exists."""
        rows.write.format("jdbc").mode("overwrite").options(
            url=self.url,
            dbtable=self.quoted(table),
            batchsize=self.batch_rows,
            numPartitions=self.connections,
        ).options(**self.options).save()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc")
        reader = reader.options(
            url=self.url, fetchsize=self.batch_rows, preferTimestampNTZ=True
        )
        return reader.options(**self.options)
