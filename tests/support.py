"""Helpers for comparing results and for writing small operational tables."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema

from recadero import plain_sql
from recadero.operators.sizing import (
    CODE_TABLE_BYTES,
    MIN_SLICE_ROWS,
    SMALL_INPUT_BYTES,
)
from recadero.sources.schemas import SCHEMAS
from recadero.warehouse import model

Tables = Mapping[str, Sequence[Sequence]]

CLICK_SCHEMA = pa.schema(
    dict(
        event_id=pa.int64(),
        ts=pa.timestamp("us"),
        user_id=pa.int64(),
        event_type=pa.string(),
    )
)

WAREHOUSE_SQL = (
    "dim_date",
    "dim_time",
    "dim_client",
    "dim_geography",
    "dim_site",
    "dim_courier",
    "dim_urgency",
    "dim_state",
    "dim_incident",
    "fact_state_change",
)

# Force the large-input code paths on small tables: disable broadcasts and split hot keys.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    CODE_TABLE_BYTES: "-1",
    SMALL_INPUT_BYTES: "-1",
    MIN_SLICE_ROWS: "1",
}


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def precompute_for_selected_tests(
    request, compute: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``compute(**params)`` for each selected test that uses the calling fixture.

    Scheduler latency dominates jobs on small tables, so running them concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {test.name: pool.submit(compute, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


def make_arrow_table(schema: pa.Schema, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` cast to ``schema``; dates and times may be ISO strings."""
    columns = list(zip(*rows)) or [[] for _ in schema]
    arrays = [
        pa.array(column).cast(field.type) for column, field in zip(columns, schema)
    ]
    return pa.table(arrays, schema=schema)


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write rows of an operational table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(to_arrow_schema(SCHEMAS[table]), rows), path)


def write_tables(folder: Path, tables: Tables, clicks: Sequence[Sequence] = ()) -> str:
    """Write all operational tables (empty if absent from ``tables``) and a generic event log."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    pq.write_table(make_arrow_table(CLICK_SCHEMA, clicks), folder / "events.parquet")
    return str(folder)


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an expression that fails any task that reads it."""
    error_expr = when(col(df.columns[0]).isNotNull(), raise_error("made to fail"))
    return df.withColumn(column, error_expr.otherwise(col(column)))


def run_duckdb_sql(folder: str, query: str) -> pa.Table:
    """Run a complete DuckDB statement against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(connection.sql(query))


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run the library's reference SQL statement ``name`` in DuckDB and return the result."""
    return run_duckdb_sql(folder, plain_sql.load_statement(name))


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows sorted by all columns from left to right, nulls last."""
    return sorted(
        collect_rows(df), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair), [
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            ]


def assert_warehouse_matches_sources(
    folder: str, read_table: model.TableReader
) -> None:
    """Assert that all ten warehouse tables match the reference SQL run on ``folder``."""
    for table, query_name in zip(model.TABLES, WAREHOUSE_SQL, strict=True):
        assert_same(read_table(table), run_reference_sql(folder, query_name))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input columns of each shuffle (Exchange node) in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
