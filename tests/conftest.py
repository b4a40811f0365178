from __future__ import annotations

from collections import defaultdict

import pytest
from recadero.session import build_session
from recadero.sources.store import Store
from tests.datasets import GOLDEN_TABLES, generate_messy_clicks, generate_messy_tables
from tests.support import (
    LARGE_INPUT_CONF,
    get_data_folder,
    get_shuffled_columns,
    write_tables,
)

# The suite runs thousands of jobs that are too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries a failed task once, mimicking cluster retries."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {FAST_STARTUP_JVM_OPTIONS}",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark):
    """Provide a session that treats every table as large and uses a time zone with DST."""
    session = spark.newSession()
    for key, value in {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def golden(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("golden"), GOLDEN_TABLES)


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        generate_messy_tables(),
        generate_messy_clicks(),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def shuffles(monkeypatch):
    """Record the columns of each shuffle upstream of a write during the test, keyed by table name."""
    shuffles_by_table = defaultdict(list)
    original_write = Store._write

    def recording_write(store, name, df, *args, **kwargs):
        shuffles_by_table[name] += get_shuffled_columns(df)
        return original_write(store, name, df, *args, **kwargs)

    monkeypatch.setattr(Store, "_write", recording_write)
    return shuffles_by_table
