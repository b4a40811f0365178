from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from recadero.operators.footprint import RangeFilter
from recadero.plans.housekeeping import superseded_folders
from recadero.sources.store import (
    MAX_FOLDERS_PER_PARTITION,
    MissingTableError,
    RangePartitioning,
    Store,
)
from tests.support import (
    make_arrow_table,
    with_failing_column,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark):
    schema = pa.schema({"id": pa.int64(), "name": pa.string()})
    return lambda *rows: spark.createDataFrame(make_arrow_table(schema, rows)).coalesce(
        1
    )


@pytest.fixture
def store(spark, table, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("names", table((1, "a"), (2, "b"), (None, "c")), key=["id"])
    store.commit(note=1)
    return store


def read_published_rows(store):
    return collect_sorted_rows(Store(store.spark, store.root).read("names"))


def test_opening_missing_store_creates_no_files(spark, tmp_path):
    with pytest.raises(MissingTableError, match="no published table names"):
        Store(spark, tmp_path / "absent").read("names")
    assert not (tmp_path / "absent").exists()


def test_commit_publishes_tables_and_metadata_atomically(spark, store, table):
    rows_before = read_published_rows(store)
    pre_commit_reader = Store(spark, store.root)
    store.replace("names", table((9, "z")))
    store.append("others", table((8, "y")))
    assert read_published_rows(store) == rows_before and "others" not in Store(
        spark, store.root
    )

    store.commit(note=2)
    post_commit_reader = Store(spark, store.root)
    assert (read_published_rows(store), post_commit_reader.notes) == (
        [(9, "z")],
        {"note": 2},
    )
    assert collect_rows(post_commit_reader.read("others")) == [(8, "y")]
    assert collect_sorted_rows(pre_commit_reader.read("names")) == rows_before


def test_failed_write_leaves_table_unchanged(store):
    rows_before = read_published_rows(store)
    with pytest.raises(Exception, match="made to fail"):
        store.replace("names", with_failing_column(store.read("names"), "name"))
    store.commit()
    assert read_published_rows(store) == rows_before


def test_upsert_applies_latest_change_per_key(store, table):
    is_deleted = col("name") == "gone"
    store.upsert("names", table((1, "gone"), (None, "d"), (3, "e")), deleted=is_deleted)
    store.upsert("names", table((1, "back"), (2, "gone"), (3, "f")), deleted=is_deleted)
    store.commit()
    assert read_published_rows(store) == [(1, "back"), (3, "f"), (None, "d")]


def test_repeated_batches_are_compacted_and_rewrite_only_affected_partitions(
    spark, table, tmp_path
):
    store = Store(spark, tmp_path)
    expected = dict.fromkeys(range(-10, 30), "old")
    store.declare(
        "names", "id bigint, name string", ["id"], RangePartitioning("id", 10)
    )
    store.append("names", table(*expected.items()))
    unaffected_files = {
        path for path in store.read("names").inputFiles() if "range=1/" not in path
    }
    for batch in range(30):
        expected |= {100 + batch: "new", 10 + batch % 10: f"edit {batch}"}
        store.append("names", table((100 + batch, "new")))
        store.upsert("names", table((10 + batch % 10, f"edit {batch}")))
        store.commit()

    reopened_store = Store(spark, tmp_path)
    df = reopened_store.read("names")
    assert reopened_store.version == 30 and collect_sorted_rows(df) == sorted(
        expected.items()
    )
    assert "Join" not in get_physical_plan(df) and unaffected_files <= set(
        df.inputFiles()
    )
    files_per_partition = Counter(path.split("/")[-2] for path in df.inputFiles())
    assert max(files_per_partition.values()) <= MAX_FOLDERS_PER_PARTITION
    pruned_df = reopened_store.read("names", RangeFilter.of_ids(table((-3, "")), "id"))
    assert [path.split("/")[-2] for path in pruned_df.inputFiles()] == ["_range=-1"]


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_writer = Store(spark, store.root)
    store.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_superseded_folders_are_listed_but_not_deleted(spark, store, table):
    (old_folder,) = store.folders()
    store.replace_partitions("names", table((9, "z")), "name")
    store.commit()
    assert collect_rows(superseded_folders(spark, store.root)) == [(old_folder,)]
    assert Path(old_folder).exists()


def test_upsert_supersedes_only_rewritten_partition(spark, store, table):
    store.replace("names", table((1, "a"), (1 << 30, "b")), key=["id"])
    rewritten_partition, unchanged_partition = sorted(store.partitions())
    store.upsert("names", table((1, "c")))
    store.commit()
    superseded = collect_rows(superseded_folders(spark, store.root))
    assert (rewritten_partition,) in superseded and not any(
        unchanged_partition.startswith(folder) for (folder,) in superseded
    )
