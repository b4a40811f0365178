from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from recadero.session import (
    dropping_intermediates,
    materialize,
    get_shared_folder,
    map_concurrently,
    run_concurrently,
)


def make_fake_cluster_session(conf, master="yarn"):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_dropping_intermediates_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(5))
    with dropping_intermediates():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
    paths = (Path(urlparse(df.inputFiles()[0]).path) for df in (outer_df, inner_df))
    assert [path.exists() for path in paths] == [True, False]


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_fake_cluster_session({}, master))


def test_local_session_uses_and_cleans_up_temp_dir_without_setting_checkpoint_dir(
    tmp_path,
):
    script = """
from recadero.session import build_session, materialize
spark = build_session("local[1]")
print(materialize(spark.range(3)).inputFiles()[0], spark.sparkContext.getCheckpointDir())
"""
    env_paths = dict(
        TMPDIR=tmp_path, SPARK_CONF_DIR=tmp_path, PYTHONPATH=Path(__file__).parents[1]
    )
    env = os.environ | {name: str(path) for name, path in env_paths.items()}
    stdout = subprocess.check_output([sys.executable, "-c", script], env=env, text=True)
    assert f"{tmp_path}/recadero-" in stdout and stdout.split()[-1] == "None"
    assert list(tmp_path.glob("recadero-*")) == []


@pytest.mark.parametrize("at_once", [1, 4])
def test_map_concurrently_yields_in_order_until_first_failure(spark, at_once):
    results = map_concurrently(spark, lambda n: 6 // n, [1, 2, 0, 3], at_once)
    assert [next(results), next(results)] == [6, 3]
    with pytest.raises(ZeroDivisionError):
        next(results)
