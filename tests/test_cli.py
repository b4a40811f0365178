from __future__ import annotations

import json
from pathlib import Path

from recadero.cli import build_parser, main
from recadero.jobs import JOBS
from recadero.sources.database import Database
from recadero.sources.operational import open_sources
from tests.support import assert_same, collect_rows


def test_help_and_readme_list_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    help_text = build_parser().format_help()
    assert [
        job for job in JOBS if f"  {job} " not in help_text or f"`{job}`" not in readme
    ] == []


def test_prints_result_up_to_limit(spark, golden, capsys):
    assert main(["top_sites", golden, "--limit", "1"], spark) == 0
    stdout = capsys.readouterr().out
    assert "Norte (Acme)" in stdout and "Sur (Acme)" not in stdout


def test_accepts_nested_config_options_and_saves_result(spark, golden, tmp_path):
    calendar_args = ["--calendar-first", "2028-02-28", "--calendar-last", "2028-03-01"]
    save_args = ["--save", str(tmp_path / "days"), "--format", "csv"]
    assert (
        main(
            [
                "dim_date",
                golden,
                str(tmp_path / "warehouse"),
                *calendar_args,
                *save_args,
            ],
            spark,
        )
        == 0
    )
    dates_df = spark.read.csv(str(tmp_path / "days"), header=True).select(
        "Fecha_Completa"
    )
    assert collect_rows(dates_df) == [("2028-02-28",), ("2028-02-29",), ("2028-03-01",)]


def test_reads_database_source_from_connection_file(spark, golden, tmp_path):
    database = Database.embedded()
    clients_df = open_sources(spark, golden).clients
    database.replace("FIRMS", clients_df)
    config_path = tmp_path / "database.json"
    landing_path = tmp_path / "landing"
    config_path.write_text(
        json.dumps({"url": database.url, "relations": {"cliente": "FIRMS"}})
    )
    assert (
        main(
            [
                "source_extract",
                str(config_path),
                str(landing_path),
                "--tables",
                "cliente",
            ],
            spark,
        )
        == 0
    )
    assert_same(open_sources(spark, landing_path).clients, clients_df)


def test_missing_warehouse_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["query_warehouse", str(tmp_path), "SELECT 1"], spark) == 1
    assert "holds no published table" in capsys.readouterr().err


def test_analysis_of_operational_tables_accepts_custom_calendar(spark, sample, capsys):
    for options in ([], ["--calendar-last", "2026-12-31"]):
        assert main(["services_by_month", sample, *options], spark) == 0
        assert ("Enero 2026" in capsys.readouterr().out) == bool(options)
