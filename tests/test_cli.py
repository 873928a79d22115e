"""Tests for the command-line interface."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import JOBS
from tallyhouse.plans.build import BuildRecord
from tallyhouse.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, write_sources

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    listed_jobs = {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if line
    }
    assert listed_jobs == set(JOBS)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [job for job in JOBS if f"| `{job}`" not in jobs_doc] == []


def test_build_check_restart_and_stale_commands(spark, tmp_path, capsys, monkeypatch):
    issues = [{"id": 1, "assignee": "ann"}, {"id": 2, "assignee": "bo"}]
    source_args = ["--source", write_sources(tmp_path / "raw", tracker_issues=issues)]
    target_args = ["--target", str(tmp_path / "target")]
    build_args = [
        "--tag",
        "product",
        "engineering",
        "--with-inputs",
        "--run-date",
        "2024-05-06",
    ]
    assert (
        main(
            ["build", *source_args, *target_args, *build_args, "--database", "from_cli"]
        )
        == 0
    )
    assert BuildRecord.of(Warehouse(spark, target_args[1])).run_date == date(2024, 5, 6)
    assert spark.table("from_cli.engineering_health").count() == 2
    assert main(["restart", *source_args, *target_args]) == 0

    assert main(["check", *target_args]) == 1
    assert "FAIL  unique on engineering_health.open_issues" in capsys.readouterr().out

    # Simulate a new process, which treats all stored files as written by an earlier run.
    monkeypatch.setattr("tallyhouse.sources.swap._own_writes", set())
    assert (
        main(["build", *source_args, *target_args, "--table", "product_feedback"]) == 0
    )
    capsys.readouterr()
    assert main(["stale", *target_args]) == 0
    stale_dirs = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    backup_names = {path.name for folder in stale_dirs for path in folder.glob("old/*")}
    assert backup_names == {"notes", "tables-product_feedback"}


def test_run_forwards_options_and_publishes(spark, tmp_path):
    accounts = [{"id": "A", "_synced": datetime(2024, 1, 1)}]
    source_args = ["--source", write_sources(tmp_path / "raw", crm_accounts=accounts)]
    options = [
        "--checked-at",
        "2024-01-01T00:01:00",
        "--publish-to",
        str(tmp_path / "out"),
    ]
    assert main(["run", "source_freshness", *source_args, *options]) == 0
    ages = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").dropna(), "source", "age_seconds"
    )
    assert ages == [("crm_accounts", 60)]


def test_unknown_table_prints_error(tmp_path, capsys):
    assert (
        main(
            ["build", "--source", "raw", "--target", str(tmp_path), "--table", "sales"]
        )
        == 2
    )
    assert capsys.readouterr().err == "tallyhouse: unknown tables or tags: sales\n"
