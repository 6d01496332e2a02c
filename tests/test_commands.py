"""Tests for CLI commands that do not take a declaration. All file contents are synthetic."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import tallyflow
from tallyflow import Table, cli
from tallyflow.jobs.catalog import JOBS
from tallyflow.jobs.demography.trends import top_movers
from tests.comparing import to_multiset
from tests.declaring import write_lines

HEADER = "provincia;municipio;sexo;total"


@pytest.fixture
def command(spark):
    return lambda *args: cli.main(list(map(str, args)), spark)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_help_lists_every_job(command, capsys):
    with pytest.raises(SystemExit):
        command("job", "--help")
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_and_requires_explicit_overwrite(
    spark, tmp_path, small_dir, command
):
    args = (
        "job",
        "top_movers",
        "--data-dir",
        small_dir,
        "--count",
        1,
        "--result",
        tmp_path / "movers",
    )
    assert command(*args) == 0
    assert to_multiset(spark.read.parquet(str(tmp_path / "movers"))) == to_multiset(
        top_movers(spark, small_dir, count=1)
    )
    assert command(*args) == 1
    assert command(*args, "--result-mode", "overwrite") == 0


def test_job_prints_result_and_defaults_run_date_to_today(small_dir, command, capsys):
    start_date = date.today()
    assert command("job", "add_fields_chain", "--data-dir", small_dir) == 0
    stdout = capsys.readouterr().out
    assert str(start_date) in stdout or str(date.today()) in stdout
    assert (
        command(
            "job",
            "add_fields_chain",
            "--data-dir",
            small_dir,
            "--run-date",
            "2001-02-03",
        )
        == 0
    )
    assert "2001-02-03" in capsys.readouterr().out


def test_check_fails_above_threshold_and_still_writes_findings(
    spark, tmp_path, small_dir, command
):
    args = ("job", "strict_sex_reconciliation", "--data-dir", small_dir, "--fail-above")
    assert command(*args, 0, "--result", tmp_path / "findings") == 1
    assert command(*args, spark.read.parquet(str(tmp_path / "findings")).count()) == 0


def test_follow_processes_available_files(tmp_path, command, table):
    args = (
        "follow",
        "yearly-files",
        "--feed-dir",
        tmp_path / "in",
        "--progress-dir",
        tmp_path / "progress",
    )
    for year in (2024, 2025):
        write_lines(tmp_path / f"in/poblacion{year}.csv", HEADER, "P;a;Hombres;1")
        write_lines(tmp_path / f"in/notes{year}.txt", "not a delivery")
        assert (
            command(*args, "--table", table.path, "--option", "pathGlobFilter=*.csv")
            == 0
        )
    assert to_multiset(table.read().select("file_id")) == to_multiset(
        [("poblacion2024",), ("poblacion2025",)]
    )


def test_backfill_loads_listed_files(spark, tmp_path, command, table):
    write_lines(tmp_path / "old.csv", HEADER, "P;a;H;1")
    listing_df = spark.sql(
        "SELECT 'old.csv' AS file_path, 2001 AS file_year, TIMESTAMP_NTZ '2002-01-01' AS modified_at"
    )
    listing_df.write.parquet(str(tmp_path / "listing"))
    assert (
        command(
            "backfill",
            "--archive-dir",
            tmp_path,
            "--listing",
            tmp_path / "listing",
            "--table",
            table.path,
        )
        == 0
    )
    assert to_multiset(table.read()) == to_multiset(
        [(2001, "P", "a", "H", "1", "old.csv")]
    )


def test_compacts_and_exports_table_and_lists_unused_files(
    spark, tmp_path, command, table
):
    table.append(spark.range(60, numPartitions=6))
    assert (
        command("compact", "--table", table.path, "--key", "id", "--max-files", 5) == 0
    )
    assert (
        command(
            "read-table",
            "--table",
            table.path,
            "--result",
            tmp_path / "rows",
            "--result-format",
            "json",
        )
        == 0
    )
    assert (
        command("unused-files", "--table", table.path, "--result", tmp_path / "unused")
        == 0
    )
    assert to_multiset(spark.read.json(str(tmp_path / "rows"))) == to_multiset(
        spark.range(60)
    )
    assert spark.read.parquet(str(tmp_path / "unused")).count() == 6


def test_cli_process_creates_spark_session_and_exits_with_code_1_on_error(tmp_path):
    args = (
        "-m",
        "tallyflow",
        "read-table",
        "--master",
        "local[1]",
        "--table",
        str(tmp_path),
    )
    result = subprocess.run(
        [sys.executable, *args],
        cwd=Path(tallyflow.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == 1
    assert "there is no table" in result.stderr
