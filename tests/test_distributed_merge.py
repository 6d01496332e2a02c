"""Tests for merges that exceed the per-task row limit. All data is synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tallyflow import Declaration, RunSettings, run_declaration
from tallyflow.jobs.loads.declared import load_age_files
from tallyflow.operators import spread
from tallyflow.sinks import table
from tallyflow.sources import family
from tests.comparing import to_multiset, get_query_plan
from tests.declaring import (
    csv_input,
    dataflow,
    make_declaration,
    fields_step,
    filter_step,
    table_output,
    write_lines,
)

HEADER = "provincia;municipio;seccion;sexo;edad;poblacion"
ROWS_PER_TASK = 200


@pytest.fixture
def settings(tmp_path, monkeypatch):
    """Return run settings and lower the row limits so that a few thousand rows count as a large input."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(table, "SORTED_ROWS_PER_FILE", ROWS_PER_TASK)
    return RunSettings(
        [1, 2], str(tmp_path), str(tmp_path / "out"), run_date=date(2026, 3, 1)
    )


def max_partition_size(df, partition_col):
    return max(size for _, size in df.groupBy(partition_col).count().collect())


@pytest.mark.parametrize(("sections", "repeats"), [(500, 0), (2_000, 0), (500, 2_000)])
def test_age_load_bounds_rows_sorted_per_task(
    spark, tmp_path, settings, monkeypatch, sections, repeats
):
    captured_dfs = []
    deduplicate = family.latest_per_key

    def spy_deduplicate(df, *args, **kwargs):
        captured_dfs.append(df)
        return deduplicate(df, *args, **kwargs)

    monkeypatch.setattr(family, "latest_per_key", spy_deduplicate)
    for year in settings.years:
        lines = [
            f"P;a;{section};Hombres;0-4;{year}"
            for section in [*range(sections), *[0] * repeats]
        ]
        write_lines(tmp_path / f"edades{year}.csv", HEADER, *lines)
    stored_df = load_age_files(spark, settings)

    assert to_multiset(stored_df.select("seccion", "poblacion")) == to_multiset(
        [(str(section), "2") for section in range(sections)]
    )
    repartitioned_df, *skewed_dfs = captured_dfs
    assert (
        max_partition_size(repartitioned_df, spark_partition_id()) < 2 * ROWS_PER_TASK
    )
    assert max_partition_size(stored_df, input_file_name()) < 2 * ROWS_PER_TASK
    assert len(skewed_dfs) == bool(repeats)
    assert not any("Exchange" in get_query_plan(df) for df in skewed_dfs)


@pytest.mark.parametrize("count_rows", [True, False])
@pytest.mark.parametrize("repeats", [1, ROWS_PER_TASK])
def test_age_load_deduplicates_null_keys_per_file_and_other_keys_globally(
    spark, tmp_path, settings, repeats, count_rows
):
    stale_lines = ["P;;1;Hombres;0-4;0", "P;a;1;Hombres;0-4;0"] * repeats
    year1_lines = [
        "P;;1;Hombres;0-4;1",
        "P;a;1;Hombres;;2",
        "P;b;1;Mujeres;0-4;3",
        "P;b;1;;0-4;4",
        ";;;;;",
    ]
    year2_lines = [
        "P;;1;Hombres;0-4;5",
        "P;a;1;Hombres;;6",
        "P;a;1;Hombres;0-4;",
        "P;b;1;Ambos sexos;0-4;7",
    ]
    for year, lines in {
        1: [*stale_lines, *year1_lines],
        2: [*stale_lines, *year2_lines],
        3: [],
    }.items():
        write_lines(tmp_path / f"edades{year}.csv", HEADER, *lines)
    stored_df = load_age_files(
        spark, replace(settings, years=[1, 2, 3], count_rows=count_rows)
    )
    assert to_multiset(
        stored_df.select("municipio", "edad", "poblacion", "file_year")
    ) == to_multiset(
        [
            (None, "0-4", "1", 1),
            (None, "0-4", "5", 2),
            ("a", None, "2", 1),
            ("a", None, "6", 2),
            ("a", "0-4", None, 2),
            ("b", "0-4", "3", 1),
        ]
    )


def test_age_load_of_header_only_file_creates_empty_table(spark, tmp_path, settings):
    write_lines(tmp_path / "edades1.csv", HEADER)
    assert load_age_files(spark, replace(settings, years=[1])).isEmpty()


@pytest.mark.parametrize(
    ("step", "key", "is_spread", "totals"),
    [
        (filter_step("lines", "source", "total > 1"), "PLACE", True, ["2", "3"]),
        (fields_step("lines", "source", Place="'all'"), "place", False, ["3"]),
        (
            fields_step("lines", "source", code="upper(place)"),
            "code",
            False,
            ["2", "3"],
        ),
    ],
    ids=["read", "replaced", "added"],
)
def test_merge_uses_key_statistics_only_for_unmodified_source_keys(
    spark, tmp_path, settings, step, key, is_spread, totals
):
    write_lines(tmp_path / "f1.csv", "place;total;note", "a;1;x", "b;2;y")
    write_lines(tmp_path / "f2.csv", "place;total", "a;3")
    output = table_output(
        "kept", "lines", "merge", primary_key=key, distribute_by=key, widen=True
    )
    declaration = make_declaration(
        dataflow([csv_input("source", "f{{ year }}.csv")], [step], [output])
    )
    report = run_declaration(spark, Declaration.from_dict(declaration), settings)

    dataset = report.datasets["lines"]
    assert [file.row_count for file in report.files] == [2, 1]
    assert sum(dataset.row_counts().values()) == dataset.rows.count()
    assert bool(dataset.spread) == is_spread
    assert sorted(row.total for row in report.outputs[0].read().collect()) == totals


def test_hot_key_deduplication_respects_collation(spark, settings):
    df = spark.range(2 * ROWS_PER_TASK).selectExpr(
        "collate(if(id = 0, 'A', 'a'), 'UTF8_LCASE') AS key", "id"
    )
    latest_df = (
        family.FileFamily.of_frame(df, "f")
        .counted_by(["key"])
        .last_line_per_key(["key"])
    )
    assert to_multiset(latest_df.select("id")) == to_multiset(
        [(2 * ROWS_PER_TASK - 1,)]
    )


def test_task_count_scales_with_rows_and_plateaus_at_soft_limit():
    task_counts = [
        spread.estimate_task_count(row_count, 10, 200)
        for row_count in (0, 11, 2_000, 8_000, 80_000)
    ]
    assert task_counts == [1, 2, 200, 200, 2_000]
