"""Tests for declarations with table inputs, joins, aggregations and schema drift. All data is synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallyflow import Declaration, RunSettings, Table, run_declaration
from tallyflow.errors import DeclarationError, MissingInputError, SchemaError
from tallyflow.jobs.exports.declared import export_archive
from tallyflow.jobs.loads.declared import (
    load_yearly_files,
    merge_archive_years,
    refresh_and_publish,
)
from tests.comparing import to_multiset
from tests.declaring import (
    csv_input,
    dataflow,
    make_declaration,
    fields_step,
    table_output,
    write_lines,
)

HEADER = "provincia;municipio;sexo;total"
ARCHIVE = csv_input("archive", "archivo/poblacion{{ year }}.csv")
REGIONS = csv_input("regions", "regions.csv")


@pytest.fixture
def settings(tmp_path):
    write_lines(
        tmp_path / "in/archivo/poblacion1.csv", HEADER, "P;a;H;1", "P;b;H;2", "P;;H;3"
    )
    write_lines(
        tmp_path / "in/archivo/poblacion2.csv",
        "SEXO;provincia;municipio;poblacion",
        "H;P;a;10",
        "H;Q;c;30",
    )
    write_lines(tmp_path / "in/archivo/poblacion3.csv", f"{HEADER};notas", "P;b;H;;")
    write_lines(tmp_path / "in/regions.csv", "PROVINCIA;region;total", "P;north;99")
    return RunSettings(
        [1, 2, 3],
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        run_date=date(2026, 3, 1),
    )


@pytest.fixture
def run(spark, settings):
    def run_flow(*sections, years=settings.years):
        return run_declaration(
            spark,
            Declaration.from_dict(make_declaration(dataflow(*sections))),
            replace(settings, years=years),
        )

    return run_flow


def make_step(step_type, source, config):
    return {"name": step_type, "type": step_type, "input": source, "config": config}


@pytest.mark.parametrize("runs", [[[1, 2, 3]], [[1], [2, 3]], [[1], [2], [3]]], ids=len)
def test_merge_with_schema_evolution_preserves_columns_missing_from_later_files(
    spark, settings, runs
):
    for years in runs:
        merged_df = merge_archive_years(spark, replace(settings, years=years))
    expected = [
        ("a", "1", "10", None),
        ("b", None, None, None),
        ("c", None, "30", None),
    ]
    assert to_multiset(
        merged_df.select("municipio", "total", "poblacion", "notas")
    ) == to_multiset(expected)


@pytest.mark.parametrize("mode", ["merge", "append"])
def test_schema_enforcement_rejects_and_names_mismatched_file(
    spark, settings, run, mode
):
    output = table_output("kept", "archive", mode, primary_key="municipio")
    rows_before = to_multiset(run([ARCHIVE], [], [output], years=[1]).outputs[0].read())
    with pytest.raises(
        SchemaError,
        match="poblacion2 do not fit the table: total is missing; poblacion is new",
    ):
        run([ARCHIVE], [], [output], years=[1, 2])
    assert to_multiset(Table(spark, settings.place_table("kept")).read()) == rows_before


def test_yearly_load_rejects_renamed_column_even_for_new_table(spark, settings):
    with pytest.raises(SchemaError, match="total is missing"):
        load_yearly_files(
            spark,
            replace(settings, years=[1, 2], input_dir=f"{settings.input_dir}/archivo"),
        )
    assert not Table(spark, settings.place_table("merged")).exists()


def test_each_export_directory_preserves_source_file_schema(spark, settings):
    exports = export_archive(spark, settings)
    assert {name: ";".join(df.columns) for name, df in exports.items()} == {
        "poblacion1": f"{HEADER};domain",
        "poblacion2": "SEXO;provincia;municipio;poblacion;domain",
        "poblacion3": f"{HEADER};notas;domain",
        "last": f"{HEADER};notas;domain",
    }
    assert to_multiset(exports["last"]) == to_multiset(
        [("P", "b", "H", None, None, "demography")]
    )


def test_field_shadowing_column_in_one_file_is_added_to_all_files(run):
    steps = [fields_step("set", "archive", total="'0'")]
    outputs = [table_output("last", "set", "overwrite")]
    stored_df = run([ARCHIVE], steps, outputs, years=[1, 2]).outputs[0].read()
    assert stored_df.columns == ["SEXO", "provincia", "municipio", "poblacion", "total"]


def test_publish_reads_from_table_in_same_and_later_runs(spark, tmp_path, settings):
    publish = Declaration.from_package(
        "tallyflow.jobs.loads", "refresh_and_publish.json"
    ).only(["publish"])
    with pytest.raises(MissingInputError, match="no table"):
        run_declaration(spark, publish, settings)
    write_lines(
        tmp_path / "in/poblacion1.csv",
        HEADER,
        "P;a;Hombres;1",
        "P;b;Hombres;2",
        "P;b;Ambos sexos;2",
    )
    write_lines(tmp_path / "in/poblacion2.csv", HEADER, "P;a;Hombres;3")
    refresh_and_publish(spark, replace(settings, years=[1], run_date=date(2020, 1, 1)))
    published = to_multiset(
        refresh_and_publish(spark, replace(settings, years=[2])).select(
            "municipio", "total", "refreshed"
        )
    )
    assert published == to_multiset([("a", "3", True), ("b", "2", False)])
    republished_df = run_declaration(spark, publish, settings).outputs[0].read()
    assert (
        to_multiset(republished_df.select("municipio", "total", "refreshed"))
        == published
    )


@pytest.mark.parametrize(
    ("how", "counts"), [("inner", [("north", 5)]), ("left", [("north", 5), (None, 1)])]
)
def test_join_and_aggregate_span_all_files(run, how, counts):
    join = make_step(
        "join",
        "archive",
        {"with": "regions", "on": "provincia", "how": how, "columns": "region"},
    )
    aggregate = make_step(
        "aggregate",
        "join",
        {"group_by": "region", "fields": [{"name": "lines", "expression": "count(*)"}]},
    )
    report = run(
        [ARCHIVE, REGIONS],
        [join, aggregate],
        [table_output("summary", "aggregate", "overwrite")],
    )
    assert to_multiset(report.outputs[0].read()) == to_multiset(counts)


def test_anti_join_returns_unmatched_rows(run):
    join = make_step(
        "join", "archive", {"with": "regions", "on": "provincia", "how": "anti"}
    )
    assert to_multiset(
        run([ARCHIVE, REGIONS], [join]).datasets["join"].rows.select("municipio")
    ) == to_multiset([("c",)])


@pytest.mark.parametrize(
    ("kind", "config", "error"),
    [
        ("join", {"with": "nowhere", "on": "provincia"}, DeclarationError),
        ("join", {"with": "regions", "on": "municipio"}, SchemaError),
        ("join", {"with": "regions", "on": "provincia"}, SchemaError),
        ("aggregate", {"group_by": "nothing", "fields": []}, SchemaError),
        (
            "aggregate",
            {"fields": [{"name": "n", "expression": "sum(nothing)"}]},
            AnalysisException,
        ),
    ],
)
def test_unknown_or_conflicting_names_fail_before_any_write(
    run, tmp_path, kind, config, error
):
    with pytest.raises(error):
        run(
            [ARCHIVE, REGIONS],
            [make_step(kind, "archive", config)],
            [table_output("copy", "regions", "append")],
        )
    assert not (tmp_path / "out").exists()


def test_delta_output_warns_about_delta_lake_incompatibility(caplog):
    output = table_output("copy", "regions", "append") | {"type": "delta"}
    Declaration.from_dict(make_declaration(dataflow([REGIONS], [], [output])))
    assert "Delta Lake readers cannot open" in caplog.text
