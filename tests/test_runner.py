"""End-to-end tests for running declarations through the Python API and the CLI. All test data is synthetic."""

import json
import logging
from dataclasses import replace
from datetime import date
from importlib import resources
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyflow import Declaration, RunSettings, Table, cli, run_declaration
from tallyflow.errors import DeclarationError, MissingInputError
from tallyflow.jobs.loads.declared import (
    load_age_files,
    load_yearly_files,
    get_yearly_declaration,
)
from tallyflow.plans.audit import audit_outputs
from tallyflow.storage import Location
from tests.comparing import to_multiset, get_query_plan
from tests.declaring import (
    CSV,
    read_data_files,
    csv_input,
    dataflow,
    make_declaration,
    fields_step,
    filter_step,
    folder_output,
    table_output,
    write_lines,
)

HEADER = "provincia;municipio;sexo;total"
YEARLY = csv_input("figures", "/poblacion{{ year }}.csv")
FIRST_DAY = date(2026, 3, 1)
SECOND_DAY = date(2026, 3, 2)
ROWS_AFTER_ONE_LOAD = {"last": 4, "historic": 9, "merged": 4, "raw": 6}


@pytest.fixture
def settings(tmp_path):
    lines_2024 = (
        "P;a;Ambos sexos;3",
        "P;a;Hombres;1",
        "P;a;Mujeres;2",
        "P;gone;;9",
        ";x;Hombres;5",
    )
    write_lines(tmp_path / "in/poblacion2024.csv", HEADER, *lines_2024)
    lines_2025 = ("P;a;Mujeres;2", "P;a;Hombres;2", "P;a;Ambos sexos;5", ";x;Hombres;0")
    write_lines(tmp_path / "in/poblacion2025.csv", HEADER, *lines_2025)
    return RunSettings(
        [2025, 2024], str(tmp_path / "in"), str(tmp_path / "out"), run_date=FIRST_DAY
    )


@pytest.fixture
def run(spark, settings):
    return lambda *dataflows: run_declaration(
        spark, Declaration.from_dict(make_declaration(*dataflows)), settings
    )


@pytest.fixture
def command(spark, tmp_path, settings):
    def run_cli(
        *args, flow=dataflow([YEARLY], [], [table_output("all", "figures", "append")])
    ):
        declaration_path = write_lines(
            tmp_path / "declaration.json", json.dumps(make_declaration(flow))
        )
        return cli.main(
            [
                *args,
                "--declaration",
                declaration_path,
                "--input-dir",
                settings.input_dir,
            ]
        )

    return run_cli


def test_yearly_load_writes_all_four_outputs(spark, settings):
    report = load_yearly_files(spark, settings)
    assert [
        (file.file_id, file.row_count, file.schema.names) for file in report.files
    ] == [
        ("poblacion2024", 5, HEADER.split(";")),
        ("poblacion2025", 4, HEADER.split(";")),
    ]
    assert dict(report.count_outputs().collect()) == ROWS_AFTER_ONE_LOAD
    merged_df = (
        Table(spark, f"{settings.tables_root}/merged")
        .read()
        .select("municipio", "total", "load_date")
    )
    assert to_multiset(merged_df) == to_multiset(
        (*row, FIRST_DAY) for row in [("a", "5"), ("gone", "9"), ("x", "5"), ("x", "0")]
    )


def test_load_on_later_date_appends_without_modifying_existing_partitions(
    spark, tmp_path, settings
):
    load_yearly_files(spark, settings)
    first_partition = tmp_path / "out/historic/load_date=2026-03-01"
    files_before = read_data_files(first_partition)
    report = load_yearly_files(spark, replace(settings, run_date=SECOND_DAY))
    assert dict(report.count_outputs().collect()) == {
        "last": 4,
        "historic": 18,
        "merged": 6,
        "raw": 12,
    }
    assert files_before and read_data_files(first_partition) == files_before


@pytest.mark.parametrize("position", range(4))
def test_restart_completes_load_after_crash_following_any_output(
    spark, settings, monkeypatch, position
):
    original_publish = Location.publish_text

    def fail_before_done_marker(location, text):
        if location.name == f"{position}.done":
            raise OSError("the machine went down")
        original_publish(location, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "publish_text", fail_before_done_marker)
        load_yearly_files(spark, settings)
    restart_report = load_yearly_files(spark, settings)
    assert [output.written for output in restart_report.outputs] == [
        index >= position for index in range(4)
    ]
    rerun_report = load_yearly_files(spark, settings)
    assert not any(output.written for output in rerun_report.outputs)
    assert dict(rerun_report.count_outputs().collect()) == ROWS_AFTER_ONE_LOAD


def test_restart_reuses_original_run_date_and_rejects_changed_settings(
    spark, settings, monkeypatch
):
    def failing_append(*args):
        raise OSError("storage is away")

    named_settings = replace(settings, run_id="spring")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", failing_append)
        load_yearly_files(spark, named_settings)
    for changed_settings in (
        replace(named_settings, years=[2025]),
        replace(named_settings, run_date=SECOND_DAY),
    ):
        with pytest.raises(DeclarationError, match="was started with other"):
            load_yearly_files(spark, changed_settings)
    counts_df = load_yearly_files(
        spark, replace(named_settings, run_date=None)
    ).count_outputs("load_date")
    assert to_multiset(counts_df) == to_multiset(
        (name, FIRST_DAY, count) for name, count in ROWS_AFTER_ONE_LOAD.items()
    )


def test_audit_distinguishes_missing_rows_from_rows_of_other_runs(
    spark, tmp_path, settings
):
    load_yearly_files(spark, settings)
    audit_df = audit_outputs(spark, get_yearly_declaration(), settings)
    assert to_multiset(audit_df) == to_multiset(
        (name, count, 0, 0) for name, count in ROWS_AFTER_ONE_LOAD.items()
    )
    write_lines(
        tmp_path / "in/poblacion2025.csv", HEADER, "P;a;Mujeres;2", "P;a;Mujeres;2"
    )
    audit_df = audit_outputs(spark, get_yearly_declaration(), settings)
    assert to_multiset(audit_df) == to_multiset(
        [
            ("last", 2, 1, 3),
            ("historic", 7, 1, 3),
            ("merged", 3, 1, 2),
            ("raw", 5, 1, 2),
        ]
    )


def test_age_files_are_merged_in_year_order(spark, tmp_path, settings):
    header = "provincia;municipio;seccion;sexo;edad;poblacion"
    write_lines(
        tmp_path / "in/edades2024.csv",
        header,
        "P;a;1;Hombres;0-4;1",
        "P;a;1;Hombres;5-9;2",
    )
    write_lines(
        tmp_path / "in/edades2025.csv",
        header,
        "P;a;1;Hombres;0-4;3",
        "P;a;1;Ambos sexos;0-4;4",
    )
    merged_df = load_age_files(spark, settings)
    assert to_multiset(
        merged_df.select("edad", "poblacion", "file_year")
    ) == to_multiset([("0-4", "3", 2025), ("5-9", "2", 2024)])


def test_missing_file_or_years_fail_before_any_write(spark, tmp_path, settings):
    with pytest.raises(MissingInputError):
        load_yearly_files(spark, replace(settings, years=[2024, 2026]))
    with pytest.raises(DeclarationError, match="no years"):
        load_yearly_files(spark, replace(settings, years=[]))
    assert not (tmp_path / "out").exists()


def test_invalid_expression_fails_before_any_write(run, tmp_path):
    steps = [fields_step("unused", "figures", x="nonsense")]
    outputs = [folder_output("copy", "figures", "append")]
    with pytest.raises(AnalysisException):
        run(dataflow([YEARLY], steps, outputs))
    assert not (tmp_path / "out").exists()


def test_rejects_overwriting_input(run, tmp_path):
    with pytest.raises(DeclarationError, match="own input"):
        run(
            dataflow(
                [YEARLY],
                [],
                [
                    folder_output(
                        "x", "figures", "overwrite", path=(tmp_path / "in").as_uri()
                    )
                ],
            )
        )
    assert (tmp_path / "in/poblacion2024.csv").exists()


def test_parallel_outputs_are_all_written_and_reject_overlapping_paths(run):
    outputs = [
        folder_output("a", "figures", "overwrite"),
        table_output("b", "figures", "append"),
    ]
    flow = {**dataflow([YEARLY], [], outputs), "parallel_outputs": True}
    assert dict(run(flow).count_outputs().collect()) == {"a": 4, "b": 9}
    flow["outputs"].append(folder_output("c", "figures", "append", path="a/below"))
    with pytest.raises(DeclarationError, match="share a folder"):
        run(flow)


@pytest.mark.parametrize("cache_inputs", [True, False])
@pytest.mark.parametrize("schema", [None, "key string, total int"])
def test_dropmalformed_is_consistent_with_and_without_caching(
    spark, tmp_path, settings, cache_inputs, schema
):
    write_lines(
        tmp_path / "in/some.csv",
        "key;total",
        "a;1",
        "short" if schema is None else "b;x",
        "c;3;long",
        "d;4",
    )
    source = csv_input("some", "some.csv", schema=schema) | {
        "spark_options": {**CSV, "mode": "DROPMALFORMED"}
    }
    outputs = [
        folder_output("as_read", "some", "append"),
        folder_output("replaced", "zeroed", "append"),
    ]
    flow = dataflow([source], [fields_step("zeroed", "some", total="0")], outputs)
    report = run_declaration(
        spark,
        Declaration.from_dict(make_declaration(flow)),
        replace(settings, cache_inputs=cache_inputs),
    )
    assert [file.row_count for file in report.files] == [2]
    expected = [
        ("as_read", "a"),
        ("as_read", "d"),
        ("replaced", "a"),
        ("replaced", "d"),
    ]
    assert to_multiset(report.read_outputs().select("output", "key")) == to_multiset(
        expected
    )


def test_quoted_newline_is_preserved_by_default_and_fails_without_multiline(
    spark, tmp_path, settings, caplog
):
    write_lines(tmp_path / "in/poblacion2025.csv", HEADER, 'P;"two', 'lines";Mujeres;5')
    last_df = load_yearly_files(spark, settings).outputs[0].read()
    assert to_multiset(last_df.drop("domain", "load_date")) == to_multiset(
        [("P", "two\nlines", "Mujeres", "5")]
    )
    declaration_path = (
        resources.files("tallyflow.jobs.loads") / "yearly_population.json"
    )
    common_args = [
        "--declaration",
        str(declaration_path),
        "--input-dir",
        settings.input_dir,
        "--option",
        "multiLine=false",
    ]
    run_args = [
        "run",
        "--years-file",
        write_lines(tmp_path / "years", "2025"),
        "--output-dir",
        str(tmp_path / "split"),
    ]
    for command_args in (
        run_args,
        ["compare-years", "2024", "2025"],
        ["check-totals", "2025"],
    ):
        caplog.clear()
        assert cli.main([*command_args, *common_args], spark) == 1
        assert "MALFORMED" in caplog.text
    assert not (tmp_path / "split").exists()


def test_corrected_file_is_reloaded_on_same_date_but_rejected_for_named_run(
    spark, tmp_path, settings
):
    named_settings = replace(
        settings, run_id="spring", output_dir=str(tmp_path / "named")
    )
    for run_settings in (settings, named_settings):
        load_yearly_files(spark, run_settings)
    write_lines(tmp_path / "in/poblacion2025.csv", HEADER, "P;a;Mujeres;999")
    assert to_multiset(
        load_yearly_files(spark, settings).outputs[0].read().select("total")
    ) == to_multiset([("999",)])
    with pytest.raises(DeclarationError, match="inputs have changed"):
        load_yearly_files(spark, named_settings)


@pytest.mark.parametrize("needed_by", ["subquery", "later output"])
def test_rejects_overwriting_input_used_by_subquery_or_later_output(
    run, tmp_path, needed_by
):
    closed_input = csv_input(
        "closed",
        Path(write_lines(tmp_path / "lists/closed.csv", "municipio", "a")).as_uri(),
    )
    predicate = (
        "municipio IN (SELECT municipio FROM closed)"
        if needed_by == "subquery"
        else "true"
    )
    outputs = [
        folder_output("x", "kept", "overwrite", path=(tmp_path / "lists").as_uri())
    ]
    outputs += [folder_output("copy", "closed", "append")] * (
        needed_by == "later output"
    )
    with pytest.raises(DeclarationError, match="own input .*closed.csv"):
        run(
            dataflow(
                [YEARLY, closed_input],
                [filter_step("kept", "figures", predicate)],
                outputs,
            )
        )
    assert (tmp_path / "lists/closed.csv").exists()


def test_downstream_dataflow_reads_upstream_datasets_and_outputs(run, tmp_path):
    upstream_flow = dataflow(
        [YEARLY],
        [filter_step("men", "figures", "sexo = 'Hombres'")],
        [folder_output("copy", "men", "append")],
    )
    copy_input = {
        "name": "copy",
        "type": "file",
        "config": {"path": (tmp_path / "out/copy").as_uri(), "format": "json"},
    }
    downstream_flow = dataflow(
        [copy_input],
        [filter_step("only_2024", "men", "total = '1'")],
        [
            table_output("last", "only_2024", "overwrite"),
            table_output("again", "copy", "append"),
        ],
    )
    assert dict(run(upstream_flow, downstream_flow).count_outputs().collect()) == {
        "copy": 4,
        "again": 4,
    }


def test_window_and_peer_aggregates_are_computed_per_file(run):
    step = fields_step(
        "counted", "figures", by_window="count(*) OVER (PARTITION BY provincia)"
    )
    step["config"]["fields"].append(
        {"name": "by_peers", "expression": "count(*)", "aggregate_within": "provincia"}
    )
    counts_df = run(dataflow([YEARLY], [step])).datasets["counted"].rows
    assert set(to_multiset(counts_df.select("by_window", "by_peers"))) == {
        (4, 4),
        (3, 3),
        (1, 1),
    }


def test_star_expands_to_source_columns_and_previously_added_fields(run):
    fields = fields_step(
        "f",
        "figures",
        n="count(*) OVER () * 2",
        line="concat_ws('(*)', *)",
        all="struct( * )",
    )
    steps = [
        fields,
        filter_step(
            "kept",
            "f",
            "size(json_object_keys(to_json(struct(*)))) = 7 AND total = '3'",
        ),
    ]
    (row,) = run(dataflow([YEARLY], steps)).datasets["kept"].rows.collect()
    assert row.line == "P(*)a(*)Ambos sexos(*)3(*)10"
    assert list(row.all.asDict()) == [*HEADER.split(";"), "n", "line"]


def test_expression_can_reference_file_metadata(run):
    step = fields_step("named", "figures", file="_metadata.file_name")
    outputs = [folder_output(name, "named", "overwrite") for name in ("a", "b")]
    output_df = run(dataflow([YEARLY], [step], outputs)).read_outputs()
    assert to_multiset(output_df.select("file")) == to_multiset(
        [("poblacion2025.csv",)] * 8
    )


def test_declared_steps_allow_predicate_pushdown_and_column_pruning(run):
    steps = [
        fields_step("stamped", "figures", domain="'d'"),
        filter_step("men", "stamped", "sexo = 'Hombres'"),
    ]
    plan = get_query_plan(
        run(dataflow([YEARLY], steps)).datasets["men"].rows.select("total"), "formatted"
    )
    assert "EqualTo(sexo,Hombres)" in plan
    assert "ReadSchema: struct<sexo:string,total:string>" in plan


def test_cli_runs_declaration(spark, tmp_path, command):
    years_file = write_lines(tmp_path / "years.txt", " 2025", "", "2024 ")
    assert (
        command("--years_file", years_file, "--output-dir", str(tmp_path / "out")) == 0
    )
    assert Table(spark, str(tmp_path / "out/tables/all")).read().count() == 9


def test_dry_run_detects_invalid_expression_and_writes_nothing(tmp_path, command):
    years_file = write_lines(tmp_path / "years.txt", "2025")
    args = (
        "--dry-run",
        "--years-file",
        years_file,
        "--output-dir",
        str(tmp_path / "out"),
    )
    assert command(*args) == 0
    assert (
        command(
            *args, flow=dataflow([YEARLY], [fields_step("x", "figures", x="nonsense")])
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_audit_command_fails_after_input_changes(tmp_path, command, caplog):
    args = (
        "--years-file",
        write_lines(tmp_path / "years.txt", "2024", "2025"),
        "--output-dir",
        str(tmp_path / "out"),
    )
    flow = dataflow(
        [YEARLY],
        [],
        [folder_output("each", "figures", "overwrite", path="{{file_id}}")],
    )
    assert command("run", *args, flow=flow) == command("audit", *args, flow=flow) == 0
    write_lines(tmp_path / "in/poblacion2024.csv", HEADER, "P;new;Hombres;1")
    assert command("audit", *args, flow=flow) == 1
    assert "rows are missing from each" in caplog.text


def test_cli_returns_exit_code_one_on_error(tmp_path, command, caplog):
    years_file = write_lines(tmp_path / "years.txt", "1999")
    assert (
        command(
            "run", "--years-file", years_file, "--output-dir", str(tmp_path / "out")
        )
        == 1
    )
    assert "poblacion1999.csv does not exist" in caplog.text
    assert command("run", "--years-file", years_file, flow={"name": "incomplete"}) == 1


def test_cli_requires_years_file(command):
    with pytest.raises(SystemExit):
        command("run")


def test_compare_years_fails_only_if_nothing_changed(tmp_path, command, caplog):
    caplog.set_level(logging.INFO, "tallyflow")
    assert command("compare-years", "2024", "2025") == 0
    assert "4 changed rows" in caplog.text
    assert command("compare-years", "2025", "2025") == 1


def test_check_totals_fails_on_missing_columns_but_not_on_mismatches(
    tmp_path, command, caplog
):
    caplog.set_level(logging.INFO, "tallyflow")
    assert command("check-totals", "2025") == 0
    assert "1 totals that do not add up" in caplog.text
    write_lines(tmp_path / "in/poblacion2026.csv", "provincia;municipio;poblacion")
    assert command("check-totals", "2026") == 1
    assert "lacks the columns sexo, total" in caplog.text
