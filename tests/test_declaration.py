"""Tests that declaration validation reports errors and their locations without a Spark session."""

from pathlib import Path

import pytest

from tallyflow import Declaration, RunSettings, jobs
from tallyflow.errors import DeclarationError
from tallyflow.sources.files import file_id, parse_years
from tests.declaring import (
    csv_input,
    dataflow,
    make_declaration,
    fields_step,
    filter_step,
    folder_output,
    table_output,
)

SOURCE = csv_input("source", "in.csv")


def validate(declaration):
    return Declaration.from_dict(declaration).trace_datasets()


@pytest.mark.parametrize(
    ("declared", "complaint"),
    [
        ([], "must be an object"),
        ({}, "'dataflows' is missing"),
        (make_declaration(), "'dataflows' is empty"),
        ({"dataflows": {}}, "must be a list"),
        (
            make_declaration(dataflow([{**SOURCE, "type": "queue"}])),
            r"inputs\[0\]: unknown type 'queue'",
        ),
        (
            make_declaration(dataflow([{**SOURCE, "config": {"path": "in.csv"}}])),
            r"config: 'format' is missing",
        ),
        (make_declaration(dataflow([SOURCE, SOURCE])), "'source' is defined twice"),
        (
            make_declaration(
                dataflow([SOURCE], [{**fields_step("a", "source"), "type": "pivot"}])
            ),
            "unknown type 'pivot'",
        ),
        (
            make_declaration(dataflow([SOURCE], [fields_step("a", "source", x=" ")])),
            "'expression' is missing",
        ),
        (
            make_declaration(dataflow([SOURCE], [filter_step("a", "source", None)])),
            "'filter' is missing",
        ),
        (
            make_declaration(
                dataflow(
                    [SOURCE],
                    [filter_step("a", "b", "true"), fields_step("b", "source")],
                )
            ),
            "dataset 'b'",
        ),
        (
            make_declaration(
                dataflow([SOURCE], [], [folder_output("out", "other", "append")])
            ),
            "unknown dataset 'other'",
        ),
        (
            make_declaration(
                dataflow([SOURCE], [], [folder_output("out", "source", "merge")])
            ),
            "unknown save mode",
        ),
        (
            make_declaration(
                dataflow([SOURCE], [], [table_output("out", "source", "ignore")])
            ),
            "unknown save_mode",
        ),
        (
            make_declaration(
                dataflow([SOURCE], [], [table_output("out", "source", "merge")])
            ),
            "needs key columns",
        ),
        (
            make_declaration(
                dataflow(
                    [SOURCE],
                    [],
                    [table_output("out", "source", "merge", primary_key=[1])],
                )
            ),
            "hold names",
        ),
        (
            make_declaration(
                dataflow(
                    [],
                    [],
                    [
                        table_output(
                            "out", "source", "merge", primary_key="a", distribute_by="b"
                        )
                    ],
                )
            ),
            "'distribute_by' must name columns",
        ),
        (
            make_declaration(
                dataflow(
                    [SOURCE],
                    [],
                    [{**folder_output("o", "source", "append"), "type": "mail"}],
                )
            ),
            "'mail'",
        ),
    ],
)
def test_rejects_invalid_declaration(declared, complaint):
    with pytest.raises(DeclarationError, match=complaint):
        validate(declared)


@pytest.mark.parametrize("key", ["name", "inputs", "transformations", "outputs"])
def test_rejects_dataflow_missing_required_key(key):
    incomplete = {name: value for name, value in dataflow().items() if name != key}
    with pytest.raises(DeclarationError, match=rf"dataflows\[1\]: '{key}' is missing"):
        validate(make_declaration(dataflow(), incomplete))


def test_warns_on_misspelled_optional_key(caplog):
    validate(
        make_declaration(
            dataflow(
                [SOURCE], [], [folder_output("out", "source", "append", partiton="day")]
            )
        )
    )
    (warning,) = caplog.messages
    assert "outputs[0].config.partiton" in warning


@pytest.mark.parametrize(
    "path",
    sorted(Path(jobs.__file__).parent.rglob("*.json")),
    ids=lambda path: path.name,
)
def test_bundled_declaration_has_only_known_keys(caplog, path):
    assert Declaration.from_json(path.read_text("utf-8")).dataflows
    assert not caplog.messages


def test_rejects_invalid_json():
    with pytest.raises(DeclarationError, match="not JSON"):
        Declaration.from_json('{"dataflows": [')


def test_dataflow_can_reference_datasets_from_earlier_dataflow():
    declaration = make_declaration(
        dataflow([SOURCE], [fields_step("a", "source")]),
        dataflow([], [fields_step("b", "a")]),
    )
    assert {
        step.name: origin.name for step, (origin,) in validate(declaration).items()
    } == {"a": "source", "b": "source"}


def test_later_dataflow_can_redefine_dataset_name():
    flows = (
        dataflow([csv_input("source", path)], [fields_step("a", "source")])
        for path in ("one.csv", "two.csv")
    )
    assert [
        origin.source.path for (origin,) in validate(make_declaration(*flows)).values()
    ] == ["one.csv", "two.csv"]


def test_primary_key_accepts_string_and_output_name_is_optional():
    output = {
        **table_output("out", "source", "merge", primary_key="place"),
        "name": None,
        "type": "delta",
    }
    (flow,) = Declaration.from_dict(
        make_declaration(dataflow([SOURCE], [], [output]))
    ).dataflows
    assert flow.outputs[0].rule.keys == ("place",)


def test_rejects_path_traversal_in_run_id():
    with pytest.raises(DeclarationError, match="run id"):
        RunSettings(run_id="../elsewhere")


def test_parse_years_ignores_blank_lines_and_surrounding_whitespace():
    assert parse_years(" 2025\t\r\n\n   \n2024") == ["2025", "2024"]


@pytest.mark.parametrize(
    ("path", "expected"),
    [("a.b/c2024.csv.gz", "c2024.csv"), ("a.b/c", "c"), ("a/c.d/", "c")],
)
def test_file_id_strips_directory_and_last_extension(path, expected):
    assert file_id(path) == expected
