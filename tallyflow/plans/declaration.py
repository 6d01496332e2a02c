"""Parsing of JSON declarations into dataflows. Errors are reported with their JSON path before any job runs."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from importlib import resources
from typing import Any, NoReturn, TypeVar

from tallyflow.errors import DeclarationError
from tallyflow.functions.names import to_name_tuple, may_reference
from tallyflow.operators.expressions import Field, add_fields, filter_rows
from tallyflow.operators.relational import JOIN_TYPES, aggregate_rows, join_datasets
from tallyflow.operators.upsert import MergeRule
from tallyflow.plans.steps import (
    TABLE_MODES,
    Dataflow,
    FileInput,
    FileOutput,
    Input,
    Step,
    TableInput,
    TableOutput,
    Transformation,
)
from tallyflow.sinks.files import FileTarget
from tallyflow.sources.files import FileSource

log = logging.getLogger(__name__)

T = TypeVar("T")
_REQUIRED = object()
_KIND_NAMES = {str: "text", bool: "true or false", list: "a list", dict: "an object"}


@dataclass(frozen=True)
class Declaration:
    """Dataflows in execution order. A dataflow may use datasets defined by earlier ones."""

    dataflows: tuple[Dataflow, ...]

    @classmethod
    def from_dict(cls, document: object) -> Declaration:
        root = ConfigSection(document, "declaration")
        dataflows = tuple(map(_parse_dataflow, root.sections("dataflows")))
        for key_path in root.unread_keys():
            log.warning("%s is not a known setting and has no effect", key_path)
        return cls(dataflows) if dataflows else root.fail("'dataflows' is empty")

    @classmethod
    def from_json(cls, text: str) -> Declaration:
        try:
            return cls.from_dict(json.loads(text))
        except json.JSONDecodeError as error:
            raise DeclarationError(f"the declaration is not JSON: {error}") from error

    @classmethod
    def from_package(cls, package: str, name: str) -> Declaration:
        """Load a declaration bundled as a package resource."""
        return cls.from_json(
            resources.files(package).joinpath(name).read_text(encoding="utf-8")
        )

    @property
    def inputs(self) -> list[Input]:
        return [source for flow in self.dataflows for source in flow.inputs]

    @property
    def outputs(self) -> list[FileOutput | TableOutput]:
        return [output for flow in self.dataflows for output in flow.outputs]

    def only(self, names: Collection[str]) -> Declaration:
        """Return a declaration with only the named dataflows, in their declared order."""
        if unknown := set(names) - {flow.name for flow in self.dataflows}:
            raise DeclarationError(
                f"there is no dataflow named {', '.join(sorted(unknown))}"
            )
        return Declaration(tuple(flow for flow in self.dataflows if flow.name in names))

    def trace_datasets(
        self, provided: Iterable[str] = ()
    ) -> dict[Step, frozenset[Input]]:
        """Map each transformation and output to its possible upstream inputs, including through joins and subqueries.

        Raises `DeclarationError` if a dataset is used before it is defined or `provided`, or is defined twice in
        one dataflow. A later dataflow may redefine a dataset name.
        """
        dataset_lineage: dict[str, frozenset[Input]] = dict.fromkeys(
            provided, frozenset()
        )
        step_lineage = {}
        for flow in self.dataflows:
            for name, count in Counter(
                dataset.name for dataset in (*flow.inputs, *flow.transformations)
            ).items():
                if count > 1:
                    raise DeclarationError(
                        f"the dataset '{name}' is defined twice in '{flow.name}'"
                    )
            dataset_lineage.update(
                {source.name: frozenset([source]) for source in flow.inputs}
            )
            for step in flow.transformations:
                subquery_refs = [
                    name
                    for name in dataset_lineage
                    if may_reference(step.sql, "select")
                    and may_reference(step.sql, name)
                ]
                dataset_lineage[step.name] = step_lineage[step] = (
                    _resolve_upstream_inputs(
                        [step.input, *step.partners, *subquery_refs],
                        dataset_lineage,
                        step,
                    )
                )
            for step in flow.outputs:
                step_lineage[step] = _resolve_upstream_inputs(
                    [step.input], dataset_lineage, step
                )
        return step_lineage


def _resolve_upstream_inputs(
    names: list[str], lineage: Mapping[str, frozenset[Input]], step: Step
) -> frozenset[Input]:
    if unknown := [name for name in names if name not in lineage]:
        raise DeclarationError(
            f"'{step.name}' reads the unknown dataset '{unknown[0]}'"
        )
    return frozenset().union(*map(lineage.get, names))


class ConfigSection:
    """A JSON object within a declaration that tracks its path for error messages."""

    def __init__(self, content: object, place: str):
        self.place = place
        self.content = (
            content if isinstance(content, dict) else self.fail("must be an object")
        )
        self._read: set[str] = set()
        self._children: list[ConfigSection] = []

    def fail(self, message: str) -> NoReturn:
        raise DeclarationError(f"{self.place}: {message}")

    def get(self, key: str, expected_type: type = str, default: Any = _REQUIRED) -> Any:
        """Return the value of `key`, which is required unless `default` is given. Blank strings count as missing."""
        self._read.add(key)
        value = self.content.get(key)
        if value is None or (isinstance(value, str) and not value.strip()):
            return self.fail(f"'{key}' is missing") if default is _REQUIRED else default
        return (
            value
            if isinstance(value, expected_type)
            else self.fail(f"'{key}' must be {_KIND_NAMES[expected_type]}")
        )

    def names(self, key: str) -> tuple[str, ...]:
        """Read an optional column name or list of column names as a tuple."""
        names = to_name_tuple(
            self.get(key, str if isinstance(self.content.get(key), str) else list, ())
        )
        return (
            names
            if all(isinstance(name, str) for name in names)
            else self.fail(f"'{key}' must hold names")
        )

    def section(self, key: str) -> ConfigSection:
        return self._child(self.get(key, dict), key)

    def sections(self, key: str, default: Any = _REQUIRED) -> list[ConfigSection]:
        return [
            self._child(item, f"{key}[{i}]")
            for i, item in enumerate(self.get(key, list, default))
        ]

    def choice(self, key: str, choices: Iterable[str], default: Any = _REQUIRED) -> str:
        value = self.get(key, default=default)
        return (
            value
            if value in choices
            else self.fail(f"unknown {key} '{value}'; choose from {', '.join(choices)}")
        )

    def build(self, factory: Callable[..., T], **kwargs: Any) -> T:
        """Call `factory`, prefixing any `DeclarationError` it raises with this section's path."""
        try:
            return factory(**kwargs)
        except DeclarationError as error:
            self.fail(str(error))

    def unread_keys(self) -> Iterator[str]:
        """Yield the paths of keys that were never read, including in nested sections. They are probably misspelt."""
        yield from (
            f"{self.place}.{key}" for key in self.content if key not in self._read
        )
        for child in self._children:
            yield from child.unread_keys()

    def _child(self, content: object, name: str) -> ConfigSection:
        self._children.append(ConfigSection(content, f"{self.place}.{name}"))
        return self._children[-1]


def _parse_dataflow(flow: ConfigSection) -> Dataflow:
    def parse_steps(
        key: str, parsers: Mapping[str, Callable[[ConfigSection], T]]
    ) -> tuple[T, ...]:
        return tuple(
            parsers[part.choice("type", parsers)](part) for part in flow.sections(key)
        )

    return Dataflow(
        flow.get("name"),
        parse_steps("inputs", INPUT_TYPES),
        parse_steps("transformations", TRANSFORMATION_TYPES),
        parse_steps("outputs", OUTPUT_TYPES),
        flow.get("parallel_outputs", bool, False),
    )


def _parse_file_input(part: ConfigSection) -> FileInput:
    config = part.section("config")
    source = config.build(
        FileSource,
        path=config.get("path"),
        format=config.get("format"),
        options=part.get("spark_options", dict, {}),
        schema=config.get("schema", default=None),
        required_columns=config.names("required_columns"),
        year_column=config.get("year_column", default=None),
        file_id_column=config.get("file_id_column", default=None),
        line_by_line=config.get("line_by_line", bool, False),
    )
    return FileInput(part.get("name"), source)


def _parse_table_input(part: ConfigSection) -> TableInput:
    return TableInput(part.get("name"), part.section("config").get("table"))


def _parse_add_fields(part: ConfigSection) -> Transformation:
    fields = [
        Field(
            item.get("name"),
            item.get("expression"),
            item.names("aggregate_within"),
            item.names("rank_within"),
        )
        for item in part.section("config").sections("fields", default=[])
    ]
    return Transformation(
        part.get("name"),
        part.get("input"),
        lambda df, scope: add_fields(df, fields, scope),
        sql="\n".join(field.expression for field in fields),
        assigns=tuple(field.name for field in fields),
    )


def _parse_filter(part: ConfigSection) -> Transformation:
    sql = part.section("config").get("filter")
    return Transformation(
        part.get("name"),
        part.get("input"),
        lambda df, scope: filter_rows(df, sql, scope),
        sql,
    )


def _parse_join(part: ConfigSection) -> Transformation:
    config = part.section("config")
    right_name = config.get("with")
    keys = config.names("on") or config.fail("'on' is missing")
    how = config.choice("how", JOIN_TYPES, "inner")
    columns = config.names("columns")
    null_safe = config.get("null_safe", bool, False)
    return Transformation(
        part.get("name"),
        part.get("input"),
        lambda df, scope: join_datasets(
            df, scope.datasets[right_name], keys, how, columns, null_safe
        ),
        partners=(right_name,),
    )


def _parse_aggregate(part: ConfigSection) -> Transformation:
    config = part.section("config")
    keys = config.names("group_by")
    fields = [
        Field(item.get("name"), item.get("expression"))
        for item in config.sections("fields")
    ]
    return Transformation(
        part.get("name"),
        part.get("input"),
        lambda df, scope: aggregate_rows(df, keys, fields, scope),
        sql="\n".join(field.expression for field in fields),
        across_files=True,
    )


def _parse_file_output(part: ConfigSection) -> FileOutput:
    config = part.section("config")
    target = config.build(
        FileTarget,
        path=config.get("path"),
        format=config.get("format"),
        save_mode=config.get("save_mode"),
        partition_by=config.names("partition"),
        options=part.get("spark_options", dict, {}),
        single_file=config.get("single_file", bool, False),
    )
    return FileOutput(part.get("name", default=part.place), part.get("input"), target)


def _parse_table_output(part: ConfigSection) -> TableOutput:
    config = part.section("config")
    mode = config.choice("save_mode", TABLE_MODES)
    widen = config.get("widen", bool, False)
    rule = None
    if mode == "merge":
        null_safe = config.get("null_safe", bool, False)
        rule = config.build(
            MergeRule,
            keys=config.names("primary_key"),
            null_safe=null_safe,
            widen=widen,
        )
    name = part.get("name", default=part.place)
    table = config.get("table")
    if part.get("type") == "delta":
        log.warning(
            "%s: '%s' will be a tallyflow table, which Delta Lake readers cannot open",
            part.place,
            table,
        )
    drop_keyless = config.get("drop_keyless", bool, False)
    partition_by = config.names("partition")
    distribute_by = config.names("distribute_by")
    if not set(distribute_by) <= set(rule.keys if rule else ()):
        config.fail("'distribute_by' must name columns of a merge's 'primary_key'")
    return TableOutput(
        name,
        part.get("input"),
        table,
        mode,
        rule,
        partition_by,
        widen,
        drop_keyless,
        distribute_by,
    )


# Parser registries keyed by the "type" setting. Applications may register their own types.
INPUT_TYPES = {"file": _parse_file_input, "table": _parse_table_input}
TRANSFORMATION_TYPES = {
    "add_fields": _parse_add_fields,
    "filter": _parse_filter,
    "join": _parse_join,
    "aggregate": _parse_aggregate,
}
OUTPUT_TYPES = {
    "file": _parse_file_output,
    "table": _parse_table_output,
    "delta": _parse_table_output,
}
