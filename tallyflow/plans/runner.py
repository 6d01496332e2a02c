"""Run the dataflows of a declaration in order, stopping at the first error."""

from __future__ import annotations

import logging
import re
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyflow.concurrency import run_concurrently
from tallyflow.errors import DeclarationError
from tallyflow.operators.columns import union_by_name
from tallyflow.operators.expressions import Scope
from tallyflow.plans.declaration import Declaration
from tallyflow.plans.progress import RunProgress
from tallyflow.plans.settings import RunSettings
from tallyflow.plans.steps import Dataflow, FileOutput, Input, Step, TableOutput
from tallyflow.sources.family import INTERNAL_COLUMNS, FILE_NO, FileFamily
from tallyflow.sources.files import file_id
from tallyflow.storage import Location

log = logging.getLogger(__name__)

_FILE_METADATA_PATTERN = re.compile(r"\b(_metadata|input_file_)", re.IGNORECASE)


@dataclass(frozen=True)
class FileReport:
    """Row count and schema of one input file. `row_count` is None if rows were not counted."""

    input: str
    file_id: str
    row_count: int | None
    schema: StructType


@dataclass(frozen=True)
class OutputReport:
    """Status of one output. `written` is False if a previous attempt completed it; `read()` reads it back."""

    name: str
    written: bool
    read: Callable[[], DataFrame]


@dataclass
class RunReport:
    """Summary of a run's input files, outputs and named datasets."""

    datasets: dict[str, FileFamily]
    files: list[FileReport] = field(default_factory=list)
    outputs: list[OutputReport] = field(default_factory=list)

    def read_outputs(self) -> DataFrame:
        """Read and union all outputs, with each output's name in the `output` column."""
        return self._stored("*")

    def count_outputs(self, *group_cols: str) -> DataFrame:
        """Return the `row_count` of each stored output, grouped by `group_cols`, which all outputs must have."""
        return (
            self._stored(*group_cols)
            .groupBy("output", *group_cols)
            .agg(F.count("*").alias("row_count"))
        )

    def _stored(self, *columns: str) -> DataFrame:
        return union_by_name(
            [
                out.read().select(lit(out.name).alias("output"), *columns)
                for out in self.outputs
            ]
        )


def run_declaration(
    spark: SparkSession,
    declaration: Declaration,
    settings: RunSettings = RunSettings(),
    datasets: Mapping[str, DataFrame | FileFamily] | None = None,
    dry_run: bool = False,
) -> RunReport:
    """Run all dataflows. They can reference `datasets` by name, as if an upstream dataflow had read them.

    Each dataflow opens all its inputs and validates all its expressions before its first write. Inputs are
    opened only when their dataflow starts, so they may be outputs of an upstream dataflow. A `dry_run` performs
    the same steps but writes nothing.
    """
    provided_datasets = {
        name: (
            dataset
            if isinstance(dataset, FileFamily)
            else FileFamily.of_frame(dataset, name)
        )
        for name, dataset in (datasets or {}).items()
    }
    lineage = declaration.trace_datasets(provided_datasets)
    _check_paths(spark, declaration, settings, lineage)
    to_cache = (
        _select_inputs_to_cache(declaration, lineage)
        if settings.cache_inputs and not dry_run
        else set()
    )
    progress = RunProgress(spark, declaration, settings)
    report = RunReport(provided_datasets)

    for flow in declaration.dataflows:
        log.info("running dataflow '%s'", flow.name)
        for source in flow.inputs:
            family = source.read(spark, settings)
            if source in to_cache:
                family = family.stored()
            if settings.count_rows and (
                keys := _get_distribution_keys(source, family, lineage)
            ):
                family = family.counted_by(keys)
            report.datasets[source.name] = family
            report.files += _describe_files(source.name, family, settings.count_rows)
        for step in flow.transformations:
            visible_dfs = {
                name: family.rows for name, family in report.datasets.items()
            }
            scope = Scope(
                step.input,
                visible_dfs,
                progress.run_date,
                separate_by=(FILE_NO,),
                hidden=INTERNAL_COLUMNS,
            )
            report.datasets[step.name] = step.apply(report.datasets[step.input], scope)
            log.info(
                "dataset '%s': %s",
                step.name,
                report.datasets[step.name].rows.schema.simpleString(),
            )
        if not dry_run:
            report.outputs += _write_outputs(spark, flow, report, settings, progress)
    return report


def _check_paths(
    spark: SparkSession,
    declaration: Declaration,
    settings: RunSettings,
    lineage: Mapping[Step, frozenset[Input]],
) -> None:
    """Refuse a template without years, parallel outputs that share a folder, and overwriting an input still needed."""
    paths = {
        source: [Location(spark, path) for path in source.paths(settings)]
        for source in declaration.inputs
    }
    opened, pending = set(), declaration.outputs
    for flow in declaration.dataflows:
        opened.update(flow.inputs)
        folders = [Location(spark, output.path(settings)) for output in flow.outputs]
        if flow.parallel_outputs and any(
            left.contains(right) for left, right in permutations(folders, 2)
        ):
            raise DeclarationError(
                f"the parallel outputs of '{flow.name}' share a folder"
            )
        for index, output in enumerate(flow.outputs):
            if isinstance(output, FileOutput) and output.target.clears_folder:
                remaining = pending if flow.parallel_outputs else pending[index:]
                required = {
                    path
                    for step in remaining
                    for source in lineage[step] & opened
                    for path in paths[source]
                }
                target = settings.place_target(output.target)
                cleared = {
                    target.for_file(file_id(path.path)).path
                    for src in lineage[output]
                    for path in paths[src]
                }
                for folder in (
                    Location(spark, path) for path in cleared or [target.path]
                ):
                    if conflict := next(filter(folder.contains, required), None):
                        raise DeclarationError(
                            f"'{output.name}' would overwrite the run's own input {conflict.path}"
                        )
        pending = pending[len(flow.outputs) :]


def _select_inputs_to_cache(
    declaration: Declaration, lineage: Mapping[Step, frozenset[Input]]
) -> set[Input]:
    """Select text inputs that feed multiple outputs, unless their file metadata is referenced (caching loses it)."""
    output_counts = Counter(
        source for output in declaration.outputs for source in lineage[output]
    )
    transformations = (
        step for flow in declaration.dataflows for step in flow.transformations
    )
    uncacheable = (
        lineage[step]
        for step in transformations
        if _FILE_METADATA_PATTERN.search(step.sql)
    )
    return {
        source
        for source, count in output_counts.items()
        if source.is_text and count > 1
    }.difference(*uncacheable)


def _get_distribution_keys(
    source: Input, family: FileFamily, lineage: Mapping[Step, frozenset[Input]]
) -> tuple[str, ...]:
    """Return the first `distribute_by` that belongs to a merge fed only by `source` and whose columns it contains."""
    for step, inputs in lineage.items():
        keys = (
            step.distribute_by
            if isinstance(step, TableOutput) and inputs == {source}
            else ()
        )
        if keys and set(map(str.lower, keys)) <= set(
            map(str.lower, family.rows.columns)
        ):
            return keys
    return ()


def _describe_files(
    name: str, family: FileFamily, count_rows: bool
) -> list[FileReport]:
    counts = family.row_counts() if count_rows else {}
    files = [
        FileReport(name, m.file_id, counts.get(m.file_id), m.schema)
        for m in family.members
    ]
    for file in files:
        row_count = "uncounted" if file.row_count is None else file.row_count
        log.info(
            "input '%s', file %s: %s rows, %s",
            name,
            file.file_id,
            row_count,
            file.schema.simpleString(),
        )
    return files


def _write_outputs(
    spark: SparkSession,
    flow: Dataflow,
    report: RunReport,
    settings: RunSettings,
    progress: RunProgress,
) -> list[OutputReport]:
    def write(index: int) -> OutputReport:
        output = flow.outputs[index]
        start_time = time.monotonic()
        family = report.datasets[output.input]
        if written := progress.write_once(
            len(report.outputs) + index, partial(output.write, family, settings)
        ):
            log.info(
                "output '%s' written in %.1f s",
                output.name,
                time.monotonic() - start_time,
            )
        else:
            log.info("output '%s' was already complete", output.name)
        return OutputReport(
            output.name, written, partial(output.read, family, settings)
        )

    progress.begin_writing()
    indexes = range(len(flow.outputs))
    return (
        run_concurrently(spark, write, indexes)
        if flow.parallel_outputs
        else [write(index) for index in indexes]
    )
