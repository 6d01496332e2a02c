"""Checkpoint state that lets an interrupted run resume."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from tallyflow.errors import DeclarationError
from tallyflow.plans.declaration import Declaration
from tallyflow.plans.settings import RunSettings
from tallyflow.sinks.table import WriteId
from tallyflow.storage import Location

_RUN_STATE_FILE = "run.json"


class RunProgress:
    """Track a run's progress in `_runs/<run id>` under the tables root. Runs without an id are not checkpointed.

    `run_date` is fixed by the first attempt, even if the run resumes on a later day. A restart with different years,
    outputs or run date, or with modified input files, is rejected because it would be inconsistent with the outputs
    already completed.
    """

    def __init__(
        self, spark: SparkSession, declaration: Declaration, settings: RunSettings
    ):
        self.run_date: date = (
            settings.run_date or spark.sql("SELECT current_date()").first()[0]
        )
        self._folder = (
            Location(spark, f"{settings.tables_root}/_runs/{settings.run_id}")
            if settings.run_id
            else None
        )
        output_paths = [
            Location(spark, output.path(settings)).path
            for output in declaration.outputs
        ]
        self._work = {
            "years": sorted(set(map(str, settings.years))),
            "outputs": output_paths,
        }
        self._inputs = self._first_inputs = self._folder and compute_input_digest(
            spark, declaration, settings
        )
        if self._folder and (self._folder / _RUN_STATE_FILE).exists():
            saved_state = json.loads((self._folder / _RUN_STATE_FILE).read_text())
            self.run_date = date.fromisoformat(saved_state["date"])
            self._first_inputs = saved_state.get("inputs")
            if saved_state["work"] != self._work or settings.run_date not in (
                None,
                self.run_date,
            ):
                raise DeclarationError(
                    f"the run '{settings.run_id}' was started with other years, outputs or date"
                )

    def begin_writing(self) -> None:
        """Persist the run state. Until then the run id is unclaimed and can be reused after fixing an error."""
        if self._inputs != self._first_inputs:
            raise DeclarationError(
                f"the inputs have changed since the run '{self._folder.name}' began; use a new id"
            )
        if self._folder and not (self._folder / _RUN_STATE_FILE).exists():
            state = {
                "date": self.run_date.isoformat(),
                "work": self._work,
                "inputs": self._inputs,
            }
            (self._folder / _RUN_STATE_FILE).publish_text(json.dumps(state))

    def write_once(
        self, output_index: int, write_fn: Callable[[WriteId | None], None]
    ) -> bool:
        """Write the output at `output_index` and return True, or return False if a previous attempt completed it.

        The write id makes appends and merges idempotent in case of a failure between a write and its completion marker.
        """
        if self._folder is None:
            write_fn(None)
            return True
        marker = self._folder / f"{output_index}.done"
        if marker.exists():
            return False
        write_fn(WriteId(self._folder.name, output_index))
        marker.publish_text("")
        return True


def compute_input_digest(
    spark: SparkSession, declaration: Declaration, settings: RunSettings
) -> str:
    """Hash the names, sizes and modification times of the input files, excluding those the run itself writes."""
    outputs = [Location(spark, output.path(settings)) for output in declaration.outputs]
    inputs = [
        Location(spark, path)
        for source in declaration.inputs
        for path in source.paths(settings)
    ]
    file_versions = [
        path.file_versions()
        for path in inputs
        if not any(output.contains(path) for output in outputs)
    ]
    return hashlib.sha256(json.dumps(file_versions).encode()).hexdigest()
