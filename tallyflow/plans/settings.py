"""Runtime settings for running a declaration."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from urllib.parse import urlsplit

from tallyflow.errors import DeclarationError
from tallyflow.sinks.files import FileTarget
from tallyflow.sources.files import FileSource


@dataclass(frozen=True)
class RunSettings:
    """Settings for a single run.

    years: the values for `{{ year }}` in input paths.
    input_dir, output_dir: optional base directories for declared paths, including those that start with
        '/'. A path with a URI scheme, such as `s3a://`, is always used unchanged.
    tables_dir: the root directory for tables, resolved like a declared output path.
    reader_options: extra reader options that extend or override the declared options of every input.
    run_date: the value of `current_date()`; defaults to the session's date when the run starts.
    run_id: makes the run resumable. A restart with the same id and declaration writes only the incomplete
        outputs. Without an id, every attempt is a new run and appends are repeated.
    count_rows: report the row count of each input file, at the cost of a full scan.
    cache_inputs: cache text inputs that feed multiple outputs as Parquet in the shared folder, so they are parsed
        once instead of once per output. Does not affect the results.
    """

    years: Sequence[object] = ()
    input_dir: str | None = None
    output_dir: str | None = None
    tables_dir: str = "tables"
    reader_options: Mapping[str, object] = field(default_factory=dict)
    run_date: date | None = None
    run_id: str | None = None
    count_rows: bool = True
    cache_inputs: bool = True

    def __post_init__(self) -> None:
        if self.run_id is not None and not re.fullmatch(
            r"[A-Za-z0-9][\w.-]*", self.run_id
        ):
            raise DeclarationError(
                f"the run id '{self.run_id}' is not fit to be a folder name"
            )

    @property
    def tables_root(self) -> str:
        return _below(self.output_dir, self.tables_dir)

    def place_source(self, source: FileSource) -> FileSource:
        options = {**source.options, **self.reader_options}
        return replace(
            source, path=_below(self.input_dir, source.path), options=options
        )

    def place_table(self, name: str) -> str:
        return f"{self.tables_root}/{name}"

    def place_target(self, target: FileTarget) -> FileTarget:
        return replace(target, path=_below(self.output_dir, target.path))


def _below(base_dir: str | None, path: str) -> str:
    if base_dir is None or urlsplit(path).scheme:
        return path
    return f"{str(base_dir).rstrip('/')}/{path.lstrip('/')}"
