"""File sink for any format that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.concurrency import run_concurrently
from tallyflow.errors import DeclarationError, TargetExistsError
from tallyflow.functions.names import to_name_tuple, column
from tallyflow.sources.family import FileFamily
from tallyflow.storage import Location

SAVE_MODES = ("append", "overwrite", "ignore", "error")
_MODE_SYNONYMS = {"errorifexists": "error", "default": "error"}
_FILE_ID_PLACEHOLDER = re.compile(r"\{\{\s*file_id\s*\}\}")


@dataclass(frozen=True)
class FileTarget:
    """An output folder. With `{{file_id}}` in the path, each file in a family is written to its own folder.

    save_mode: what to do if the folder exists. 'overwrite' with `partition_by` uses dynamic partition
        overwrite, replacing only the partitions that receive rows.
    options: passed to Spark's writer, and to its reader when the folder is read back.
    single_file: write a single data file (per partition). One task then writes all of that file's rows, so use
        this only when a consumer cannot handle multiple files.
    """

    path: str
    format: str
    save_mode: str = "error"
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, object] = field(default_factory=dict)
    single_file: bool = False

    def __post_init__(self) -> None:
        mode = self.save_mode.lower()
        object.__setattr__(self, "save_mode", _MODE_SYNONYMS.get(mode, mode))
        object.__setattr__(self, "partition_by", to_name_tuple(self.partition_by))
        if self.save_mode not in SAVE_MODES:
            raise DeclarationError(
                f"unknown save mode '{mode}'; choose from {', '.join(SAVE_MODES)}"
            )

    @property
    def is_per_file(self) -> bool:
        return _FILE_ID_PLACEHOLDER.search(self.path) is not None

    @property
    def clears_folder(self) -> bool:
        """Whether Spark empties the folder before it computes the rows."""
        return self.save_mode == "overwrite" and not self.partition_by

    def for_file(self, file_id: str) -> FileTarget:
        return replace(
            self, path=_FILE_ID_PLACEHOLDER.sub(lambda _: file_id, self.path)
        )


def write_files(
    df: DataFrame, target: FileTarget, idempotency_key: str | None = None
) -> bool:
    """Write `df` and return whether it was written. If the folder exists, 'ignore' skips and 'error' raises.

    Appends with the same `idempotency_key` are applied exactly once, regardless of where a previous attempt failed.
    """
    folder = Location(df.sparkSession, target.path)
    if idempotency_key and target.save_mode == "append":
        _append_once(df, target, folder, idempotency_key)
        return True

    skipped = target.save_mode == "ignore" and folder.exists()
    if target.single_file:
        # Use repartition because coalesce would also run the upstream computation in a single task.
        df = (
            df.repartition(*map(column, target.partition_by))
            if target.partition_by
            else df.repartition(1)
        )
    writer = df.write.option("partitionOverwriteMode", "dynamic").options(
        **target.options
    )
    try:
        writer.save(
            target.path,
            target.format,
            target.save_mode,
            list(target.partition_by) or None,
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_ALREADY_EXISTS":
            raise TargetExistsError(f"{target.path} already exists") from error
        raise
    return not skipped


def write_family(
    family: FileFamily, target: FileTarget, idempotency_key: str | None = None
) -> None:
    """Write `family` with the same result as writing its files sequentially, but write each row at most once."""
    if target.is_per_file:
        run_concurrently(
            family.spark,
            lambda member: write_files(
                family.rows_of([member]),
                target.for_file(member.file_id),
                idempotency_key,
            ),
            family.members,
        )
    elif target.save_mode == "error" and len(family.members) > 1:
        raise TargetExistsError(
            f"with save mode 'error', {target.path} can take only one of several files"
        )
    else:
        write_files(apply_save_mode(family, target), target, idempotency_key)


def apply_save_mode(family: FileFamily, target: FileTarget) -> DataFrame:
    """Return the rows that would remain after writing the files sequentially to the same new folder."""
    if target.save_mode == "append":
        return family.rows
    if target.save_mode == "overwrite":
        return (
            family.last_file_per_partition(target.partition_by)
            if target.partition_by
            else family.last_file()
        )
    return family.rows_of(family.members[:1])


def read_output(
    spark: SparkSession, target: FileTarget, schema: StructType
) -> DataFrame:
    """Read an output folder, using `schema` to restore the types and all-null columns that text formats lose."""
    df = spark.read.options(**target.options).load(target.path, target.format, schema)
    return df.select(*map(column, schema.names))


def _append_once(
    df: DataFrame, target: FileTarget, folder: Location, idempotency_key: str
) -> None:
    """Append idempotently: write to a hidden staging folder, publish a commit marker, then move the files into place.

    No data is visible until the marker exists. Once it does, a retry only moves the remaining files.
    """
    markers_dir = folder / "_receipts"
    marker = markers_dir / idempotency_key
    if not marker.exists():
        staging_dir = markers_dir / f"staged-{uuid4().hex}"
        write_files(df, replace(target, path=staging_dir.path))
        marker.publish_text(staging_dir.name)
    _move_content(markers_dir / marker.read_text(), folder)


def _move_content(source: Location, target: Location) -> None:
    """Move the contents of `source` into `target`. A new partition takes a single move, regardless of file count."""
    for entry in source.children():
        destination = target / entry.name
        if "=" in entry.name and destination.exists():
            _move_content(entry, destination)
        else:
            entry.move_to(destination)
