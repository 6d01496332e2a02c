"""A versioned Parquet table with atomic append, overwrite, merge and compaction.

Spark alone can neither merge into Parquet nor safely overwrite a folder that it is reading. Each write
therefore goes to a new folder under `data/` and is committed by a numbered manifest in `versions/` that lists
the paths to read. A failed write publishes no manifest, and readers keep the snapshot they started with.
Data files are never deleted. Only one writer is supported at a time; a concurrent writer is rejected.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tallyflow.errors import AmbiguousMergeError, MissingInputError
from tallyflow.functions.names import to_name_tuple, column, temp_column_name
from tallyflow.operators.clustering import cluster_by, range_partition_and_sort
from tallyflow.operators.columns import merge_schemas, conform, resolve_names
from tallyflow.operators.joins import build_key_range_filter, join_on
from tallyflow.operators.spread import estimate_task_count
from tallyflow.operators.upsert import UNSUPPLIED, MergeRule, upsert
from tallyflow.storage import Location, staged

log = logging.getLogger(__name__)

# A table is compacted when it has more data files than this.
MAX_DATA_FILES = 500
TARGET_FILE_BYTES = 256 * 1024**2
MIN_FILE_BYTES = 1024**2
# Size by row count: a task sorts all rows of its file in memory, regardless of how well they compress.
SORTED_ROWS_PER_FILE = 1_000_000
_WRITE_FOLDER = "_write="


class WriteId(NamedTuple):
    """Idempotency key that makes a repeated write a no-op. `number` must be strictly increasing per writer."""

    writer: str
    number: int


class MergeReport(NamedTuple):
    """The number of data files that a merge left unchanged, replaced and added."""

    kept: int
    replaced: int
    added: int


@dataclass(frozen=True)
class _TableVersion:
    """Manifest of a table snapshot, listing whole write folders or individual files relative to `data/`.

    `clustered` maps each write folder produced by compaction to its clustering keys.
    """

    number: int
    schema: StructType
    partition_by: Sequence[str]
    paths: Sequence[str] = ()
    last_writes: Mapping[str, int] = field(default_factory=dict)
    clustered: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def includes(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and self.last_writes.get(write_id.writer, -1) >= write_id.number
        )

    def successor(
        self, schema: StructType, paths: Sequence[str], write_id: WriteId | None
    ) -> _TableVersion:
        last_writes = (
            {**self.last_writes, write_id.writer: write_id.number}
            if write_id
            else self.last_writes
        )
        clustered = {
            folder: self.clustered[folder]
            for folder in map(_folder_of, paths)
            if folder in self.clustered
        }
        return _TableVersion(
            self.number + 1,
            schema.toNullable(),
            self.partition_by,
            paths,
            last_writes,
            clustered,
        )

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> _TableVersion:
        manifest = json.loads(text)
        return cls(**{**manifest, "schema": StructType.fromJson(manifest["schema"])})


class Table:
    """The versioned Parquet table at `path`. The first write creates it, partitioned by `partition_by`."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | Iterable[str] = ()
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self.path = self._root.path
        self._data = self._root / "data"
        self._versions = self._root / "versions"
        self._partition_by = to_name_tuple(partition_by)

    def exists(self) -> bool:
        return self._latest() is not None

    def schema(self) -> StructType | None:
        """Return the current schema without reading data files, or None if the table does not exist."""
        version = self._latest()
        return version and version.schema

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self._existing()
        return self._rows(version, version.paths)

    def data_files(self) -> list[str]:
        """List the data files in the current snapshot."""
        return self.read().inputFiles()

    def unused_files(self) -> DataFrame:
        """Return the `path`, `length` and `modificationTime` of files left by superseded or failed writes.

        They are safe to delete once there are no active writers or readers of older versions.
        """
        active_files_df = self._listing(self._full(self._existing().paths))
        return self._listing([self._data.path]).join(
            active_files_df, "path", "left_anti"
        )

    def append(
        self, rows: DataFrame, widen: bool = False, write_id: WriteId | None = None
    ) -> None:
        """Append rows. Their columns must match the table's, in any order, unless `widen` allows schema evolution."""
        version = self._latest() or self._empty(rows)
        if not version.includes(write_id):
            schema = merge_schemas(version.schema, rows.schema, widen)
            self._write(version, conform(rows, schema), version.paths, write_id)

    def overwrite(self, rows: DataFrame, write_id: WriteId | None = None) -> None:
        """Replace all rows and the schema. `rows` may be computed from this table."""
        version = self._latest() or self._empty(rows)
        if not version.includes(write_id):
            self._write(version, rows, (), write_id)

    def merge(
        self,
        rows: DataFrame,
        rule: MergeRule,
        write_id: WriteId | None = None,
        compact: bool = True,
        estimated_rows: int | None = None,
    ) -> MergeReport:
        """Upsert `rows`, which must be unique by key, then optionally `compact` the table if it has too many files.

        Only files containing a matching key are rewritten. Other files are scanned for their key columns only, within
        the key range of `rows`. New files are sorted by key, so a later batch of adjacent keys also touches few
        files. If given, `estimated_rows` determines the file count of a new table.
        """
        data_df = rows.drop(UNSUPPLIED)
        version = self._latest() or self._empty(data_df)
        file_count = len(self._files(version, version.paths))
        matched_files = {}
        if version.includes(write_id):
            return MergeReport(file_count, 0, 0)
        schema = merge_schemas(version.schema, data_df.schema, rule.widen)
        keys = resolve_names(rows, rule.keys)
        sort_cols = [*version.partition_by, *keys]
        if not version.paths:
            initial_df = conform(rows.filter(~rule.is_deletion()), schema)
            count = (
                estimate_task_count(
                    estimated_rows, SORTED_ROWS_PER_FILE, MAX_DATA_FILES
                )
                if estimated_rows
                else None
            )
            folder = self._write(
                version,
                range_partition_and_sort(initial_df, sort_cols, count),
                (),
                write_id,
            )
        else:
            with (
                staged(rows, "incoming") as source_df,
                staged(
                    self._matches(version, source_df, keys, rule.null_safe), "matches"
                ) as matches_df,
            ):
                matched_files = _collect_matched_files(matches_df, keys)
                merged_df = upsert(
                    self._rows(version, matched_files),
                    source_df,
                    rule,
                    matches_df.select("key.*"),
                )
                count = self._packed_count(
                    sum(matched_files.values()) + _stored_bytes(source_df)
                )
                retained = self._paths_without(version, matched_files)
                folder = self._write(
                    version,
                    range_partition_and_sort(merged_df, sort_cols, count),
                    retained,
                    write_id,
                )
        report = MergeReport(
            file_count - len(matched_files),
            len(matched_files),
            len(self._files(version, [folder])),
        )
        log.info(
            "merged into %s: %d data files kept, %d replaced, %d added",
            self.path,
            *report,
        )
        if compact and report.kept + report.added > MAX_DATA_FILES:
            self.compact(keys)
        return report

    def compact(
        self,
        keys: str | Iterable[str],
        max_files: int = MAX_DATA_FILES,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> bool:
        """If the table exceeds `max_files`, rewrite all files not yet clustered by `keys`, regardless of size.

        Small files from earlier compactions in the same partitions are included. Other clustered files are retained,
        so a table that needs more than `max_files` is not rewritten repeatedly. Return whether any file was rewritten.
        """
        version = self._existing()
        active_files = self._files(version, version.paths)
        if len(active_files) <= max_files:
            return False
        keys = resolve_names(self._rows(version, ()), keys)
        unclustered_files = {
            f for f in active_files if version.clustered.get(_folder_of(f)) != keys
        }
        if not unclustered_files:
            return False

        listing = (
            self._listing(self._full(version.paths)).select("path", "length").collect()
        )
        sizes = {_to_relative_path(path): length for path, length in listing}
        partitions = set(map(_partition_of, unclustered_files))
        small_files = {
            f
            for f in active_files
            if sizes[f] < file_bytes // 2 and _partition_of(f) in partitions
        }
        files_to_compact = sorted(unclustered_files | small_files)
        rows = self._rows(
            version,
            (
                version.paths
                if len(files_to_compact) == len(active_files)
                else files_to_compact
            ),
        )
        count = self._packed_count(
            sum(map(sizes.get, files_to_compact)), max_files, file_bytes
        )
        clustered_df = cluster_by(
            rows, keys, min(count, len(files_to_compact)), version.partition_by
        )
        self._write(
            version,
            clustered_df,
            self._paths_without(version, files_to_compact),
            None,
            clustered_by=keys,
        )
        log.info(
            "compacted %d of the %d files of %s",
            len(files_to_compact),
            len(active_files),
            self.path,
        )
        return True

    def _packed_count(
        self,
        total_bytes: int,
        max_files: int = MAX_DATA_FILES,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> int:
        """Return the file count for the target size, increased for parallelism while well below `max_files`."""
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            max_files // 4,
            total_bytes // MIN_FILE_BYTES,
        )
        return max(1, parallelism, math.ceil(total_bytes / file_bytes))

    def _latest(self) -> _TableVersion | None:
        latest_manifest = self._versions.last_match("[0-9]*.json")
        return (
            _TableVersion.from_json(latest_manifest.read_text())
            if latest_manifest
            else None
        )

    def _existing(self) -> _TableVersion:
        version = self._latest()
        if version is None:
            raise MissingInputError(f"there is no table at {self.path}")
        return version

    def _empty(self, rows: DataFrame) -> _TableVersion:
        return _TableVersion(0, rows.schema, resolve_names(rows, self._partition_by))

    def _write(
        self,
        base: _TableVersion,
        rows: DataFrame,
        kept: Sequence[str],
        write_id: WriteId | None,
        clustered_by: Sequence[str] = (),
    ) -> str:
        """Write `rows` to a new folder, commit a version with it and the `kept` paths, and return the folder name."""
        folder = f"{_WRITE_FOLDER}{uuid4().hex}"
        rows.write.partitionBy(*base.partition_by).parquet(
            f"{self._data.path}/{folder}"
        )
        if clustered_by:
            base = replace(base, clustered={**base.clustered, folder: clustered_by})
        version = base.successor(rows.schema, [*kept, folder], write_id)
        (self._versions / f"{version.number:010d}.json").publish_text(version.to_json())
        return folder

    def _full(self, paths: Iterable[str]) -> list[str]:
        return [f"{self._data.path}/{path}" for path in paths]

    def _listing(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.option("recursiveFileLookup", True)
            .load(paths, "binaryFile")
            .drop("content")
        )

    def _scan(self, version: _TableVersion, paths: Iterable[str]) -> DataFrame:
        return (
            self.spark.read.schema(version.schema)
            .option("basePath", self._data.path)
            .parquet(*self._full(paths))
        )

    def _files(self, version: _TableVersion, paths: Collection[str]) -> list[str]:
        return (
            list(map(_to_relative_path, self._scan(version, paths).inputFiles()))
            if paths
            else []
        )

    def _rows(self, version: _TableVersion, paths: Iterable[str]) -> DataFrame:
        return self._scan(version, paths).select(*map(column, version.schema.names))

    def _matches(
        self,
        version: _TableVersion,
        source_df: DataFrame,
        keys: Sequence[str],
        null_safe: bool,
    ) -> DataFrame:
        """Return each matched `key`, the `path` and `size` of every file containing it, and its source row count."""
        file_col = temp_column_name("file")
        count_col = temp_column_name("offers")
        key_cols = list(map(column, keys))
        scan_df = self._scan(version, version.paths)
        metadata = scan_df.metadataColumn("_metadata")
        file_info = struct(
            metadata["file_path"].alias("path"), metadata["file_size"].alias("size")
        ).alias(file_col)
        target_keys_df = scan_df.filter(build_key_range_filter(source_df, keys)).select(
            *key_cols, file_info
        )
        source_counts_df = source_df.groupBy(*key_cols).agg(
            F.count("*").alias(count_col)
        )
        matches_df = join_on(
            target_keys_df, source_counts_df, keys, "inner", null_safe
        ).distinct()
        return matches_df.select(
            struct(*key_cols).alias("key"),
            f"{file_col}.*",
            col(count_col).alias("offers"),
        )

    def _paths_without(
        self, version: _TableVersion, files: Collection[str]
    ) -> list[str]:
        """Return the paths of `version` excluding `files`, expanding affected folders into their remaining files."""
        affected_folders = set(map(_folder_of, files)).intersection(version.paths)
        return sorted(
            {*version.paths, *self._files(version, affected_folders)}
            - affected_folders
            - set(files)
        )


def _collect_matched_files(
    matches_df: DataFrame, keys: Sequence[str]
) -> dict[str, int]:
    """Map matched files to their sizes. Only one entry per file is collected to the driver, never data rows."""
    files = matches_df.groupBy("path", "size").max("offers").collect()
    if any(max_rows_per_key > 1 for _, _, max_rows_per_key in files):
        raise AmbiguousMergeError(
            f"several incoming rows have the same stored key ({', '.join(keys)})"
        )
    return {_to_relative_path(uri): size for uri, size, _ in files}


def _stored_bytes(df: DataFrame) -> int:
    folders = {unquote(uri).rpartition("/")[0] for uri in df.inputFiles()}
    return sum(Location(df.sparkSession, folder).size() for folder in folders)


def _folder_of(path: str) -> str:
    return path.partition("/")[0]


def _partition_of(path: str) -> tuple[str, ...]:
    return tuple(path.split("/")[1:-1])


def _to_relative_path(uri: str) -> str:
    """Return a data file's path relative to `data/`, so that the table can be moved or copied."""
    path = unquote(uri)
    return path[path.rindex(f"/{_WRITE_FOLDER}") + 1 :]
