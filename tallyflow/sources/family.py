"""Represent a family of source files as a single DataFrame.

A load behaves as if its files were transformed and written sequentially. Actually doing so would cost one
job per file and output, and one rewrite of a keyed table per file. Instead, a family tags every row with
its source file and line number, and derives the result of the sequential load from those columns.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyflow.concurrency import run_concurrently
from tallyflow.functions.names import any_null, column, temp_column_name
from tallyflow.operators.columns import resolve_names, union_by_name
from tallyflow.operators.joins import join_on
from tallyflow.operators.latest import latest_per_key
from tallyflow.operators.spread import KeyDistribution, key_bucket
from tallyflow.operators.upsert import UNSUPPLIED
from tallyflow.storage import materialize

FILE_NO = "_tallyflow_file"
LINE_NO = "_tallyflow_line"
FILE_METADATA = "_metadata"
INTERNAL_COLUMNS = (FILE_NO, LINE_NO, FILE_METADATA)


@dataclass(frozen=True)
class SourceFile:
    """One file in a family: its id, its `FILE_NO` value and its schema.

    The schema covers the columns read from this file and those added by transformations, but not those of other files.
    """

    file_id: str
    number: int
    schema: StructType


@dataclass(frozen=True)
class FileFamily:
    """The rows of a set of files, in load order. `tagged` holds them with the `FILE_NO` and `LINE_NO` columns.

    `counts` (row counts by file number) and `spread` (the key distribution) are populated by `counted_by`.
    """

    tagged: DataFrame
    members: tuple[SourceFile, ...]
    counts: Mapping[int, int] | None = None
    spread: KeyDistribution | None = None

    @classmethod
    def of_scans(
        cls, spark: SparkSession, scans: Mapping[str, DataFrame]
    ) -> FileFamily:
        """Union file scans, keyed by file id in load order. Columns are matched by name, case-insensitively.

        Missing columns are filled with nulls; for duplicate names the first column is kept. A column that is a
        string in any file is cast to string in all, because Spark would otherwise coerce the strings to numbers.
        """
        members = tuple(
            SourceFile(file_id, n, _data_columns(scan))
            for n, (file_id, scan) in enumerate(scans.items())
        )
        string_cols = {
            name.lower()
            for scan in scans.values()
            for name, dtype in scan.dtypes
            if dtype == "string"
        }
        file_dfs = []
        for member in members:
            df = _with_line_numbers(scans[member.file_id])
            cols_to_cast = [
                name
                for name, dtype in df.dtypes
                if name.lower() in string_cols and dtype != "string"
            ]
            string_casts = {name: column(name).cast("string") for name in cols_to_cast}
            file_dfs.append(
                df.withColumns({**string_casts, FILE_NO: lit(member.number)})
            )
        empty_df = spark.range(0).select(lit(0).alias(LINE_NO), lit(0).alias(FILE_NO))
        return cls(union_by_name(file_dfs or [empty_df]), members)

    @classmethod
    def of_column(
        cls, rows: DataFrame, file_no_col: str, line_no_col: str, id_pattern: str
    ) -> FileFamily:
        """Build a family from table rows, treating each distinct value of an integer column as one file."""
        file_numbers = collect_file_numbers(rows, file_no_col)
        tagged = rows.withColumns(
            {FILE_NO: column(file_no_col), LINE_NO: column(line_no_col)}
        )
        return cls(
            tagged,
            tuple(
                SourceFile(id_pattern.format(n), n, rows.schema) for n in file_numbers
            ),
        )

    @classmethod
    def of_frame(cls, rows: DataFrame, file_id: str) -> FileFamily:
        """Build a single-file family from any DataFrame, numbering lines in its current row order."""
        tagged = rows.withColumns(
            {FILE_NO: lit(0), LINE_NO: monotonically_increasing_id()}
        )
        return cls(tagged, (SourceFile(file_id, 0, rows.schema),))

    @property
    def spark(self) -> SparkSession:
        return self.tagged.sparkSession

    @property
    def rows(self) -> DataFrame:
        """All rows without the internal columns, equivalent to appending each file in turn."""
        return self.tagged.drop(*INTERNAL_COLUMNS)

    def rows_of(self, members: Sequence[SourceFile]) -> DataFrame:
        """Return the rows of the given files, with only their own columns. Other files are not scanned."""
        df = self.tagged.filter(
            col(FILE_NO).isin([member.number for member in members])
        )
        names = (
            _deduplicate_names(
                name for member in members for name in member.schema.names
            )
            or self.rows.columns
        )
        return df.select(*(column(name).alias(name) for name in names))

    def last_file(self) -> DataFrame:
        """Return the rows of the last file, even if it is empty, equivalent to overwriting with each file in turn."""
        return self.rows_of(self.members[-1:])

    def last_file_per_partition(self, partition_by: Sequence[str]) -> DataFrame:
        """Return each partition's rows from the last file that has any, as sequential partition overwrites would."""
        if len(self.members) < 2:
            return self.rows
        # Empty strings and nulls are written to the same partition directory.
        dir_cols = {
            temp_column_name("folder"): nullif(column(p).cast("string"), lit(""))
            for p in partition_by
        }
        keyed_df = self.tagged.withColumns(dir_cols)
        last_files_df = materialize(
            keyed_df.groupBy(*dir_cols).agg(F.max(FILE_NO).alias(FILE_NO)), "last-files"
        )
        return join_on(keyed_df, last_files_df, [*dir_cols, FILE_NO], "left_semi").drop(
            *dir_cols, *INTERNAL_COLUMNS
        )

    def last_line_per_key(
        self, keys: Sequence[str], null_safe: bool = False
    ) -> DataFrame:
        """Deduplicate by key, so that one merge of the result equals merging each file's last line per key in turn.

        Unless `null_safe` is set, a key containing a null never matches, so it keeps one row per file. A column present
        in only some files comes from the last of them that contains the key; if none does, the row lists the column
        in `UNSUPPLIED`. If `counted_by` was called with a subset of the keys, rows are sorted in tasks of bounded size.
        """
        keys, df = resolve_names(self.rows, keys), self.tagged.drop(FILE_METADATA)
        if self.spread and set(self.spread.keys) <= set(keys):
            return self.spread.aggregate(
                df, lambda subset_df: self._last_lines(subset_df, keys, null_safe)
            )
        return self._last_lines(df, keys, null_safe)

    def _last_lines(
        self, df: DataFrame, keys: Sequence[str], null_safe: bool
    ) -> DataFrame:
        file_key = temp_column_name("own_file")
        is_unmatchable = lit(False) if null_safe else any_null(keys)
        keyed_df = df.withColumn(file_key, when(is_unmatchable, col(FILE_NO)))
        files_by_column = {
            name: self._files_with(name)
            for name in self.rows.columns
            if name not in keys
        }
        if all(
            len(file_numbers) == len(self.members)
            for file_numbers in files_by_column.values()
        ):
            return latest_per_key(
                keyed_df, [*keys, file_key], [FILE_NO, LINE_NO], keep_order=False
            ).drop(file_key)

        value_exprs, unsupplied_exprs = [], []
        for name, file_numbers in files_by_column.items():
            has_column = col(FILE_NO).isin(file_numbers)
            value_exprs.append(
                max_by(column(name), when(has_column, struct(FILE_NO, LINE_NO))).alias(
                    name
                )
            )
            unsupplied_exprs.append(when(~bool_or(has_column), name.lower()))
        latest_df = keyed_df.groupBy(*map(column, keys), file_key).agg(
            *value_exprs, array_compact(array(*unsupplied_exprs)).alias(UNSUPPLIED)
        )
        return latest_df.select(*map(column, self.rows.columns), UNSUPPLIED)

    def shared_columns(self) -> list[str]:
        """Return the columns present in every file."""
        return [
            name
            for name in self.rows.columns
            if len(self._files_with(name)) == len(self.members)
        ]

    def transform(
        self,
        step: Callable[[DataFrame], DataFrame],
        per_file: bool = False,
        assigns: Sequence[str] = (),
    ) -> FileFamily:
        """Apply a step, which must preserve the internal columns. Set `per_file` if it operates across rows.

        Every file's schema gains the new columns, plus those in `assigns` even if another file already had them.
        The key distribution (`spread`) is kept as an estimate, unless the step assigns one of its keys.
        """
        if per_file and len(self.members) > 1:
            tagged = union_by_name(
                [
                    step(self.tagged.filter(col(FILE_NO) == file.number))
                    for file in self.members
                ]
            )
        else:
            tagged = step(self.tagged)
        existing_cols = {name.lower() for name in self.tagged.columns}
        added_cols = [
            *assigns,
            *(name for name in tagged.columns if name.lower() not in existing_cols),
        ]
        casing = {name.lower(): name for name in added_cols}
        family = self._continued(
            tagged,
            lambda cols: [
                casing.get(name.lower(), name) for name in (*cols, *added_cols)
            ],
        )
        keys_unchanged = self.spread and not any(
            key.lower() in casing for key in self.spread.keys
        )
        return replace(family, spread=self.spread) if keys_unchanged else family

    def select(self, *names: str) -> FileFamily:
        return self._continued(
            self.tagged.select(*map(column, names), FILE_NO, LINE_NO), lambda _: names
        )

    def stored(self) -> FileFamily:
        """Materialize the family in the checkpoint directory. Files are written separately to preserve their order."""

        def materialize_file(member: SourceFile) -> DataFrame:
            df = self.tagged.filter(col(FILE_NO) == member.number).drop(
                FILE_NO, FILE_METADATA
            )
            return materialize(df, "input").withColumn(FILE_NO, lit(member.number))

        return replace(
            self,
            tagged=union_by_name(
                run_concurrently(self.spark, materialize_file, self.members)
                or [self.tagged]
            ),
        )

    def counted_by(self, keys: Sequence[str]) -> FileFamily:
        """Return a copy with its `row_counts` and its distribution over `keys` (`spread`), computed in one pass."""
        keys = tuple(resolve_names(self.rows, keys))
        file_counts, bucket_counts = Counter(), Counter()
        for file_number, bucket, count in (
            self.tagged.groupBy(FILE_NO, key_bucket(self.tagged, keys))
            .count()
            .collect()
        ):
            file_counts[file_number] += count
            bucket_counts[bucket] += count
        return replace(
            self, counts=file_counts, spread=KeyDistribution(keys, bucket_counts)
        )

    def row_counts(self) -> dict[str, int]:
        """Return the row count per file id, using at most one pass over the data."""
        counts = (
            dict(self.tagged.groupBy(FILE_NO).count().collect())
            if self.counts is None
            else self.counts
        )
        return {member.file_id: counts.get(member.number, 0) for member in self.members}

    def _files_with(self, name: str) -> list[int]:
        return [
            member.number
            for member in self.members
            if name.lower() in map(str.lower, member.schema.names)
        ]

    def _continued(
        self, tagged: DataFrame, map_columns: Callable[[list[str]], Iterable[str]]
    ) -> FileFamily:
        """Return a family of the same files with new rows. `map_columns` maps a file's old columns to its new ones."""
        types = {field.name.lower(): field.dataType for field in _data_columns(tagged)}
        members = []
        for member in self.members:
            names = [
                name
                for name in _deduplicate_names(map_columns(member.schema.names))
                if name.lower() in types
            ]
            members.append(
                replace(
                    member,
                    schema=StructType(
                        [StructField(n, types[n.lower()]) for n in names]
                    ),
                )
            )
        return FileFamily(tagged, tuple(members))


def collect_file_numbers(rows: DataFrame, file_no_col: str) -> list[int]:
    """Collect the distinct non-null file numbers in ascending order. Only one value per file reaches the driver."""
    return sorted(
        number
        for (number,) in rows.select(column(file_no_col)).dropna().distinct().collect()
    )


def _data_columns(rows: DataFrame) -> StructType:
    return StructType(
        [field for field in rows.schema if field.name not in INTERNAL_COLUMNS]
    )


def _deduplicate_names(names: Iterable[str]) -> list[str]:
    """Deduplicate names case-insensitively, keeping the first occurrence."""
    first_seen: dict[str, str] = {}
    for name in names:
        first_seen.setdefault(name.lower(), name)
    return list(first_seen.values())


def _with_line_numbers(scan: DataFrame) -> DataFrame:
    """Add `LINE_NO` and Spark's file metadata unless already numbered. For duplicate column names, keep the first."""
    seen = {FILE_METADATA}
    names = []
    duplicate_cols = []
    for name in scan.columns:
        if name.lower() in seen:
            name = temp_column_name("repeat")
            duplicate_cols.append(name)
        seen.add(name.lower())
        names.append(name)
    if LINE_NO in names:
        return scan.toDF(*names).drop(*duplicate_cols)
    metadata = scan.metadataColumn(FILE_METADATA)
    internal_cols = (
        metadata.alias(FILE_METADATA, metadata={}),
        line_number(scan).alias(LINE_NO),
    )
    return scan.toDF(*names).select("*", *internal_cols).drop(*duplicate_cols)


def line_number(scan: DataFrame) -> Column:
    """Return a sort key that follows line order, even when many tasks read the file in arbitrary order.

    A task reads each block sequentially, so the block offset and a monotonically increasing id suffice. Parquet
    provides a row index, which unlike that id allows predicate pushdown. A directory of part files is ordered
    by file name rather than full path where possible, since every row carries that value through a merge.
    """
    paths = scan.inputFiles()
    metadata = scan.metadataColumn(FILE_METADATA)
    in_single_dir = len({posixpath.dirname(path) for path in paths}) == 1
    part = (
        lit("")
        if len(paths) < 2
        else metadata["file_name" if in_single_dir else "file_path"]
    )
    has_row_index = "row_index" in scan.select(metadata).schema[0].dataType.names
    row_index = (
        metadata["row_index"] if has_row_index else monotonically_increasing_id()
    )
    return struct(
        part.alias("part"),
        metadata["file_block_start"].alias("block"),
        row_index.alias("row"),
    )
