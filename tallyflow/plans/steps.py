"""Dataflow inputs, transformations and outputs, which operate on file families."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyflow.errors import DeclarationError
from tallyflow.functions.names import any_null, column, may_reference
from tallyflow.operators.columns import merge_schemas, union_by_name
from tallyflow.operators.expressions import Scope
from tallyflow.operators.upsert import MergeRule
from tallyflow.plans.settings import RunSettings
from tallyflow.sinks.files import FileTarget, read_output, apply_save_mode, write_family
from tallyflow.sinks.table import Table, WriteId
from tallyflow.sources.family import FileFamily, SourceFile
from tallyflow.sources.files import FileSource, read_family

TABLE_MODES = ("append", "overwrite", "merge")


@dataclass(frozen=True, eq=False)
class FileInput:
    """Reads the files of `source` as the dataset `name`."""

    name: str
    source: FileSource

    @property
    def is_text(self) -> bool:
        return self.source.format.lower() in ("csv", "json", "xml")

    def paths(self, settings: RunSettings) -> list[str]:
        source = settings.place_source(self.source)
        if source.is_template and not settings.years:
            raise DeclarationError(f"no years are given to fill in {self.source.path}")
        return sorted(set(map(source.path_for, settings.years))) or [source.path]

    def read(self, spark: SparkSession, settings: RunSettings) -> FileFamily:
        return read_family(spark, settings.place_source(self.source), settings.years)


@dataclass(frozen=True, eq=False)
class TableInput:
    """Reads the current snapshot of a table as the dataset `name`. Fails if the table does not exist."""

    name: str
    table: str
    is_text = False

    def paths(self, settings: RunSettings) -> list[str]:
        return [settings.place_table(self.table)]

    def read(self, spark: SparkSession, settings: RunSettings) -> FileFamily:
        return FileFamily.of_frame(
            Table(spark, settings.place_table(self.table)).read(), self.table
        )


Input = FileInput | TableInput


@dataclass(frozen=True, eq=False)
class Transformation:
    """Derives the dataset `name` from the dataset `input`.

    sql: all SQL text that the function evaluates.
    assigns: the columns it adds or replaces.
    partners: other datasets it depends on, in addition to any referenced in `sql`.
    across_files: whether it aggregates across all files, in which case the result is treated as a single file.
    """

    name: str
    input: str
    function: Callable[[DataFrame, Scope], DataFrame]
    sql: str = ""
    assigns: tuple[str, ...] = ()
    partners: tuple[str, ...] = ()
    across_files: bool = False

    def apply(self, family: FileFamily, scope: Scope) -> FileFamily:
        if self.across_files:
            return FileFamily.of_frame(self.function(family.rows, scope), self.name)
        # Files are otherwise processed independently, so window functions must not cross file boundaries.
        return family.transform(
            lambda df: self.function(df, scope),
            may_reference(self.sql, "over"),
            self.assigns,
        )


@dataclass(frozen=True, eq=False)
class FileOutput:
    """Writes the dataset `input` to a folder."""

    name: str
    input: str
    target: FileTarget

    def path(self, settings: RunSettings) -> str:
        return settings.place_target(self.target).path

    def write(
        self, family: FileFamily, settings: RunSettings, write_id: WriteId | None
    ) -> None:
        idempotency_key = f"{write_id.writer}-{write_id.number}" if write_id else None
        write_family(family, settings.place_target(self.target), idempotency_key)

    def expected_rows(self, family: FileFamily) -> DataFrame:
        """Return the rows that writing `family` would store, in the same form as `read` returns them."""
        if self.target.is_per_file:
            return _with_file_ids(family, lambda member: family.rows_of([member]))
        return apply_save_mode(family, self.target)

    def read(self, family: FileFamily, settings: RunSettings) -> DataFrame:
        """Read the output back. Per-file folders are unioned, with `file_id` as the first column."""
        target = settings.place_target(self.target)

        def read_member_output(member: SourceFile) -> DataFrame:
            return read_output(
                family.spark,
                target.for_file(member.file_id),
                family.rows_of([member]).schema,
            )

        if target.is_per_file:
            return _with_file_ids(family, read_member_output)
        written_df = (
            family.rows if target.partition_by else apply_save_mode(family, target)
        )
        return read_output(family.spark, target, written_df.schema)


@dataclass(frozen=True, eq=False)
class TableOutput:
    """Writes a table. `rule` is set if and only if the save mode is 'merge'.

    With `drop_keyless`, a merge drops rows with a null or missing key column. `distribute_by` lists the key
    columns by which input rows are counted, so that the merge can distribute them across tasks of bounded size.
    """

    name: str
    input: str
    table: str
    save_mode: str
    rule: MergeRule | None = None
    partition_by: tuple[str, ...] = ()
    widen: bool = False
    drop_keyless: bool = False
    distribute_by: tuple[str, ...] = ()

    def path(self, settings: RunSettings) -> str:
        return settings.place_table(self.table)

    def write(
        self, family: FileFamily, settings: RunSettings, write_id: WriteId | None
    ) -> None:
        table = self._open(family.spark, settings)
        if self.save_mode == "overwrite":
            table.overwrite(family.last_file(), write_id)
            return
        schema = table.schema()
        for member in family.members:
            schema = merge_schemas(
                schema or member.schema, member.schema, self.widen, member.file_id
            )
        if self.rule:
            estimated_rows = family.spread.row_count if family.spread else None
            table.merge(
                self._to_merge(family),
                self.rule,
                write_id,
                estimated_rows=estimated_rows,
            )
        else:
            table.append(family.rows, self.widen, write_id)

    def expected_rows(self, family: FileFamily) -> DataFrame:
        """Return the rows a write would store. Merges omit columns that some files lack, as old values may remain."""
        if self.rule:
            return self._to_merge(family).select(*map(column, family.shared_columns()))
        return family.last_file() if self.save_mode == "overwrite" else family.rows

    def read(self, family: FileFamily, settings: RunSettings) -> DataFrame:
        return self._open(family.spark, settings).read()

    def _open(self, spark: SparkSession, settings: RunSettings) -> Table:
        return Table(spark, self.path(settings), self.partition_by)

    def _to_merge(self, family: FileFamily) -> DataFrame:
        keys = self.rule.keys
        if self.drop_keyless:
            existing_cols = {name.lower() for name in family.rows.columns}
            missing_keys = {
                key: lit(None).cast("string")
                for key in keys
                if key.lower() not in existing_cols
            }
            family = family.transform(
                lambda df: df.withColumns(missing_keys).filter(~any_null(keys))
            )
        return family.last_line_per_key(keys, self.rule.null_safe)


Step = Transformation | FileOutput | TableOutput


@dataclass(frozen=True, eq=False)
class Dataflow:
    """A group of steps. Outputs are written sequentially unless `parallel_outputs` marks them as independent."""

    name: str
    inputs: tuple[Input, ...]
    transformations: tuple[Transformation, ...]
    outputs: tuple[FileOutput | TableOutput, ...]
    parallel_outputs: bool = False


def _with_file_ids(
    family: FileFamily, get_rows: Callable[[SourceFile], DataFrame]
) -> DataFrame:
    def add_file_id(df: DataFrame, file_id: str) -> DataFrame:
        return df.drop("file_id").select(lit(file_id).alias("file_id"), "*")

    file_dfs = [
        add_file_id(get_rows(member), member.file_id) for member in family.members
    ]
    return union_by_name(file_dfs or [add_file_id(family.rows.limit(0), "")])
