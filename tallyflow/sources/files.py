"""Read source files in any format that Spark supports."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, lit, size, struct

from tallyflow.concurrency import run_concurrently
from tallyflow.errors import DeclarationError, MissingInputError
from tallyflow.operators.columns import require_columns
from tallyflow.sources.family import FileFamily
from tallyflow.sources.lines import get_common_first_row, parse_delimited_lines

_YEAR_PLACEHOLDER = re.compile(r"\{\{\s*year\s*\}\}")


@dataclass(frozen=True)
class FileSource:
    """A file, or a family of files whose path contains `{{ year }}`. A directory of part files counts as one file.

    options: passed to Spark's reader.
    schema: a DDL schema, which a CSV header must match. If omitted, each file is read using its own
        header or inferred schema.
    required_columns: columns that every file must have (case-sensitive).
    year_column, file_id_column: optional string columns that record each row's lineage. They replace any source
        columns with the same names.
    line_by_line: read a CSV file with a header using the lenient parser in `sources.lines` instead of Spark's.
        Only the delimiter option affects parsing.
    """

    path: str
    format: str
    options: Mapping[str, object] = field(default_factory=dict)
    schema: str | None = None
    required_columns: tuple[str, ...] = ()
    year_column: str | None = None
    file_id_column: str | None = None
    line_by_line: bool = False

    def __post_init__(self) -> None:
        if self.line_by_line and not (
            self.has_csv_header and len(self.delimiter) == 1 and self.schema is None
        ):
            raise DeclarationError(
                "line_by_line needs a CSV file with a header, a one-letter delimiter and no schema"
            )

    def option(self, name: str) -> str | None:
        """Return the value of a reader option. As in Spark, option names are case-insensitive."""
        return {key.lower(): str(value) for key, value in self.options.items()}.get(
            name.lower()
        )

    @property
    def has_csv_header(self) -> bool:
        return (
            self.format.lower() == "csv"
            and (self.option("header") or "").lower() == "true"
        )

    @property
    def delimiter(self) -> str:
        return self.option("sep") or self.option("delimiter") or ","

    @property
    def is_template(self) -> bool:
        return _YEAR_PLACEHOLDER.search(self.path) is not None

    def path_for(self, year: object) -> str:
        return _YEAR_PLACEHOLDER.sub(lambda _: str(year), self.path)


def parse_years(text: str) -> list[str]:
    """Parse a years file with one value per line, stripping whitespace and skipping blank lines."""
    return list(filter(None, map(str.strip, text.splitlines())))


def file_id(path: str) -> str:
    """Return the base name of a path without its last extension."""
    return posixpath.splitext(posixpath.basename(path.rstrip("/")))[0]


def read_family(
    spark: SparkSession, source: FileSource, years: Iterable[object] = ()
) -> FileFamily:
    """Read each year's file into one family, ordered by file id. Raise `MissingInputError` if a file is missing.

    Files are read separately, because a single scan would apply one file's header to all of them.
    """
    year_by_file_id: dict[str, str | None] = {}
    for year in dict.fromkeys(map(str, years)) if source.is_template else [None]:
        name = file_id(source.path_for(year))
        if name in year_by_file_id:
            raise DeclarationError(
                f"several files of {source.path} have the id '{name}'"
            )
        year_by_file_id[name] = year

    def read_with_lineage(name: str) -> DataFrame:
        lineage = {
            source.year_column: year_by_file_id[name],
            source.file_id_column: name,
        }
        lineage_cols = {
            col_name: lit(value).cast("string")
            for col_name, value in lineage.items()
            if col_name
        }
        scan = read_file(spark, source, year_by_file_id[name])
        return (
            scan.drop(*lineage_cols).withColumns(lineage_cols) if lineage_cols else scan
        )

    file_ids = sorted(year_by_file_id)
    return FileFamily.of_scans(
        spark, dict(zip(file_ids, run_concurrently(spark, read_with_lineage, file_ids)))
    )


def read_file(
    spark: SparkSession, source: FileSource, year: object = None
) -> DataFrame:
    """Read one file. CSV columns keep their header names, including duplicates."""
    path = source.path_for(year)

    def load(schema: object = source.schema, **overrides: object) -> DataFrame:
        return spark.read.options(**source.options).load(
            path, source.format, schema, **overrides
        )

    try:
        scan = spark.read.text(path) if source.line_by_line else load()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"the input {path} does not exist") from error
        raise

    if source.line_by_line:
        scan = parse_delimited_lines(scan, source.delimiter, path)
    elif source.has_csv_header:
        scan = _align_by_header(scan, load, source, path)
    if (source.option("mode") or "permissive").lower() != "permissive":
        # Spark only checks the columns a job reads for malformed data. This always-true filter prevents column pruning.
        scan = scan.filter(size(array_repeat(struct("*"), 1)) == 1)
    return require_columns(scan, source.required_columns, path)


def _align_by_header(
    scan: DataFrame, load: Callable[..., DataFrame], source: FileSource, path: str
) -> DataFrame:
    """Ensure columns match the CSV header. By default Spark maps by position and silently misaligns on a mismatch."""
    # Spark adds the column index to duplicate or missing names; only the raw header shows whether it did.
    if not source.schema and any(
        name.endswith(str(position)) for position, name in enumerate(scan.columns)
    ):
        header = get_common_first_row(
            load(schema=None, header=False, inferSchema=False), path
        )
        if list(header) != scan.columns:
            return scan.toDF(
                *(
                    header_name or spark_name
                    for header_name, spark_name in zip(header, scan.columns)
                )
            )
    return (
        scan
        if source.option("enforceSchema")
        else load(scan.schema, enforceSchema=False)
    )
