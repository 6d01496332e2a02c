"""Load archived files whose headers vary in column order, case and the set of columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyflow.concurrency import run_concurrently
from tallyflow.jobs.population import FIGURE_COLUMNS, FIGURE_KEY
from tallyflow.operators.columns import conform
from tallyflow.operators.upsert import MergeRule
from tallyflow.sinks.table import Table
from tallyflow.sources.datasets import POPULATION_COLUMNS_DDL
from tallyflow.sources.family import LINE_NO, FileFamily
from tallyflow.sources.files import FileSource, read_family, read_file

log = logging.getLogger(__name__)

ARCHIVE = FileSource(
    "archivo/poblacion{{ year }}.csv",
    "csv",
    {"header": True, "delimiter": ";"},
    file_id_column="file_id",
    line_by_line=True,
)
KNOWN_COLUMNS = f"file_id string, {POPULATION_COLUMNS_DDL}, poblacion string, periodo string, notas string"
BACKFILLED_COLUMNS = f"file_year int, {POPULATION_COLUMNS_DDL}, file_path string"


def read_archive(
    spark: SparkSession, archive_dir: str, years: Iterable[object]
) -> DataFrame:
    """Read each year's archive file into a schema of all known columns, filling missing columns with nulls."""
    family = read_family(
        spark, replace(ARCHIVE, path=f"{archive_dir}/{ARCHIVE.path}"), years
    )
    return conform(family.rows, StructType.fromDDL(KNOWN_COLUMNS))


def backfill_archive(
    archive_dir: str, manifest_df: DataFrame, table: Table
) -> dict[str, str]:
    """Upsert the listed files into a table keyed by year, place and sex. More recently modified files take precedence.

    `manifest_df` has one row per file: `file_path` (relative to `archive_dir`), `file_year` and `modified_at`. A file
    is skipped unless its header has each required column exactly once. Returns a mapping of skipped path to reason.
    """
    spark, dfs_by_path, skipped = table.spark, {}, {}
    files = sorted(
        manifest_df.select("modified_at", "file_path", "file_year").collect()
    )
    sources = [
        replace(ARCHIVE, path=f"{archive_dir}/{file.file_path}") for file in files
    ]
    for (_, path, year), file_df in zip(
        files, run_concurrently(spark, partial(read_file, spark), sources)
    ):
        if header_errors := _describe_header_errors(file_df.columns):
            skipped[path] = header_errors
            log.warning("skipped %s: %s", path, header_errors)
        else:
            lineage_columns = (
                lit(year).alias("file_year"),
                lit(path).alias("file_path"),
            )
            dfs_by_path[path] = file_df.select(
                *FIGURE_COLUMNS, *lineage_columns, LINE_NO
            )

    rule = MergeRule(("file_year", *FIGURE_KEY))
    family = FileFamily.of_scans(spark, dfs_by_path)
    latest_df = (
        family.last_line_per_key(rule.keys).dropna(subset=FIGURE_KEY)
        if dfs_by_path
        else family.rows
    )
    table.merge(conform(latest_df, StructType.fromDDL(BACKFILLED_COLUMNS)), rule)
    return skipped


def _describe_header_errors(header: Iterable[str]) -> str:
    columns = [name.lower() for name in header]
    invalid_columns = (name for name in FIGURE_COLUMNS if columns.count(name) != 1)
    return ", ".join(
        f"{name} is {'repeated' if name in columns else 'missing'}"
        for name in invalid_columns
    )
