"""Exports that fan one dataset out to several folders, as defined in this package's JSON declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.jobs.population import FIGURE_COLUMNS, read_yearly_files
from tallyflow.plans.declaration import Declaration
from tallyflow.plans.runner import run_declaration
from tallyflow.plans.settings import RunSettings
from tallyflow.sinks.files import FileTarget
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.family import FileFamily
from tallyflow.storage import new_checkpoint_path


def export_by_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each yearly file's per-sex rows to the JSON folder `by_file/<file id>`, and read them back."""
    return _run_export(
        spark, "by_file.json", read_yearly_files(spark, data_dir), output_dir
    ).drop("output")


def export_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the yearly rows into the folders `both`, `men`, `women` and `other`, and read them back."""
    output_df = _run_export(
        spark,
        "by_category.json",
        read_dataset(spark, data_dir, "population_rows"),
        output_dir,
    )
    return output_df.select("row_id", "output", "file_year", *FIGURE_COLUMNS)


def export_by_format(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yearly rows as CSV, JSON, Parquet and ORC, and read them back.

    The round trip is lossless, except that CSV cannot distinguish empty strings from nulls. Multiline CSV files
    are not splittable (each is read by one task), so the declaration limits their size.
    """
    output_df = _run_export(
        spark,
        "by_format.json",
        read_dataset(spark, data_dir, "population_rows"),
        output_dir,
    )
    return output_df.withColumnRenamed("output", "file_format")


def export_archive(spark: SparkSession, settings: RunSettings) -> dict[str, DataFrame]:
    """Write each `archivo/poblacion<year>.csv` to a Parquet folder of the same name, and the latest also to `last`.

    Each folder keeps its source file's columns; schemas are not merged across years. Returns the outputs as
    DataFrames keyed by folder name.
    """
    report = run_declaration(
        spark, Declaration.from_package(__package__, "archive_by_file.json"), settings
    )
    folders = [*(file.file_id for file in report.files), "last"]
    return {
        name: spark.read.parquet(
            settings.place_target(FileTarget(name, "parquet")).path
        )
        for name in folders
    }


def _run_export(
    spark: SparkSession,
    declaration_file: str,
    population: DataFrame | FileFamily,
    output_dir: str | None,
) -> DataFrame:
    settings = RunSettings(
        output_dir=output_dir or new_checkpoint_path(spark, "export")
    )
    declaration = Declaration.from_package(__package__, declaration_file)
    return run_declaration(
        spark, declaration, settings, {"population": population}
    ).read_outputs()
