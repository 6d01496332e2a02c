"""Declarative load jobs, defined by the JSON files in this package."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.declaration import Declaration
from tallyflow.plans.progress import compute_input_digest
from tallyflow.plans.runner import RunReport, run_declaration
from tallyflow.plans.settings import RunSettings
from tallyflow.storage import new_checkpoint_path


def get_yearly_declaration() -> Declaration:
    """Return the declaration for `load_yearly_files`. Quality checks also use it to locate and read the files."""
    return Declaration.from_package(__package__, "yearly_population.json")


def load_yearly_files(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Load `poblacion<year>.csv` for each year into four outputs.

    Overwrites `last` with the latest file, appends all rows to `historic` by load date, upserts the last row per
    place into the `merged` table, and appends the per-sex rows to the `raw` table.

    Setting a run date makes the load resumable: rerunning with the same date and files completes the earlier run.
    A modified file starts a new run.
    """
    return _run_resumable(spark, get_yearly_declaration(), settings)


def load_age_files(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Upsert the per-sex rows of `edades<year>.csv` into a table keyed by section, sex and age, and return it."""
    declaration = Declaration.from_package(__package__, "population_by_age.json")
    (table,) = _run_resumable(spark, declaration, settings).outputs
    return table.read()


def refresh_and_publish(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Upsert `poblacion<year>.csv` into the `population` table, then publish the table's per-sex rows as JSON.

    The publish step reads the table from storage, so it includes places that are no longer in the input files. The
    `refreshed` column distinguishes those from the upserted rows. Returns the published rows.
    """
    declaration = Declaration.from_package(__package__, "refresh_and_publish.json")
    return _run_resumable(spark, declaration, settings).outputs[-1].read()


def merge_archive_years(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Upsert `archivo/poblacion<year>.csv` into one table keyed by place and sex, and return it.

    Schema drift is handled by adding new columns to the table. A value is overwritten only when a later file has both
    its key and its column.
    """
    declaration = Declaration.from_package(__package__, "archive_merge.json")
    (table,) = _run_resumable(spark, declaration, settings).outputs
    return table.read()


def summarise_coasts(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Write and return the yearly place count, population, area and density of each region's coast and interior.

    The inputs are `poblacion<year>.parquet` and the two reference tables.
    """
    (table,) = run_declaration(
        spark, Declaration.from_package(__package__, "coastal_summary.json"), settings
    ).outputs
    return table.read()


def run_and_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    declaration: Declaration | None = None,
) -> DataFrame:
    """Run a declaration on the files in `data_dir` and return the resulting row count of each output.

    The default declaration publishes parseable yearly totals as partitioned ORC and the rest as compressed
    text, then upserts the oldest age group into a table for the places whose totals qualify them as towns.
    """
    declaration = declaration or Declaration.from_package(
        __package__, "publications.json"
    )
    settings = RunSettings(
        input_dir=data_dir,
        output_dir=output_dir or new_checkpoint_path(spark, "declared"),
    )
    return run_declaration(spark, declaration, settings).count_outputs()


def _run_resumable(
    spark: SparkSession, declaration: Declaration, settings: RunSettings
) -> RunReport:
    if settings.run_date and not settings.run_id:
        input_digest = compute_input_digest(spark, declaration, settings)[:16]
        settings = replace(
            settings,
            run_id=f"{declaration.dataflows[0].name}-{settings.run_date}-{input_digest}",
        )
    return run_declaration(spark, declaration, settings)
