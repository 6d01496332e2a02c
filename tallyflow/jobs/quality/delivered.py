"""Data quality checks for newly delivered files, which are read as specified in the load's declaration."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tallyflow.errors import CheckFailedError, DeclarationError
from tallyflow.functions.numbers import parse_double
from tallyflow.jobs.population import BY_SEX, FIGURE_COLUMNS, FIGURE_KEY, PLACE
from tallyflow.operators.combinations import Combinations
from tallyflow.operators.compare import diff_snapshots
from tallyflow.operators.reconcile import find_mismatched_combinations
from tallyflow.plans.declaration import Declaration
from tallyflow.plans.settings import RunSettings
from tallyflow.plans.steps import FileInput
from tallyflow.sources.files import read_file

log = logging.getLogger(__name__)

PREVIEW_ROWS = 100


@dataclass(frozen=True)
class CheckReport:
    """A check's `findings`, their count and a preview. Combinations of duplicate rows are expanded lazily."""

    findings: DataFrame
    count: int
    preview: list[Row]


def check_year_changes(
    spark: SparkSession,
    declaration: Declaration,
    start_year: object,
    end_year: object,
    settings: RunSettings = RunSettings(),
) -> CheckReport:
    """Find rows whose total differs between two years, comparing as strings and treating a missing total as '0'.

    Raises `CheckFailedError` if no totals differ, since the same file was probably delivered twice.
    """
    start_df, end_df = (
        _read_declared_file(spark, declaration, year, settings)
        for year in (start_year, end_year)
    )
    changes = diff_snapshots(
        start_df, end_df, FIGURE_KEY, col("total").cast("string"), missing="0"
    )
    report = _build_report(
        changes.named(*FIGURE_KEY, f"total_{start_year}", f"total_{end_year}"),
        "changed rows",
    )
    if not report.count:
        raise CheckFailedError(f"no total differs between {start_year} and {end_year}")
    return report


def check_sex_totals(
    spark: SparkSession,
    declaration: Declaration,
    year: object,
    settings: RunSettings = RunSettings(),
) -> CheckReport:
    """Find places whose reported total for `year` is not the sum of men and women. Mismatches do not fail the check."""
    df = _read_declared_file(spark, declaration, year, settings)
    mismatches = find_mismatched_combinations(df, PLACE, BY_SEX, parse_double("total"))
    findings = mismatches.named(
        *PLACE, "total_ambos_sexos", "hombres", "mujeres", "ambos_sexos"
    )
    return _build_report(findings, "totals that do not add up")


def _read_declared_file(
    spark: SparkSession, declaration: Declaration, year: object, settings: RunSettings
) -> DataFrame:
    sources = [
        step.source
        for step in declaration.inputs
        if isinstance(step, FileInput) and step.source.is_template
    ]
    if not sources:
        raise DeclarationError("no input of the declaration has {{ year }} in its path")
    return read_file(
        spark,
        replace(settings.place_source(sources[0]), required_columns=FIGURE_COLUMNS),
        year,
    )


def _build_report(findings: Combinations, description: str) -> CheckReport:
    report = CheckReport(findings.rows, findings.count(), findings.take(PREVIEW_ROWS))
    log.info("%d %s", report.count, description)
    for row in report.preview:
        log.info("  %s", row.asDict())
    return report
