"""Filters whose predicates are defined in this package's JSON declarations."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.declaration import Declaration
from tallyflow.plans.runner import run_declaration
from tallyflow.plans.settings import RunSettings


def oldest_or_uncounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-sex age rows that cover ages 80 and over or have a null count.

    Excludes the first sections in provinces whose code starts with 0, and any row for which
    the predicate evaluates to null.
    """
    return _run_filter_declaration(spark, data_dir, "oldest_or_uncounted.json")


def current_coastal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for coastal provinces, excluding municipalities superseded by a rename or merger."""
    return _run_filter_declaration(spark, data_dir, "current_coastal.json")


def _run_filter_declaration(
    spark: SparkSession, data_dir: str, declaration_file: str
) -> DataFrame:
    settings = RunSettings(input_dir=data_dir, count_rows=False)
    report = run_declaration(
        spark, Declaration.from_package(__package__, declaration_file), settings
    )
    return report.datasets["selected"].rows
