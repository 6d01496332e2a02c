"""Exports to folders that already contain output from an earlier run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tallyflow.errors import TargetExistsError
from tallyflow.jobs.population import RUN_DATE, add_load_metadata
from tallyflow.sinks.files import FileTarget, read_output, write_family, write_files
from tallyflow.sources.family import FileFamily


def publish_last_snapshot(
    files: FileFamily, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite `folder` with the latest of `files` as one JSON file, and read it back. Older files are not read."""
    files_with_metadata = files.transform(lambda df: add_load_metadata(df, run_date))
    target = FileTarget(folder, "json", "overwrite", single_file=True)
    write_family(files_with_metadata, target)
    return read_output(files.spark, target, files_with_metadata.rows.schema)


def reload_partitions(
    population_df: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Reload yearly population data into a folder partitioned by load date, and read all partitions back.

    The load date of each `file_year` is its official release date, 2 April of the following year. Only the
    partitions that receive rows are overwritten.
    """
    df = add_load_metadata(population_df, expr("make_date(file_year + 1, 4, 2)")).drop(
        "file_year"
    )
    target = FileTarget(folder, file_format, "overwrite", partition_by=("load_date",))
    write_files(df, target)
    return read_output(population_df.sparkSession, target, df.schema)


def attempt_publication(df: DataFrame, target: FileTarget) -> DataFrame:
    """Write `df` if the save mode allows it, and return one row with the `outcome` and the target's final `row_count`.

    The outcome is 'written', 'skipped' (mode 'ignore') or 'refused' (mode 'error').
    """
    try:
        outcome = "written" if write_files(df, target) else "skipped"
    except TargetExistsError:
        outcome = "refused"
    output_df = read_output(df.sparkSession, target, df.schema)
    return output_df.agg(lit(outcome).alias("outcome"), count("*").alias("row_count"))
