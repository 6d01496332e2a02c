"""Load rows that pass data quality validation and quarantine the rest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from tallyflow.functions.names import any_null
from tallyflow.functions.numbers import parse_count
from tallyflow.jobs.population import BY_SEX, FIGURE_COLUMNS, FIGURE_KEY, pivot_by_sex
from tallyflow.operators.columns import require_columns
from tallyflow.sinks.table import Table
from tallyflow.storage import new_checkpoint_path, staged

log = logging.getLogger(__name__)


def validate_rows(df: DataFrame) -> DataFrame:
    """Add the parsed `people` count and a `status` naming the first failed rule, or 'loaded' if all pass.

    A row must have no nulls in its key, have a known sex, be the last row for that key in its file, and have a
    parseable count. Its place must then have all three such rows, with men and women summing to the total.

    Each place's result is joined back to its latest rows on the unique `row_id`, which avoids join skew
    regardless of how many rows a place has.
    """
    latest_status_df = pivot_by_sex(df).select(
        explode(
            array_compact(array(*(f"{name}_version" for name in BY_SEX.labels)))
        ).alias("row_id"),
        when(col("difference") == 0, "loaded")
        .when(col("difference") != 0, "mismatch")
        .otherwise("incomplete")
        .alias("verdict"),
    )
    status = (
        when(any_null(FIGURE_KEY), "null_key")
        .when(~col("sexo").isin(*BY_SEX.labels.values()), "bad_category")
        .when(col("verdict").isNull(), "superseded")
        .when(col("people").isNull(), "bad_total")
        .otherwise(col("verdict"))
    )
    parsed_df = df.withColumn("people", parse_count("total"))
    return parsed_df.join(latest_status_df, "row_id", "left").select(
        *parsed_df.columns, status.alias("status")
    )


def load_with_quarantine(
    df: DataFrame, target: Table, quarantine: Table
) -> dict[tuple[int, str], int]:
    """Overwrite `target` with the valid, typed rows and `quarantine` with the rejected rows and their status.

    Returns row counts by file year and status.
    """
    require_columns(df, ("row_id", "file_year", *FIGURE_COLUMNS))
    with staged(validate_rows(df), "judged") as validated_df:
        status_counts = sorted(
            validated_df.groupBy("file_year", "status").count().collect()
        )
        target.overwrite(
            validated_df.filter("status = 'loaded'").drop("total", "status")
        )
        quarantine.overwrite(validated_df.filter("status != 'loaded'"))
    for year, status, count in status_counts:
        log.info("file %s: %d rows %s", year, count, status)
    return {(year, status): count for year, status, count in status_counts}


def checked_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly files, applying `validate_rows`, and return the status of every row."""
    output_dir = output_dir or new_checkpoint_path(spark, "checked-load")
    target = Table(spark, f"{output_dir}/loaded", partition_by="file_year")
    quarantine = Table(spark, f"{output_dir}/quarantine")
    # Infer the schema from the files: an explicit schema would hide missing columns from validation.
    load_with_quarantine(
        spark.read.parquet(f"{data_dir}/population_rows.parquet"), target, quarantine
    )
    cols = ("row_id", "file_year", "people", "status")
    return (
        target.read()
        .withColumn("status", lit("loaded"))
        .select(*cols)
        .union(quarantine.read().select(*cols))
    )
