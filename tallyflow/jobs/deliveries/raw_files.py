"""Validate the headers and lines of archive files as raw text.

Lines are counted per file but never collected into a per-file group, so individual files can be arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from tallyflow.functions.lines import (
    field_value,
    is_blank,
    is_well_quoted,
    split_fields,
    strip_bom,
)
from tallyflow.jobs.population import FIGURE_COLUMNS
from tallyflow.operators.peers import with_peer_aggregate
from tallyflow.sinks.files import FileTarget, read_output, write_files
from tallyflow.sources.datasets import read_dataset
from tallyflow.storage import new_checkpoint_path


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing required columns, whether its file ID is duplicated, and its row count."""
    header_names = split(coalesce("header", lit("")), ";")
    files_df = _files(spark, data_dir).select(
        "file_no",
        "file_path",
        regexp_replace(substring_index("file_path", "/", -1), r"[.][^.]*\z", "").alias(
            "file_id"
        ),
        array_join(array_except(lit(list(FIGURE_COLUMNS)), header_names), ",").alias(
            "missing_columns"
        ),
    )
    row_counts_df = _read_data_lines(spark, data_dir).groupBy("file_no").count()
    return (
        with_peer_aggregate(files_df, "id_clash", count("*") > 1, ["file_id"])
        .join(row_counts_df, "file_no", "left")
        .selectExpr(
            "file_path",
            "file_id",
            "missing_columns",
            "id_clash",
            "missing_columns = '' AND NOT id_clash AS passed",
            "coalesce(count, 0) AS row_count",
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift status ('same', 'moved', 'extra' or 'missing') and non-empty count per file and column."""
    expected_names = lit(list(FIGURE_COLUMNS))
    header_names = transform(
        split_fields(coalesce("header", lit(""))), lambda f: lower(field_value(f))
    )
    columns_df = (
        _files(spark, data_dir)
        .withColumn("names", header_names)
        .withColumn(
            "column_name", explode(array_union(expected_names, array_compact("names")))
        )
        .withColumn(
            "position", expr("int(nullif(array_position(names, column_name), 0))")
        )
    )
    non_empty_counts_df = (
        _read_data_lines(spark, data_dir)
        .select(
            "file_no",
            posexplode(split_fields(col("line_text"))).alias("offset", "field"),
        )
        .filter(~col("field").isin("", '"', '""'))
        .groupBy("file_no", (col("offset") + 1).alias("position"))
        .count()
    )
    expected_position = array_position(expected_names, col("column_name"))
    status = (
        when(col("position").isNull(), "missing")
        .when(expected_position == 0, "extra")
        .when(expected_position != col("position"), "moved")
        .otherwise("same")
    )
    return columns_df.join(non_empty_counts_df, ["file_no", "position"], "left").select(
        "file_path",
        "column_name",
        "position",
        status.alias("status"),
        expr("coalesce(count, 0) AS filled_rows"),
    )


def validate_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Tag each line with a rejection `reason`, or null if it is valid. `files_df` provides each file's `header`."""
    line = col("line_text")
    n_fields = size(split_fields(line))
    n_expected = coalesce(regexp_count("header", lit(";")) + 1, lit(0))
    reason = (
        when(col("file_path").isNull(), "no_file")
        .when(is_blank(line), "blank")
        .when(line == col("header"), "header_repeat")
        .when(~is_well_quoted(line), "bad_quotes")
        .when(col("fields") < n_expected, "too_few")
        .when(col("fields") > n_expected, "too_many")
    )
    return (
        lines_df.withColumn("fields", n_fields)
        .join(files_df, "file_no", "left")
        .withColumn("reason", reason)
        .withColumn(
            "field_count",
            when(col("reason").isin("too_few", "too_many"), col("fields")),
        )
        .select("line_id", "file_path", "reason", "field_count", "line_text")
    )


def quarantine_broken_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each line to the `verdict=accepted` or `verdict=quarantine` partition and return the quarantined lines.

    A single write produces both partitions, so each line is validated once and lands in exactly one of them.
    `output_dir` must not already exist.
    """
    validated_df = validate_lines(
        read_dataset(spark, data_dir, "archive_lines"), _files(spark, data_dir)
    )
    validated_df = validated_df.withColumn(
        "verdict", expr("if(reason IS NULL, 'accepted', 'quarantine')")
    )
    target = FileTarget(
        output_dir or new_checkpoint_path(spark, "lines"),
        "parquet",
        partition_by=("verdict",),
    )
    write_files(validated_df, target)
    return (
        read_output(spark, target, validated_df.schema)
        .filter("verdict = 'quarantine'")
        .drop("verdict")
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    header = strip_bom(col("header_line"))
    return read_dataset(spark, data_dir, "archive_files").select(
        "file_no", "file_path", header.alias("header")
    )


def _read_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "archive_lines").filter(
        ~is_blank(col("line_text"))
    )
