"""History directory of JSON Lines files, appended to by every load and partitioned by `load_date`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, struct

from tallyflow.functions.json_text import with_json_object
from tallyflow.functions.lines import is_blank
from tallyflow.jobs.population import (
    FIGURE_COLUMNS,
    FIGURE_KEY,
    RUN_DATE,
    add_load_metadata,
)
from tallyflow.operators.latest import latest_per_key
from tallyflow.sinks.files import FileTarget, write_files
from tallyflow.sinks.table import Table
from tallyflow.sources.datasets import POPULATION_COLUMNS_DDL, read_dataset
from tallyflow.sources.family import line_number
from tallyflow.storage import materialize, new_checkpoint_path

RECORD_SCHEMA = f"{POPULATION_COLUMNS_DDL}, domain string"


def parse_records(lines_df: DataFrame, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Parse `json_text` into the fields of `schema` and drop it, skipping blank lines.

    Lines that are not a single JSON object are preserved in `corrupt_text`.
    """
    return (
        with_json_object(
            lines_df.filter(~is_blank(col("json_text"))), "record", "json_text", schema
        )
        .selectExpr(
            "record.*",
            *lines_df.columns,
            "if(record IS NULL, json_text, NULL) AS corrupt_text",
        )
        .drop("json_text")
    )


def read_history(
    spark: SparkSession, history_dir: str, schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Read the history as one row per line, with missing fields as nulls and corrupt lines preserved as text.

    The files are read as text and parsed line by line, because Spark's JSON reader would expand an array into
    multiple rows and silently keep only the first of two records concatenated on one line.
    """
    return parse_records(
        _read_folder_lines(spark, history_dir).drop("record_id"), schema
    )


def append_history(df: DataFrame, history_dir: str, run_date: date = RUN_DATE) -> None:
    """Append a run's records to its `load_date` partition, leaving existing files unchanged."""
    target = FileTarget(
        history_dir, "json", "append", ("load_date",), {"ignoreNullFields": True}
    )
    write_files(add_load_metadata(df.select(*FIGURE_COLUMNS), run_date), target)


def count_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Count records by load date and province. Corrupt lines are counted under a null province."""
    history_df = read_history(spark, history_dir, "provincia string")
    return history_df.groupBy("load_date", "provincia").agg(
        count("*").alias("row_count")
    )


def remove_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    cleaned_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Write the history deduplicated within each load date, and return each line's original count as `copies`.

    Lines are compared as raw text, since a duplicate run writes identical lines. Reads from `history_dir` if given,
    otherwise from the `history_records` dataset in `data_dir`.
    """
    lines_df = _read_history_lines(spark, data_dir, history_dir).filter(
        ~is_blank(col("json_text"))
    )
    counts_df = materialize(
        lines_df.groupBy("load_date", "json_text").agg(count("*").alias("copies")),
        "copies",
    )
    target = FileTarget(
        cleaned_dir or new_checkpoint_path(spark, "history"),
        "text",
        "overwrite",
        ("load_date",),
    )
    write_files(counts_df.drop("copies"), target)
    return counts_df


def rebuild_table(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    until: date = date.max,
    history_dir: str | None = None,
) -> DataFrame:
    """Rebuild a table from the history, keeping the latest record per key loaded on or before `until`.

    Use this to recover a lost table or roll back a bad load. Corrupt lines and rows with null keys are dropped.
    Reads from `history_dir` if given, otherwise from the `history_records` dataset in `data_dir`.
    """
    df = _read_history_lines(spark, data_dir, history_dir).filter(
        col("load_date") <= until
    )
    latest_df = latest_per_key(
        parse_records(df).dropna(subset=FIGURE_KEY),
        FIGURE_KEY,
        ("load_date", "record_id"),
    )
    table = Table(spark, table_path or new_checkpoint_path(spark, "rebuilt"))
    table.overwrite(latest_df.select(*FIGURE_COLUMNS, "domain", "load_date"))
    return table.read()


def _read_history_lines(
    spark: SparkSession, data_dir: str, history_dir: str | None
) -> DataFrame:
    return (
        _read_folder_lines(spark, history_dir)
        if history_dir
        else read_dataset(spark, data_dir, "history_records")
    )


def _read_folder_lines(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read raw lines as `json_text`, with their `load_date` and a `record_id` that increases in write order.

    Spark names the part files of a write `part-<task>-<write id>`, and they can finish in any order. Writes are
    therefore ordered by their latest modification time, and part files within a write by name.
    """
    raw_df = spark.read.text(history_dir, lineSep="\n")
    write_id = regexp_extract(
        "_metadata.file_name", r"^part-\d+-([0-9a-f-]{36})", 1
    ).alias("write")
    writes_df = (
        spark.read.load(history_dir, "binaryFile")
        .groupBy(write_id)
        .agg(F.max("modificationTime").alias("ended"))
    )
    load_date = col("load_date") if "load_date" in raw_df.columns else lit(None)
    df = raw_df.select(
        "value",
        load_date.cast("date").alias("load_date"),
        write_id,
        line_number(raw_df).alias("line"),
    )
    return df.join(writes_df, "write", "left").select(
        col("value").alias("json_text"),
        "load_date",
        struct("ended", "write", "line").alias("record_id"),
    )
