"""Jobs that modify the stored population table and return its updated contents.

The table is stored at `table_path`. If it does not exist, it is initialized from `stored_population`.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from tallyflow.jobs.population import (
    FIGURE_COLUMNS,
    FIGURE_KEY,
    REVISION_ORDER,
    RUN_DATE,
    SECTION,
    add_load_metadata,
    drop_total_rows,
    read_yearly_files,
)
from tallyflow.operators.clustering import range_partition_and_sort
from tallyflow.operators.latest import latest_per_key
from tallyflow.operators.upsert import MergeRule
from tallyflow.sinks.table import Table
from tallyflow.sources.datasets import read_dataset
from tallyflow.storage import new_checkpoint_path

AGE_CELL = (*SECTION, "sexo", "edad")
MIN_AGE_FILES = 32


def append_years(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append the per-sex rows of every yearly file without checking keys."""
    table = _init_stored_table(spark, data_dir, table_path)
    population_df = read_dataset(spark, data_dir, "population_rows").select(
        *FIGURE_COLUMNS
    )
    table.append(add_load_metadata(drop_total_rows(population_df), run_date))
    return table.read()


def purge_null_keys(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Delete rows with a null in any key column, which a default merge never updates."""
    table = _init_stored_table(spark, data_dir, table_path)
    table.overwrite(table.read().dropna(subset=FIGURE_KEY))
    return table.read()


def merge_years(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert the yearly files, oldest first, by place and sex. The table is rewritten once, not once per file."""
    table = _init_stored_table(spark, data_dir, table_path)
    latest_df = read_yearly_files(spark, data_dir).last_line_per_key(FIGURE_KEY)
    table.merge(add_load_metadata(latest_df, run_date), MergeRule(FIGURE_KEY))
    return table.read()


def merge_monthly_revisions(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert revisions batched by publication month. Null-safe matching stops null-key rows from accumulating.

    Later batches take precedence, so only the latest revision in each key's last month needs to be merged.
    """
    table = _init_stored_table(spark, data_dir, table_path)
    revisions_df = read_dataset(spark, data_dir, "population_revisions").select(
        *FIGURE_COLUMNS,
        *REVISION_ORDER,
        col("published_at").cast("date").alias("load_date"),
    )
    batched_df = revisions_df.withColumn("batch", trunc("load_date", "month"))
    latest_df = latest_per_key(batched_df, FIGURE_KEY, ("batch", *REVISION_ORDER)).drop(
        "batch", *REVISION_ORDER
    )
    table.merge(
        add_load_metadata(latest_df, col("load_date")),
        MergeRule(FIGURE_KEY, null_safe=True),
    )
    return table.read()


def merge_with_remarks(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert the latest revision per key, evolving the table schema to add `revised_at` and `remark`."""
    table = _init_stored_table(spark, data_dir, table_path)
    latest_df = latest_revisions(spark, data_dir).select(
        *FIGURE_COLUMNS, "revised_at", "remark"
    )
    table.merge(
        add_load_metadata(latest_df, run_date), MergeRule(FIGURE_KEY, widen=True)
    )
    return table.read()


def merge_age_corrections(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    run_date: date = RUN_DATE + timedelta(days=1),
) -> DataFrame:
    """Upsert a small batch of corrections into the large section-by-age table, rewriting only a few of its files.

    If the table does not exist, it is initialized from `population_ages`, sorted by key. The merge logs how many data
    files it kept, replaced and added.
    """
    table = Table(spark, table_path or new_checkpoint_path(spark, "stored-ages"))
    if not table.exists():
        df = (
            read_dataset(spark, data_dir, "population_ages")
            .drop("row_id")
            .withColumn("load_date", lit(RUN_DATE))
        )
        num_files = max(
            MIN_AGE_FILES, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        table.append(range_partition_and_sort(df, AGE_CELL, num_files))
    corrections_df = latest_per_key(
        read_dataset(spark, data_dir, "age_corrections"), AGE_CELL, "correction_id"
    )
    batch_df = corrections_df.drop("correction_id").withColumn(
        "load_date", lit(run_date)
    )
    table.merge(batch_df, MergeRule(AGE_CELL), compact=False)
    return table.read()


def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision per key, regardless of late or duplicate deliveries. Does not write any data."""
    return latest_per_key(
        read_dataset(spark, data_dir, "population_revisions"),
        FIGURE_KEY,
        REVISION_ORDER,
    )


def _init_stored_table(
    spark: SparkSession, data_dir: str, table_path: str | None
) -> Table:
    table = Table(spark, table_path or new_checkpoint_path(spark, "stored-population"))
    if not table.exists():
        table.append(read_dataset(spark, data_dir, "stored_population"))
    return table
