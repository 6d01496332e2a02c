"""Dry-run reports on the effects of merging the yearly files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    first,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from tallyflow.functions.names import any_null
from tallyflow.jobs.population import FIGURE_KEY, PLACE, PLACE_YEAR
from tallyflow.operators.spread import KeyDistribution
from tallyflow.sources.datasets import read_dataset

KEY_CANDIDATES = (PLACE, FIGURE_KEY, ("municipio", "sexo"))


def compare_merge_keys(
    rows: DataFrame, group_column: str, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Count the rows a merge would keep and discard, per value of `group_column` and candidate `merge_key`.

    `never_matching` counts the kept rows with a null in the key, which every subsequent merge would insert again.
    """
    key_columns = list(
        dict.fromkeys(name for candidate in candidates for name in candidate)
    )

    def build_key_struct(candidate: Sequence[str]) -> Column:
        return struct(
            lit(",".join(candidate)).alias("merge_key"),
            any_null(candidate).alias("holds_null"),
            *(
                when(lit(name in candidate), col(name)).alias(name)
                for name in key_columns
            ),
        )

    return (
        rows.select(group_column, inline(array(*map(build_key_struct, candidates))))
        .groupBy(group_column, "merge_key", "holds_null", *key_columns)
        .agg(count("*").alias("lines"))
        .groupBy(group_column, "merge_key")
        .agg(
            count("*").alias("kept"),
            F.sum(col("lines") - 1).alias("discarded"),
            count_if("holds_null").alias("never_matching"),
            F.max("lines").alias("largest_group"),
        )
    )


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each candidate key would keep and discard per yearly file, to help choose a merge key."""
    return compare_merge_keys(
        read_dataset(spark, data_dir, "population_rows"), "file_year", KEY_CANDIDATES
    )


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row a merge by place keeps, and how many it drops, for each place with multiple rows in a file.

    Dropped rows have a different sex, conflict with the kept total, or duplicate it. Rows are counted by place first
    to detect skew, so they can be shuffled only once without sending a hot key to a single task.
    """
    rows = read_dataset(spark, data_dir, "population_rows")
    return (
        KeyDistribution.of(rows, PLACE_YEAR)
        .aggregate(rows, _compare_with_last_line, _roll_up_to_last_line)
        .filter("lines > 1")
        .selectExpr(
            *PLACE_YEAR,
            "last_line AS kept_row_id",
            "sexo AS kept_sexo",
            "lines - 1 AS dropped_rows",
            "lines - same_sex AS dropped_other_sex",
            "same_sex - same_figure AS dropped_conflicts",
            "same_figure - 1 AS dropped_copies",
        )
    )


def _compare_with_last_line(rows: DataFrame) -> DataFrame:
    """Return the id (`last_line`) and `sexo` of the last row per place and year, with row counts.

    `lines` counts all rows, `same_sex` those matching the last row's sex, and `same_figure` those matching both its
    sex and its total.
    """
    latest_window = Window.partitionBy(*PLACE_YEAR).orderBy(
        desc("row_id"), desc("sexo")
    )
    sex_matches = col("sexo").eqNullSafe(col("last_sexo"))
    sex_and_total_match = sex_matches & col("total").eqNullSafe(col("last_total"))
    last_row_id = F.max("row_id")
    return (
        rows.withColumns(
            {
                f"last_{name}": first(name).over(latest_window)
                for name in ("sexo", "total")
            }
        )
        .groupBy(*PLACE_YEAR)
        .agg(
            last_row_id.alias("last_line"),
            first("last_sexo").alias("sexo"),
            when(last_row_id.isNotNull(), count_if(sex_and_total_match)).alias(
                "same_figure"
            ),
            count_if(sex_matches).alias("same_sex"),
            count("*").alias("lines"),
        )
    )


def _roll_up_to_last_line(rows: DataFrame) -> DataFrame:
    """Compute the same result as `_compare_with_last_line` for skewed keys, at the cost of three shuffles.

    Counts are rolled up from (sex, total) to sex to place, tracking the last row at each level.
    """
    by_total_df = rows.groupBy(*PLACE_YEAR, "sexo", "total").agg(
        F.max("row_id").alias("last_line"), count("*").alias("same_figure")
    )
    by_sex_df = by_total_df.groupBy(*PLACE_YEAR, "sexo").agg(
        F.max("last_line").alias("last_line"),
        max_by("same_figure", "last_line").alias("same_figure"),
        F.sum("same_figure").alias("same_sex"),
    )
    last_row = F.max(struct("last_line", "sexo", "same_figure", "same_sex"))
    by_place_df = by_sex_df.groupBy(*PLACE_YEAR).agg(
        last_row.alias("kept"), F.sum("same_sex").alias("lines")
    )
    return by_place_df.select(*PLACE_YEAR, "kept.*", "lines")


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discarded, inserted, changed and unchanged rows per file, as if merged in order into an empty table.

    Both windows run over aggregated data, with at most one row per file in each partition.
    """
    year_window = Window.partitionBy(*FIGURE_KEY).orderBy("file_year")
    change_type = (
        when(
            any_null(FIGURE_KEY) | lag("file_year").over(year_window).isNull(),
            "inserted",
        )
        .when(col("total").eqNullSafe(lag("total").over(year_window)), "unchanged")
        .otherwise("changed")
    )
    return (
        read_dataset(spark, data_dir, "population_rows")
        .groupBy("file_year", *FIGURE_KEY)
        .agg(count("*").alias("lines"), max_by("total", "row_id").alias("total"))
        .withColumn("effect", change_type)
        .groupBy("file_year")
        .agg(
            F.sum("lines").alias("rows_read"),
            F.sum(col("lines") - 1).alias("discarded"),
            *(
                count_if(col("effect") == name).alias(name)
                for name in ("inserted", "changed", "unchanged")
            ),
        )
        .withColumn("table_rows", F.sum("inserted").over(Window.orderBy("file_year")))
    )


def stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored keys that are missing from the latest yearly file. Merges never delete, so their rows go stale.

    `last_file_year` is the year of the last file containing the key, or null if no file contains it.
    """
    rows = read_dataset(spark, data_dir, "population_rows")
    last_seen_df = rows.groupBy(*FIGURE_KEY).agg(
        F.max("file_year").alias("last_file_year")
    )
    latest_year = rows.agg(F.max("file_year")).scalar()
    return (
        read_dataset(spark, data_dir, "stored_population")
        .filter(~any_null(FIGURE_KEY))
        .groupBy(*FIGURE_KEY)
        .agg(
            count("*").alias("stored_rows"), F.max("load_date").alias("last_load_date")
        )
        .join(last_seen_df, list(FIGURE_KEY), "left")
        .filter(col("last_file_year").isNull() | (col("last_file_year") < latest_year))
    )
