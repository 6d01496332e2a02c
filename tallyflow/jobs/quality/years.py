"""Year-over-year data quality checks on population counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    expr,
    lead,
    when,
)

from tallyflow.functions.names import any_null
from tallyflow.functions.numbers import parse_count
from tallyflow.jobs.population import (
    BOTH_SEXES,
    FIGURE_KEY,
    PLACE,
    PLACE_YEAR,
    get_place_populations,
    get_consecutive_years,
)
from tallyflow.operators.compare import CHANGE_TYPES, diff_consecutive_periods
from tallyflow.operators.medians import exact_median
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.family import collect_file_numbers
from tallyflow.storage import materialize


def typed_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff parsed counts between consecutive yearly files, returning those added, removed, changed or unparseable."""
    df = read_dataset(spark, data_dir, "population_rows")
    years = collect_file_numbers(df, "file_year")
    valid_df = df.filter(~any_null(FIGURE_KEY))
    diff_df = diff_consecutive_periods(
        valid_df, "file_year", years, FIGURE_KEY, parse_count("total"), col("row_id")
    )
    return diff_df.withColumnsRenamed(
        {"before": "people_before", "after": "people_after"}
    )


def change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each province's year-over-year change by cause, to distinguish real change from bad source data.

    `people_change` is the sum of the deltas from places whose count is valid in both years (`changed`), places that
    were `added` or `removed`, and places whose count could not be parsed in one of the years (`unreadable`).
    """
    df = read_dataset(spark, data_dir, "population_rows")
    years = collect_file_numbers(df, "file_year")
    totals_df = df.filter((col("sexo") == BOTH_SEXES) & ~any_null(PLACE))
    diff_df = diff_consecutive_periods(
        totals_df, "file_year", years, PLACE, parse_count("total"), col("row_id")
    )
    delta = expr("coalesce(after, 0) - coalesce(before, 0)")
    aggs = (
        F.sum(when(col("change_type") == cause, delta).otherwise(0)).alias(cause)
        for cause in CHANGE_TYPES
    )
    return diff_df.groupBy("file_year", "provincia").agg(
        F.sum(delta).alias("people_change"), *aggs
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year ranges in which a key is missing despite being present both before and after.

    Each key is aggregated to one presence flag per file, so only the few keys with gaps are exploded by year.
    """
    df = read_dataset(spark, data_dir, "population_rows")
    year_cols = [
        when(bool_or(col("file_year") == year), year)
        for year in collect_file_numbers(df, "file_year")
    ]
    next_year = lead("year").over(Window.partitionBy(*FIGURE_KEY).orderBy("year"))
    return (
        df.filter(~any_null(FIGURE_KEY))
        .groupBy(*FIGURE_KEY)
        .agg(array_compact(array(*year_cols).cast("array<int>")).alias("years"))
        .filter("array_max(years) - array_min(years) >= size(years)")
        .select(*FIGURE_KEY, explode("years").alias("year"))
        .select(
            *FIGURE_KEY,
            (col("year") + 1).alias("gap_from"),
            (next_year - 1).alias("gap_to")
        )
        .withColumn("missing_years", expr("gap_to - gap_from + 1"))
        .filter("missing_years > 0")
    )


def growth_outliers(
    spark: SparkSession, data_dir: str, spreads: float = 10.0
) -> DataFrame:
    """Return yearly growth rates more than `spreads` median absolute deviations (MAD) from the province median."""
    group_cols = ["file_year", "provincia"]
    year_pairs_df = get_consecutive_years(
        get_place_populations(spark, data_dir)
    ).filter("previous_people > 0")
    rates_df = materialize(
        year_pairs_df.selectExpr(*PLACE_YEAR, "people / previous_people - 1 AS growth"),
        "growth",
    )
    medians_df = materialize(
        exact_median(rates_df, group_cols, col("growth"), "median_growth"), "medians"
    )
    deviation = F.abs(col("growth") - col("median_growth"))
    mad_df = exact_median(
        rates_df.join(medians_df, group_cols),
        [*group_cols, "median_growth"],
        deviation,
        "spread",
    )
    nonzero_mad_df = materialize(mad_df.filter("spread > 0"), "spreads")
    return rates_df.join(nonzero_mad_df, group_cols).filter(
        deviation > spreads * col("spread")
    )
