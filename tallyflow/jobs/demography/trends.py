"""Aggregates and time series of the yearly population counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, try_divide

from tallyflow.jobs.derive.registers import USABLE_AREA
from tallyflow.jobs.population import (
    PLACE,
    PLACE_YEAR,
    get_place_populations,
    with_previous_population,
    get_consecutive_years,
)
from tallyflow.sources.datasets import read_dataset


def totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly place and population counts by province, region and country. Missing regions are 'unknown'."""
    sums = (F.sum("places").alias("places"), F.sum("people").alias("people"))
    level = expr(
        "CASE WHEN comunidad IS NULL THEN 'country' WHEN provincia IS NULL THEN 'region' ELSE 'province' END"
    )
    return (
        get_place_populations(spark, data_dir)
        .groupBy("file_year", "provincia")
        .agg(F.count("*").alias("places"), F.sum("people").alias("people"))
        .join(read_dataset(spark, data_dir, "provinces"), "provincia", "left")
        .fillna({"comunidad": "unknown"})
        .rollup("file_year", "comunidad", "provincia")
        .agg(*sums)
        .filter("file_year IS NOT NULL")
        .select(
            "file_year",
            level.alias("level"),
            "comunidad",
            "provincia",
            "places",
            "people",
        )
    )


def municipal_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density per place and year, plus the change and annual growth factor since the previous observation."""
    areas_df = read_dataset(spark, data_dir, "municipalities").selectExpr(
        "municipio", f"{USABLE_AREA} AS area"
    )
    return (
        with_previous_population(get_place_populations(spark, data_dir))
        .join(areas_df, "municipio", "left")
        .selectExpr(
            *PLACE_YEAR,
            "people",
            "previous_year",
            "people - previous_people AS change",
            "power(try_divide(people, previous_people), 1 / (file_year - previous_year)) AS annual_factor",
            "people / area AS density",
        )
    )


def top_movers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top `count` places by population gain and by population loss for each province and year.

    Spark applies the window group limit in every task before the shuffle, so provinces are not shuffled in full.
    """
    rank_window = Window.partitionBy("file_year", "provincia", "direction").orderBy(
        F.abs("change").desc(), "municipio"
    )
    return (
        get_consecutive_years(get_place_populations(spark, data_dir))
        .withColumn("change", expr("people - previous_people"))
        .filter("change != 0")
        .withColumn("direction", expr("if(change > 0, 'gain', 'loss')"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select(
            "file_year", "provincia", "direction", "position", "municipio", "change"
        )
    )


def depopulation_streaks(
    spark: SparkSession, data_dir: str, min_years: int = 3
) -> DataFrame:
    """Find each place's streaks of at least `min_years` consecutive years of population decline."""
    # Gaps and islands: year minus row number is constant within a streak, so it serves as the streak ID.
    streak_id = col("file_year") - row_number().over(
        Window.partitionBy(*PLACE).orderBy("file_year")
    )
    return (
        get_consecutive_years(get_place_populations(spark, data_dir))
        .filter("people < previous_people")
        .withColumn("run", streak_id)
        .groupBy(*PLACE, "run")
        .agg(
            F.min("previous_year").alias("start_year"),
            F.max("file_year").alias("end_year"),
            F.max("previous_people").alias("people_start"),
            F.min("people").alias("people_end"),
        )
        .filter(col("end_year") - col("start_year") >= min_years)
        .drop("run")
    )


def trend_forecast(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Fit a least-squares line for each place with at least three observations and forecast `year`, clamped at zero.

    The fit uses only sums of integer values, so it does not depend on row order.
    """
    x = col("file_year").cast("double") - year
    y = col("people")
    determinant = F.count(x) * F.sum(x * x) - F.sum(x) ** 2
    return (
        get_place_populations(spark, data_dir)
        .groupBy(*PLACE)
        .agg(
            F.count("*").cast("int").alias("years_used"),
            try_divide(
                F.count(x) * F.sum(x * y) - F.sum(x) * F.sum(y), determinant
            ).alias("slope"),
            try_divide(
                F.sum(y) * F.sum(x * x) - F.sum(x) * F.sum(x * y), determinant
            ).alias("forecast"),
        )
        .filter("years_used >= 3")
        .withColumns(
            {
                "slope": expr("if(abs(slope) < 1e-9, 0, slope)"),
                "forecast": expr("if(forecast < 1e-6, 0, forecast)"),
            }
        )
    )
