"""Reconcile reported totals with their components. For duplicate keys, the last row is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct, when

from tallyflow.functions.names import any_null
from tallyflow.functions.numbers import parse_count
from tallyflow.jobs.population import (
    BY_AGE,
    BY_SEX,
    PLACE_YEAR,
    SECTION,
    pivot_by_age,
    pivot_by_sex,
)
from tallyflow.sources.datasets import read_dataset


def sex_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place-years whose total, male or female counts are missing, unparseable, duplicated or inconsistent."""
    problem = expr(
        """CASE WHEN stated_rows = 0 THEN 'missing_total'
                WHEN men_rows = 0 OR women_rows = 0 THEN 'missing_part'
                WHEN difference IS NULL THEN 'unreadable'
                WHEN difference != 0 THEN 'mismatch'
                WHEN greatest(stated_rows, men_rows, women_rows) > 1 THEN 'repeated' END"""
    )
    return (
        pivot_by_sex(read_dataset(spark, data_dir, "population_rows"))
        .select(
            *PLACE_YEAR,
            "stated",
            "men",
            "women",
            "difference",
            problem.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def fill_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a place's unknown total, male or female count from the other two. Negative results become null."""
    formulas = {
        "stated": "men + women",
        "men": "stated - women",
        "women": "stated - men",
    }
    imputations = (
        when(
            col(col_name).isNull() & expr(formula).isNotNull(),
            struct(
                lit(BY_SEX.labels[col_name]).alias("sexo"),
                expr(f"CASE WHEN {formula} >= 0 THEN {formula} END AS people"),
                expr(f"if({col_name}_rows = 0, 'missing', 'unreadable') AS cause"),
            ),
        )
        for col_name, formula in formulas.items()
    )
    return (
        pivot_by_sex(read_dataset(spark, data_dir, "population_rows"))
        .withColumn("repair", coalesce(*imputations))
        .filter("repair IS NOT NULL")
        .select(*PLACE_YEAR, "repair.*")
    )


def age_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section, year and sex whose 18 age groups are incomplete or do not sum to the reported total."""
    problem = when(
        col("stated").isNull() | (col("parts_found") < len(BY_AGE.parts)), "incomplete"
    ).when(col("parts_sum") != col("stated"), "mismatch")
    return (
        pivot_by_age(read_dataset(spark, data_dir, "population_ages"))
        .select(
            *SECTION,
            "sexo",
            "stated",
            "parts_sum",
            "parts_found",
            problem.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def sections_against_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place, year and sex whose section totals in the age files do not reconcile with the yearly file."""
    key_cols = [*PLACE_YEAR, "sexo"]
    section_totals_df = (
        read_dataset(spark, data_dir, "population_ages")
        .filter((col("edad") == BY_AGE.total) & ~any_null([*key_cols, "seccion"]))
        .groupBy(*key_cols, "seccion")
        .agg(max_by(parse_count("poblacion"), "row_id").alias("people"))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("sections"),
            when(count("people") == count("*"), F.sum("people")).alias("section_sum"),
        )
    )
    yearly_totals_df = (
        read_dataset(spark, data_dir, "population_rows")
        .groupBy(*key_cols)
        .agg(
            max_by(parse_count("total"), "row_id").alias("stated"),
            lit(True).alias("listed"),
        )
    )
    problem = expr("""CASE WHEN listed IS NULL THEN 'no_yearly_row'
                WHEN stated IS NULL OR section_sum IS NULL THEN 'unreadable'
                WHEN stated != section_sum THEN 'mismatch' END""")
    return (
        section_totals_df.join(yearly_totals_df, key_cols, "left")
        .select(
            *key_cols, "sections", "section_sum", "stated", problem.alias("problem")
        )
        .filter("problem IS NOT NULL")
    )
