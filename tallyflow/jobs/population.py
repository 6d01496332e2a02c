"""Keys, categories and deduplication rules for the population files, shared by all jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit, max_by

from tallyflow.functions.names import any_null
from tallyflow.functions.numbers import parse_count
from tallyflow.operators.reconcile import Breakdown, reconcile_latest
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.family import FileFamily

PLACE = ("provincia", "municipio")
FIGURE_KEY = (*PLACE, "sexo")
FIGURE_COLUMNS = (*FIGURE_KEY, "total")
PLACE_YEAR = ("file_year", *PLACE)
SECTION = (*PLACE_YEAR, "seccion")
# The latest revision per key sorts highest on these columns; a null `revised_at` is treated as oldest.
REVISION_ORDER = ("revised_at", "revision_id")

# Values of the `sexo` column: the reported total, followed by its two components.
BOTH_SEXES = "Ambos sexos"
MEN = "Hombres"
WOMEN = "Mujeres"
BY_SEX = Breakdown("sexo", BOTH_SEXES, {"men": MEN, "women": WOMEN})

# Values of the `edad` column, keyed by the lower bound of the age group: '0-4' to '80-84', and '85+'.
AGE_LABELS = {**{age: f"{age}-{age + 4}" for age in range(0, 85, 5)}, 85: "85+"}
BY_AGE = Breakdown(
    "edad", "Total", {f"age_{age}": label for age, label in AGE_LABELS.items()}
)
WORKING_AGE, SENIOR_AGE = 15, 65

# Source files are semicolon-delimited with a header, and quoted fields may contain doubled quotes or line breaks.
# A record with the wrong number of fields, e.g. from an unbalanced quote, fails the read.
CSV_OPTIONS = {
    "header": True,
    "delimiter": ";",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "FAILFAST",
}

DOMAIN = "demography"
# Load date of the current publication, used by default when a job is not given one.
RUN_DATE = date(2026, 3, 1)


def add_load_metadata(df: DataFrame, load_date: object) -> DataFrame:
    """Add the `domain` and `load_date` columns stored with every row. `load_date` may be a date or a Column."""
    return df.withColumns({"domain": lit(DOMAIN), "load_date": lit(load_date)})


def drop_total_rows(df: DataFrame) -> DataFrame:
    """Drop the both-sexes rows to avoid double counting. Rows with a null sex are also dropped."""
    return df.filter(col("sexo") != BOTH_SEXES)


def read_yearly_files(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> FileFamily:
    """Read `FIGURE_COLUMNS` and any `extra_columns` from `population_rows` as a `FileFamily` of yearly source files."""
    df = read_dataset(spark, data_dir, "population_rows")
    return FileFamily.of_column(df, "file_year", "row_id", "poblacion{}").select(
        *FIGURE_COLUMNS, *extra_columns
    )


def get_place_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `people` per place and year from the last both-sexes row, omitting those whose count is unparseable."""
    return (
        read_dataset(spark, data_dir, "population_rows")
        .filter((col("sexo") == BOTH_SEXES) & ~any_null(PLACE))
        .groupBy(*PLACE_YEAR)
        .agg(max_by(parse_count("total"), "row_id").alias("people"))
        .filter(col("people").isNotNull())
    )


def with_previous_population(population_df: DataFrame) -> DataFrame:
    """Add each place's previous available year and its population. Each window partition has one row per year."""
    year_window = Window.partitionBy(*PLACE).orderBy("file_year")
    return population_df.withColumns(
        {
            "previous_year": lag("file_year").over(year_window),
            "previous_people": lag("people").over(year_window),
        }
    )


def get_consecutive_years(population_df: DataFrame) -> DataFrame:
    """Return the rows whose place also has a population for the preceding calendar year."""
    return with_previous_population(population_df).filter(
        "previous_year + 1 = file_year"
    )


def pivot_by_sex(df: DataFrame) -> DataFrame:
    """Pivot the yearly files to the latest `stated`, `men` and `women` counts per place and year."""
    return reconcile_latest(df, PLACE_YEAR, BY_SEX, parse_count("total"), col("row_id"))


def pivot_by_age(ages_df: DataFrame) -> DataFrame:
    """Pivot the age files to the latest `stated` and `age_0` to `age_85` counts per section, year and sex."""
    labelled_df = ages_df.filter(col("edad").isNotNull())
    return reconcile_latest(
        labelled_df, (*SECTION, "sexo"), BY_AGE, parse_count("poblacion"), col("row_id")
    )
