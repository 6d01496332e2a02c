"""The age structure of provinces, places and sections.

The 18 age groups are pivoted into a single row, so only the first shuffle scales with the number of
sections, and all arithmetic across age groups happens within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    get,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyflow.functions.balancing import fit_to_margins
from tallyflow.jobs.population import (
    AGE_LABELS,
    BOTH_SEXES,
    BY_AGE,
    BY_SEX,
    MEN,
    PLACE,
    PLACE_YEAR,
    SECTION,
    SENIOR_AGE,
    WOMEN,
    WORKING_AGE,
    pivot_by_age,
)
from tallyflow.sources.datasets import read_dataset

AGE_GROUP_YEARS = 5
PARENT_AGES = range(20, 45, AGE_GROUP_YEARS)


def aggregate_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the both-sexes counts per place and year into `groups`, an array of 18 age groups, youngest first.

    Place-years without any parseable count are omitted.
    """
    both_sexes_df = read_dataset(spark, data_dir, "population_ages").filter(
        col("sexo") == BOTH_SEXES
    )
    return (
        pivot_by_age(both_sexes_df)
        .filter(coalesce(*BY_AGE.parts).isNotNull())
        .groupBy(*PLACE_YEAR)
        .agg(
            array(*(coalesce(F.sum(group), lit(0)) for group in BY_AGE.parts)).alias(
                "groups"
            )
        )
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count men and women per year, province and age group, with the sex ratio and share of the province total."""
    by_sex_df = read_dataset(spark, data_dir, "population_ages").filter(
        col("sexo").isin(*BY_SEX.parts.values())
    )
    sex_sums = (
        F.sum(expr(f"if(sexo = '{label}', people, 0)")).alias(sex)
        for sex, label in BY_SEX.parts.items()
    )
    people = col("men") + col("women")
    return (
        pivot_by_age(by_sex_df)
        .select(
            "file_year",
            "provincia",
            "sexo",
            posexplode(array(*BY_AGE.parts)).alias("group", "people"),
        )
        .filter("people IS NOT NULL")
        .groupBy("file_year", "provincia", _label(col("group")).alias("edad"))
        .agg(*sex_sums)
        .withColumn("men_per_100_women", expr("try_divide(100 * men, women)"))
        .withColumn(
            "share",
            try_divide(
                people, F.sum(people).over(Window.partitionBy("file_year", "provincia"))
            ),
        )
    )


def age_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute child, working-age and senior counts, dependency ratio and median age group per place and year."""
    running_totals = transform(
        "groups", lambda _, index: array_sum(F.slice("groups", 1, index + 1))
    )
    children, non_seniors, total = (
        element_at("running", index)
        for index in (WORKING_AGE // AGE_GROUP_YEARS, SENIOR_AGE // AGE_GROUP_YEARS, -1)
    )
    median_index = F.size(
        F.filter("running", lambda running_total: 2 * running_total < total)
    )
    return (
        aggregate_age_groups(spark, data_dir)
        .withColumn("running", running_totals)
        .select(
            *PLACE_YEAR,
            children.alias("children"),
            (non_seniors - children).alias("working"),
            (total - non_seniors).alias("seniors"),
            try_divide(children + total - non_seniors, non_seniors - children).alias(
                "dependency_ratio"
            ),
            when(total > 0, _label(median_index)).alias("median_group"),
        )
    )


def balance_age_tables(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit each complete section's sex-by-age cells to its reported totals by iterative proportional fitting.

    An iteration scales each sex to its total and then each age group to its both-sexes count. All
    iterations run within the section's row, so extra iterations add no shuffles.
    """
    counts = struct(col("stated").alias("total"), array(*BY_AGE.parts).alias("cells"))
    sections_df = (
        pivot_by_age(read_dataset(spark, data_dir, "population_ages"))
        .filter(col("parts_found") == len(BY_AGE.parts))
        .filter(col("stated").isNotNull() | (col("sexo") == BOTH_SEXES))
        .groupBy(*SECTION)
        .agg(
            *(
                F.max(when(col("sexo") == label, counts)).alias(sex)
                for sex, label in BY_SEX.labels.items()
            )
        )
        .dropna(subset=list(BY_SEX.labels))
    )
    original = concat("men.cells", "women.cells")
    balanced = fit_to_margins(
        original, array("men.total", "women.total"), col("stated.cells"), iterations
    )
    cell_index = col("cell")
    num_groups = len(AGE_LABELS)
    return (
        sections_df.select(
            *SECTION, original.alias("original"), balanced.alias("balanced")
        )
        .select(*SECTION, "original", posexplode("balanced").alias("cell", "balanced"))
        .select(
            *SECTION,
            when(cell_index < num_groups, MEN).otherwise(WOMEN).alias("sexo"),
            _label(cell_index % num_groups).alias("edad"),
            get("original", cell_index).alias("original"),
            "balanced",
        )
    )


def cohort_projection(
    spark: SparkSession, data_dir: str, base_year: int = 2025, until: int = 2050
) -> DataFrame:
    """Project each place's age groups in five-year steps by cohort change ratios (Hamilton and Perry, 1962).

    A group's ratio is its size in `base_year` divided by the size of its source cohort five years earlier. Only
    places with a positive count in every group in both years are projected.
    """
    prior = base_year - AGE_GROUP_YEARS
    base = base_year

    def get_groups_for_year(year: int) -> Column:
        return F.max(
            when(col("file_year") == year, col("groups").cast("array<double>"))
        )

    def append_next_step(acc: Column, _: Column) -> Column:
        next_groups = zip_with(
            "ratios",
            _get_source_cohorts(element_at(acc, -1)),
            lambda ratio, size: ratio * size,
        )
        return array_append(acc, next_groups)

    steps = aggregate(
        array_repeat(lit(0), (until - base) // AGE_GROUP_YEARS),
        array("now"),
        append_next_step,
    )
    return (
        aggregate_age_groups(spark, data_dir)
        .filter(col("file_year").isin(prior, base) & (array_min("groups") > 0))
        .groupBy(*PLACE)
        .agg(
            get_groups_for_year(prior).alias("then"),
            get_groups_for_year(base).alias("now"),
        )
        .dropna()
        .withColumn(
            "ratios",
            zip_with(
                "now",
                _get_source_cohorts(col("then")),
                lambda size, source: size / source,
            ),
        )
        .select(*PLACE, posexplode(steps).alias("step", "groups"))
        .filter("step > 0")
        .select(*PLACE, "step", posexplode("groups").alias("group", "people"))
        .select(
            *PLACE,
            (base + AGE_GROUP_YEARS * col("step")).alias("projected_year"),
            _label(col("group")).alias("edad"),
            "people",
        )
    )


def _get_source_cohorts(groups: Column) -> Column:
    """Return the size of each age group's source cohort, normally the next younger group.

    The youngest group uses the sum of the parent-age groups; the open-ended oldest group also includes itself.
    """
    oldest = len(AGE_LABELS) - 1
    parents = sum(groups[age // AGE_GROUP_YEARS] for age in PARENT_AGES)
    return concat(
        array(parents),
        F.slice(groups, 1, oldest - 1),
        array(groups[oldest - 1] + groups[oldest]),
    )


def _label(group_index: Column) -> Column:
    return get(lit(list(AGE_LABELS.values())), group_index)
