"""Data quality checks for duplicate, unregistered and misspelt keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lower,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyflow.jobs.population import BY_SEX, PLACE, SECTION
from tallyflow.operators.spelling import fuzzy_join
from tallyflow.sources.datasets import read_dataset
from tallyflow.storage import materialize


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each age file, flagging those whose rows have conflicting values.

    Duplicates are rare, so the first pass shuffles only key hashes. Only rows with a duplicate hash are then
    grouped by the full key, which also resolves hash collisions.
    """
    key_cols = (*SECTION, "sexo", "edad")
    ages_df = read_dataset(spark, data_dir, "population_ages").withColumn(
        "key_hash", xxhash64(*key_cols)
    )
    dup_hashes_df = materialize(
        ages_df.groupBy("key_hash").count().filter("count > 1").drop("count"),
        "repeated",
    )
    return (
        ages_df.join(dup_hashes_df, "key_hash", "left_semi")
        .groupBy(*key_cols, "poblacion")
        .agg(
            count("*").alias("lines"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("lines").alias("row_count"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
            count("*").alias("distinct_values"),
            (count("*") > 1).alias("conflict"),
        )
        .filter("row_count > 1")
    )


def unregistered_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places in the yearly files that the reference tables omit or list under a different province."""
    places_df = (
        read_dataset(spark, data_dir, "population_rows")
        .groupBy(*PLACE)
        .agg(
            count("*").alias("row_count"),
            F.min("file_year").alias("first_year"),
            F.max("file_year").alias("last_year"),
        )
    )
    provinces_df = read_dataset(spark, data_dir, "provinces").selectExpr(
        "provincia", "true AS known_province"
    )
    municipalities_df = read_dataset(spark, data_dir, "municipalities").selectExpr(
        "municipio", "provincia AS registered_province", "true AS known_municipality"
    )
    problem = expr(
        """CASE WHEN provincia IS NULL OR municipio IS NULL THEN 'null_key'
                WHEN known_province IS NULL THEN 'unknown_province'
                WHEN known_municipality IS NULL THEN 'unknown_municipality'
                WHEN registered_province IS DISTINCT FROM provincia THEN 'wrong_province' END"""
    )
    return (
        places_df.join(provinces_df, "provincia", "left")
        .join(municipalities_df, "municipio", "left")
        .select(
            *PLACE, problem.alias("problem"), "row_count", "first_year", "last_year"
        )
        .filter("problem IS NOT NULL")
    )


def match_misspelt_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unregistered municipality to the closest official name in its province, if any.

    Full names are compared after trimming and lowercasing, with a maximum edit distance of two. Ties go to the
    name that sorts first.
    """
    reference_df = read_dataset(spark, data_dir, "municipalities")
    places_df = (
        read_dataset(spark, data_dir, "population_rows")
        .select(*PLACE)
        .dropna()
        .distinct()
    )
    unmatched_df = materialize(
        places_df.join(reference_df, "municipio", "left_anti"), "unknown-places"
    )
    name = lower(trim("municipio")).alias("text")
    lookup_df = reference_df.dropna(subset="provincia").select(
        "provincia", col("municipio").alias("official"), name
    )
    best_matches_df = (
        fuzzy_join(unmatched_df.select(*PLACE, name), lookup_df, within=["provincia"])
        .groupBy(*PLACE)
        .agg(F.min(struct("distance", "official")).alias("nearest"))
    )
    return unmatched_df.join(best_matches_df, list(PLACE), "left").selectExpr(
        *PLACE, "nearest.official AS matched_municipio", "nearest.distance"
    )


def repair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all yearly rows with misspelt labels corrected, so merges and comparisons match on the right key.

    Municipality names are replaced with their match from `match_misspelt_places`. Sex labels that differ only in
    case or padding are normalised to the canonical spelling. `repaired` flags the rows that changed.
    """
    corrections_df = match_misspelt_places(spark, data_dir).dropna(
        subset="matched_municipio"
    )
    normalised_sex = lower(trim("sexo"))
    sex = coalesce(
        *(
            when(normalised_sex == label.lower(), label)
            for label in BY_SEX.labels.values()
        ),
        "sexo"
    )
    return (
        read_dataset(spark, data_dir, "population_rows")
        .join(materialize(corrections_df, "proposals"), list(PLACE), "left")
        .select(
            "row_id",
            "file_year",
            "provincia",
            coalesce("matched_municipio", "municipio").alias("municipio"),
            sex.alias("sexo"),
            "total",
            (col("matched_municipio").isNotNull() | ~sex.eqNullSafe(col("sexo"))).alias(
                "repaired"
            ),
        )
    )
