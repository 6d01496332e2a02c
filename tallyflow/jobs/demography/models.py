"""Place-level MLlib models. Results are deterministic regardless of input partitioning or row order."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    lead,
    lit,
    log1p,
    signum,
    transform,
    when,
)

from tallyflow.concurrency import run_concurrently
from tallyflow.jobs.demography.ages import array_sum, aggregate_age_groups
from tallyflow.jobs.population import AGE_LABELS, PLACE, get_place_populations
from tallyflow.storage import cached, materialize

PLACES_PER_TASK = 200_000
LOOKBACK_YEARS = 5
FEATURES = ("falls", "rises", "last_step", "size_class")


def age_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    types: int = 5,
    attempts: int = 3,
) -> DataFrame:
    """Group inhabited places into `types` clusters by k-means on their 18 age shares; cluster 0 is the youngest.

    K-means can converge to a poor local optimum, so the lowest-cost model of `attempts` seeded runs is used.
    """
    profiles_df = materialize(
        aggregate_age_groups(spark, data_dir)
        .withColumn("people", array_sum(col("groups")))
        .filter((col("file_year") == year) & (col("people") > 0))
        .select(
            *PLACE,
            "people",
            transform("groups", lambda size: size / col("people")).alias("shares"),
        ),
        "age-profiles",
    ).withColumn("features", array_to_vector(col("shares")))
    place_count = profiles_df.count()
    if not place_count:
        return profiles_df.select(*PLACE, "people", lit(0).alias("cluster"))

    # K-means initialisation samples by row position, so partitioning and row order must be deterministic.
    sorted_df = profiles_df.repartition(
        math.ceil(place_count / PLACES_PER_TASK), *PLACE
    ).sortWithinPartitions(*PLACE)
    with cached(sorted_df.select("features")) as features_df:
        models = run_concurrently(
            spark,
            lambda seed: KMeans(k=types, seed=seed).fit(features_df),
            range(attempts),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    mean_ages = [
        centroid.dot(list(AGE_LABELS)) for centroid in best_model.clusterCenters()
    ]
    clusters_by_age = sorted(range(len(mean_ages)), key=mean_ages.__getitem__)
    cluster = array_position(lit(clusters_by_age), col("prediction")) - 1
    return best_model.transform(profiles_df).select(
        *PLACE, "people", cluster.cast("int").alias("cluster")
    )


def decline_risk(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return each place's predicted probability of population decline in `year`, along with the actual outcome.

    A logistic regression is trained on earlier years only. Its features are the number of decreases and increases
    in the last five years, the sign of the latest change, and the size class.
    """
    populations_df = get_place_populations(spark, data_dir).filter(
        col("file_year") <= year
    )
    examples_df = materialize(_build_training_examples(populations_df), "examples")
    log_odds = _fit_log_odds(examples_df.filter(col("outcome_year") < year))
    scoring_df = examples_df.filter(
        (col("outcome_year") == year) & col("has_last_step")
    )
    return scoring_df.select(
        *PLACE, "declined", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _build_training_examples(populations_df: DataFrame) -> DataFrame:
    """Build one example per place and pair of consecutive years: features from the first, label from the second."""
    place_window = Window.partitionBy(*PLACE).orderBy("file_year")
    lookback_window = place_window.rangeBetween(1 - LOOKBACK_YEARS, 0)

    def get_population(offset: int) -> Column:
        is_expected_year = (
            lead("file_year", offset).over(place_window) == col("file_year") + offset
        )
        return when(is_expected_year, lead("people", offset).over(place_window))

    change_sign = col("step")
    return (
        populations_df.withColumns(
            {
                "step": signum(col("people") - get_population(-1)),
                "declined": get_population(1) < col("people"),
            }
        )
        .select(
            *PLACE,
            "declined",
            (col("file_year") + 1).alias("outcome_year"),
            change_sign.isNotNull().alias("has_last_step"),
            count_if(change_sign < 0).over(lookback_window).alias("falls"),
            count_if(change_sign > 0).over(lookback_window).alias("rises"),
            coalesce(change_sign, lit(0)).alias("last_step"),
            floor(log1p("people")).alias("size_class"),
        )
        .filter("declined IS NOT NULL")
    )


def _fit_log_odds(examples_df: DataFrame) -> Column:
    """Fit the logistic regression and return its log-odds as an expression over `FEATURES`.

    The features are small integers, so one pass aggregates any number of examples into exact counts of fewer
    than 3,000 combinations, and the optimiser iterates over those. One synthetic example per class keeps
    the fit finite when the training data is empty or has only one class.
    """
    counts_df = examples_df.groupBy(
        array(*FEATURES).alias("values"), "declined"
    ).count()
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(FEATURES)), col("id") == 1, lit(1)
    )
    weighted_df = (
        counts_df.union(prior_df)
        .repartition(1)
        .sortWithinPartitions("values", "declined", "count")
    )
    training_df = weighted_df.select(
        array_to_vector(col("values")).alias("features"),
        col("declined").cast("double").alias("label"),
        "count",
    )
    with cached(training_df):
        model = LogisticRegression(weightCol="count", regParam=1e-3).fit(training_df)
    return model.intercept + sum(
        float(weight) * col(name) for name, weight in zip(FEATURES, model.coefficients)
    )
