"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from tallyflow.operators.joins import join_on
from tallyflow.operators.peers import count_preceding_rows
from tallyflow.storage import materialize

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the exact median of each key's finite values, averaging the middle two for an even count.

    Spark's built-in `median` holds all values of a group in one task's memory. Instead, a quantile sketch with
    bounded rank error first finds lower and upper bounds for the median. Values outside the bounds are only
    counted; those inside, about 6 / `accuracy` of the group, are sorted to find the exact median.
    """
    values = df.select(*keys, value.cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    margin = min(3 / accuracy, 0.5)
    bounds = values.groupBy(*keys).agg(
        count("*").alias("_size"),
        percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_fence"
        ),
    )
    binned_value = (
        when(col("_value") < col("_fence")[0], float("-inf"))
        .when(col("_value") > col("_fence")[1], float("inf"))
        .otherwise(col("_value"))
    )
    histogram = (
        join_on(values, materialize(bounds, "fences"), keys)
        .groupBy(*keys, "_size", binned_value.alias("_value"))
        .agg(count("*").alias("_rows"))
        .withColumn("_before", count_preceding_rows("_rows", keys, "_value"))
    )

    def value_at(offset: str) -> Column:
        return F.max(when(col("_before") <= expr(offset), col("_value")))

    median = (value_at("(_size - 1) DIV 2") + value_at("_size DIV 2")) / 2
    return histogram.groupBy(*keys).agg(median.alias(output_col))
