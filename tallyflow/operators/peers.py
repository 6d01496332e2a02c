"""Aggregates and ranks within groups of any size.

A window function sends each group to a single task. These operators aggregate first and join the results back,
so a group's rows stay distributed. Spark broadcasts the aggregates if they are small and otherwise splits
the skewed partitions of the join. Nulls in the grouping columns are grouped together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
    when,
)

from tallyflow.functions.names import column, temp_column_name
from tallyflow.operators.joins import join_on

BANDS_PER_LOG_UNIT = 64


def with_peer_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Column,
    group_keys: Sequence[str],
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Add a column with `aggregate` computed over all rows that share the same `group_keys`.

    If given, `base_df` is a cheaper DataFrame with the same rows from which to compute the aggregate.
    """
    agg_df = (
        (df if base_df is None else base_df)
        .groupBy(*map(column, group_keys))
        .agg(aggregate.alias(output_col))
    )
    return join_on(df, agg_df, group_keys, "left")


def with_peer_rank(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_keys: Sequence[str],
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Add each row's rank within its group by descending numeric `value`, or null if `value` is null.

    The rank is one plus the number of rows with a greater value. Rows are counted per distinct value, and the
    values are assigned to narrow log-scale buckets. One window runs over a group's buckets and another over a
    bucket's distinct values, so neither processes individual rows.
    """
    value_col = temp_column_name("value")
    group_cols = [column(key) for key in group_keys]
    double_value = nanvl(col(value_col).cast("double"), lit(float("inf")))
    histogram = (
        (df if base_df is None else base_df)
        .groupBy(*group_cols, value.alias(value_col))
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_band",
            rint(
                signum(double_value) * log1p(F.abs(double_value)) * BANDS_PER_LOG_UNIT
            ),
        )
    )
    bucket_offsets = (
        histogram.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *group_cols,
            "_band",
            count_preceding_rows("_rows", group_cols, desc("_band")).alias("_above"),
        )
    )
    rank = (
        1
        + col("_above")
        + count_preceding_rows("_rows", [*group_cols, col("_band")], desc(value_col))
    )
    ranks = join_on(histogram, bucket_offsets, [*group_keys, "_band"]).select(
        *group_cols, value_col, when(col(value_col).isNotNull(), rank).alias(output_col)
    )
    return join_on(
        df.withColumn(value_col, value), ranks, [*group_keys, value_col], "left"
    ).drop(value_col)


def count_preceding_rows(
    count_col: str, partition_by: Sequence[Column | str], order_by: Column | str
) -> Column:
    """Return the running total of `count_col` within each group of a histogram, excluding the current entry."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(count_col).over(window), lit(0))
