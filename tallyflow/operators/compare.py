"""Key-based comparison of dataset snapshots."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    try_add,
    when,
    xxhash64,
)

from tallyflow.functions.names import any_null
from tallyflow.operators.combinations import (
    SIDE,
    VALUE,
    Combinations,
    find_combinations,
)
from tallyflow.operators.copies import count_row_occurrences
from tallyflow.operators.latest import latest_by_category

CHANGE_TYPES = ("changed", "added", "removed", "unreadable")
ROWS_PER_TASK = 400_000
_KEY_BUCKETS = 4096
_SIDES = ("before", "after")


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    value: Column,
    missing: object,
) -> Combinations:
    """Return the keys, `before` and `after` for all rows whose value differs between two snapshots.

    Follows full outer join semantics: unmatched rows are kept, keys containing a null never match, and
    duplicate keys produce every combination. An absent or null value is treated as `missing`.
    """
    before_df, after_df = (
        rows.select(
            *keys, lit(side).alias(SIDE), coalesce(value, lit(missing)).alias(VALUE)
        )
        for side, rows in zip(_SIDES, (before, after))
    )
    rows = before_df.union(after_df).withColumn(
        "_alone", when(any_null(keys), col(SIDE))
    )
    old_value, new_value = (coalesce(side, lit(missing)) for side in _SIDES)
    changes = find_combinations(rows, [*keys, "_alone"], _SIDES, old_value != new_value)
    return changes.select(*keys, old_value.alias("before"), new_value.alias("after"))


def diff_consecutive_periods(
    rows: DataFrame,
    period_col: str,
    periods: Iterable[int],
    keys: Sequence[str],
    value: Column,
    version: Column,
) -> DataFrame:
    """Compare the latest row for each key between every pair of consecutive `periods`.

    Returns the later period, the keys, `change_type`, `before`, `after` and `difference`. The change type is
    'added', 'removed', 'unreadable' (a value is null) or 'changed'. Unchanged keys are omitted.

    Each row is tagged as both its own period's 'after' and the next period's 'before', so all comparisons run in
    a single aggregation with no join. Rows are counted first so that the number of tasks scales with the input
    and per-task memory stays bounded.
    """
    period_set = set(periods)
    values_df = rows.select(
        period_col, *keys, value.alias("_figure"), version.alias("_order")
    )
    tagged_df = (
        _repartition_if_large(values_df, period_col, keys)
        .withColumn(SIDE, explode(lit(list(_SIDES))))
        .withColumn(
            period_col, try_add(period_col, (col("_side") == "before").cast("int"))
        )
        .filter(
            col(period_col).isin(
                [period for period in sorted(period_set) if period - 1 in period_set]
            )
        )
    )
    sides = {side: side for side in _SIDES}
    paired_df = latest_by_category(
        tagged_df, [period_col, *keys], SIDE, sides, col("_figure"), col("_order")
    )
    difference = expr("if(after_rows = 0, 0, after) - if(before_rows = 0, 0, before)")
    change_type = (
        when(col("before_rows") == 0, "added")
        .when(col("after_rows") == 0, "removed")
        .when(difference.isNull(), "unreadable")
        .when(difference != 0, "changed")
    )
    return paired_df.select(
        period_col,
        *keys,
        change_type.alias("change_type"),
        "before",
        "after",
        difference.alias("difference"),
    ).filter(col("change_type").isNotNull())


def _repartition_if_large(
    df: DataFrame, period_col: str, keys: Sequence[str]
) -> DataFrame:
    """Repartition by key into partitions of about `ROWS_PER_TASK` rows, unless all rows fit in a single task.

    Most keys occur once per period, so map-side aggregation would hold a task's entire input in memory without
    shrinking the shuffle. Only hash buckets skewed by a hot key are pre-aggregated to their latest rows.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if total_rows <= ROWS_PER_TASK:
        return df
    if skewed_buckets := [
        i
        for i, size in bucket_sizes.items()
        if size > total_rows / _KEY_BUCKETS + ROWS_PER_TASK / 4
    ]:
        latest_aggs = (
            max_by("_figure", "_order").alias("_figure"),
            F.max("_order").alias("_order"),
        )
        deduplicated_df = (
            df.filter(bucket.isin(skewed_buckets))
            .groupBy(period_col, *keys)
            .agg(*latest_aggs)
        )
        df = df.filter(~bucket.isin(skewed_buckets)).unionByName(deduplicated_df)
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def count_differences(
    expected_df: DataFrame, actual_df: DataFrame, expected_bytes: int | None = None
) -> DataFrame:
    """Return one row with the counts of `expected_rows`, `missing_rows` and unexpected rows (`other_rows`).

    Rows are compared on all columns of `expected_df` with null-safe equality, and duplicates are counted. See
    `count_row_occurrences` for `expected_bytes`.
    """
    return count_row_occurrences(expected_df, actual_df, expected_bytes).selectExpr(
        "coalesce(sum(expected), 0) AS expected_rows",
        "coalesce(sum(greatest(expected - found, 0)), 0) AS missing_rows",
        "coalesce(sum(greatest(found - expected, 0)), 0) AS other_rows",
    )
