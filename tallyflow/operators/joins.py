"""Joins on nullable or skewed keys, and repartitioning ahead of row explosion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    struct,
)

from tallyflow.functions.names import any_null, column, temp_column_name, quoted

REPEATS_PER_CHUNK = 10_000
# Types that round-trip through Python unchanged and have the same sort order in Parquet and Spark.
_EXACT_TYPES = ("tinyint", "smallint", "int", "bigint", "date", "string")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Perform an inner or left join on shared key columns. Null keys match unless `null_safe` is false.

    Supports Spark's skew join optimisation for hot keys in `left`. Spark cannot apply it to a plain join whose
    `right` was aggregated by the same keys, because that side then has no shuffle of its own. A null-safe
    comparison always introduces one, so it is used even when nulls must not match.
    """
    key_aliases = {key: temp_column_name("key") for key in keys}
    aliased_right = (
        right if null_safe else right.filter(~any_null(keys))
    ).withColumnsRenamed(key_aliases)
    condition = [
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(aliased_right, condition, how).drop(*key_aliases.values())


def build_key_range_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a min/max predicate that covers every row that could join to `df` on `keys`, in one pass over `df`.

    Unlike the join, it is pushed down to the other side's scan, which prunes out-of-range partitions and row groups.
    """
    dtypes = dict(df.dtypes)
    key_cols = [column(key) for key in keys if dtypes[key] in _EXACT_TYPES]
    bounds = (
        df.agg(
            *(struct(F.min(k), F.max(k), bool_or(k.isNull())) for k in key_cols)
        ).first()
        if key_cols
        else ()
    )
    condition = lit(True)
    for key, (min_value, max_value, has_null) in zip(key_cols, bounds):
        condition &= key.between(min_value, max_value) | (
            key.isNull() & lit(bool(has_null))
        )
    return condition


def build_id_ranges_filter(df: DataFrame, key: str, max_ranges: int = 64) -> Column:
    """Like `build_key_range_filter` for an integer key, but excludes gaps so an outlier does not widen the range."""
    min_id, max_id = df.agg(F.min(column(key)), F.max(column(key))).first()
    shift = (((max_id or 0) - (min_id or 0)) // (max_ranges - 1)).bit_length()
    bounds = (
        df.groupBy(shiftright(column(key), shift))
        .agg(F.min(column(key)), F.max(column(key)))
        .collect()
    )
    ranges = [
        f"{quoted(key)} >= {low} AND {quoted(key)} <= {high}"
        for _, low, high in bounds
        if low is not None
    ]
    return expr(" OR ".join(ranges) or "false")


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = REPEATS_PER_CHUNK
) -> DataFrame:
    """Repeat each row by the positive count in `count_col`, then drop that column.

    Large counts are split into chunks that are distributed across tasks.
    """
    chunks = df.withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(chunk)))
    )
    repeats = least(col(count_col) - col("_done"), lit(chunk)).cast("int")
    return (
        spread(chunks, chunks.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), repeats)))
        .drop(count_col, "_done", "_copy")
    )


def spread(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition with an explicit partition count so that AQE does not coalesce partitions before a row explosion."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *map(column, partition_cols))
