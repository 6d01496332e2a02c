"""Per-key Cartesian products, for checks in which duplicate keys fan out.

A join would scan and shuffle each side, and would send a key that is duplicated on every side to a single task.
Spark detects join skew from input size, so it misses keys that are only large in the output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyflow.operators.joins import join_on, repeat_rows, spread
from tallyflow.storage import materialize

SIDE, VALUE, _TIMES = "_side", "_value", "_times"
SKEW_THRESHOLD = 64


@dataclass(frozen=True)
class Combinations:
    """Rows with their occurrence counts. Counting or previewing them never materializes all the duplicates."""

    counted: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Lazily expand the counts into one row per occurrence."""
        single_df, repeated_df = (
            self.counted.filter(f"{_TIMES} {op} 1") for op in ("=", ">")
        )
        return single_df.drop(_TIMES).union(repeat_rows(repeated_df, _TIMES))

    def select(self, *columns: Column | str) -> Combinations:
        return Combinations(self.counted.select(*columns, _TIMES))

    def named(self, *names: str) -> Combinations:
        return Combinations(self.counted.toDF(*names, _TIMES))

    def count(self) -> int:
        return int(
            self.counted.agg(F.sum(col(_TIMES).cast("decimal(28)"))).first()[0] or 0
        )

    def take(self, count: int) -> list[Row]:
        make_row = Row(*self.counted.columns[:-1])
        return list(
            islice(
                (
                    make_row(*values)
                    for *values, repeats in self.counted.take(count)
                    for _ in range(repeats)
                ),
                count,
            )
        )


def find_combinations(
    rows: DataFrame,
    keys: Sequence[str],
    sides: Sequence[str],
    predicate: Column,
    skew_threshold: int = SKEW_THRESHOLD,
) -> Combinations:
    """For each key, return every combination of one row per side that satisfies `predicate`.

    `rows` must contain the keys, a `SIDE` column naming one of `sides`, and a non-null `VALUE`. The result has
    the keys and one column per side, which is null if the key has no row on that side. Key matching is null-safe.

    Non-skewed keys need one scan and one shuffle. Spark pushes the row number limit below that shuffle, so each
    task emits only enough rows per key to detect skew. Any skewed keys are then re-read in full and salted across
    many tasks. Only their value counts are materialized, never their combinations.
    """
    key_window = Window.partitionBy(*keys)
    combinations_df = (
        rows.withColumn("_number", row_number().over(key_window.orderBy(SIDE)))
        .filter(col("_number") <= skew_threshold + 1)
        .withColumns(
            {
                "_crowded": F.count("*").over(key_window) > skew_threshold,
                **{
                    side: _collect_side_values(side, col(VALUE)).over(key_window)
                    for side in sides
                },
            }
        )
        .filter("_number = 1")
        .select(*keys, *sides, "_crowded")
    )
    for side in sides:
        combinations_df = combinations_df.withColumn(
            side, explode_outer(when(~col("_crowded"), col(side)))
        )
    filtered_df = materialize(
        combinations_df.filter(col("_crowded") | predicate), "combinations"
    )

    non_skewed_df = (
        filtered_df.filter("NOT _crowded")
        .drop("_crowded")
        .withColumn(_TIMES, lit(1).cast("long"))
    )
    skewed_keys_df = filtered_df.filter("_crowded").select(*keys)
    if skewed_keys_df.isEmpty():
        return Combinations(non_skewed_df)
    skewed_df = _build_salted_combinations(
        join_on(rows, skewed_keys_df, keys, "left_semi"), keys, sides, skew_threshold
    ).filter(predicate)
    return Combinations(non_skewed_df.unionByName(skewed_df))


def _build_salted_combinations(
    rows: DataFrame, keys: Sequence[str], sides: Sequence[str], values_per_bucket: int
) -> DataFrame:
    """Return each distinct combination with its occurrence count. Duplicates are counted rather than expanded.

    Each side's values are hashed into salt buckets, and every combination of one bucket per side is processed
    independently by a task (Afrati and Ullman, "Optimizing Joins in a Map-Reduce Environment", 2010).
    """
    counts_df = materialize(
        rows.groupBy(*keys, SIDE, VALUE).agg(F.count("*").alias("copies")), "tally"
    )
    bucket_counts = [
        ceil(count_if(col(SIDE) == side) / values_per_bucket).alias(side)
        for side in sides
    ]
    salted_df = join_on(
        counts_df,
        counts_df.groupBy(*keys).agg(struct(*bucket_counts).alias("_slices")),
        keys,
    )
    for side in sides:
        num_buckets = greatest(col("_slices")[side], lit(1))
        value_salt = array(pmod(xxhash64(VALUE), num_buckets))
        all_salts = sequence(lit(0), num_buckets - 1)
        salted_df = salted_df.withColumn(
            f"_{side}_slice",
            explode(when(col(SIDE) == side, value_salt).otherwise(all_salts)),
        )

    salted_keys = [*keys, *(f"_{side}_slice" for side in sides)]
    value_lists = (
        _collect_side_values(side, struct(VALUE, "copies")).alias(side)
        for side in sides
    )
    combinations_df = (
        spread(salted_df, salted_keys)
        .groupBy(*salted_keys, "_slices")
        .agg(*value_lists)
    )
    for side in sides:
        has_value_or_empty_side = col(side).isNotNull() | (col("_slices")[side] == 0)
        combinations_df = combinations_df.withColumn(side, explode_outer(side)).filter(
            has_value_or_empty_side
        )
    occurrences = math.prod(coalesce(col(side)["copies"], lit(1)) for side in sides)
    return combinations_df.select(
        *keys,
        *(col(side)[VALUE].alias(side) for side in sides),
        occurrences.alias(_TIMES),
    )


def _collect_side_values(side: str, value: Column) -> Column:
    return collect_list(when(col(SIDE) == side, value))
