"""Row clustering for data skipping, so that a filter on any key column can prune most files."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

from tallyflow.functions.names import column, temp_column_name

BITS_PER_KEY = 8
SAMPLED_ROWS = 10_000


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by `keys` and sort within partitions, so that adjacent keys are written to the same file.

    Spark chooses the partition count unless `num_partitions` is set. Hot keys are split by input partition ID.
    """
    sort_cols = list(map(column, keys))
    partition_id_col = temp_column_name("reader")
    partition_args = [num_partitions] if num_partitions else []
    partitioned_df = df.withColumn(
        partition_id_col, spark_partition_id()
    ).repartitionByRange(*partition_args, *sort_cols, partition_id_col)
    return partitioned_df.sortWithinPartitions(*sort_cols).drop(partition_id_col)


def cluster_by(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    leading_cols: Sequence[str] = (),
) -> DataFrame:
    """Z-order the rows by `keys` into about `num_partitions` sorted partitions of similar size.

    Each key is mapped to its quantile bucket, and the bits of the bucket indices are interleaved. The input
    partition ID is the last range partitioning key, so that even a single hot key is split. `leading_cols`,
    such as a table's partition columns, sort before the Z-order value.
    """
    bits = min(BITS_PER_KEY, 62 // len(keys))
    fraction = min(1.0, SAMPLED_ROWS / max(df.count(), 1))
    sample = df.select(*map(column, keys)).sample(fraction, seed=0).collect()
    quantile_cols = [temp_column_name("quantile") for _ in keys]
    for name, key in zip(quantile_cols, keys):
        df = _with_quantile_bucket(df, name, key, [row[key] for row in sample], bits)
    z_order_expr = " | ".join(
        f"shiftleft(bigint(bit_get({name}, {bit})), {bit * len(keys) + offset})"
        for offset, name in enumerate(reversed(quantile_cols))
        for bit in range(bits)
    )
    z_order_col = temp_column_name("curve")
    partition_id_col = temp_column_name("reader")
    sort_cols = [*map(column, leading_cols), col(z_order_col), *map(column, keys)]
    return (
        df.withColumns(
            {z_order_col: expr(z_order_expr), partition_id_col: spark_partition_id()}
        )
        .repartitionByRange(num_partitions, *sort_cols, partition_id_col)
        .sortWithinPartitions(*sort_cols)
        .drop(z_order_col, partition_id_col, *quantile_cols)
    )


def _with_quantile_bucket(
    df: DataFrame, name: str, key: str, sample: list, bits: int
) -> DataFrame:
    """Add the index of the key's bucket among 2**bits equal-frequency buckets of the sample. Null maps to 0.

    The binary search is unrolled into one projection per step, because Spark can compile projections but not a loop.
    """
    df = df.withColumn(name, lit(0))
    values = sorted(value for value in sample if value is not None)
    if not values:
        return df
    num_buckets = 2**bits
    # A single constant-folded JSON string keeps the plan much smaller than one literal per bucket.
    bounds_json = json.dumps(
        [str(values[i * len(values) // num_buckets]) for i in range(num_buckets)]
    )
    lower_bounds = from_json(lit(bounds_json), "array<string>").try_cast(
        ArrayType(df.schema[key].dataType)
    )
    for bit in reversed(range(bits)):
        candidate = col(name) + 2**bit
        df = df.withColumn(
            name,
            when(get(lower_bounds, candidate) <= column(key), candidate).otherwise(
                col(name)
            ),
        )
    return df
