"""Exact-size stratified sampling for strata of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tallyflow.operators.joins import join_on
from tallyflow.operators.peers import count_preceding_rows
from tallyflow.storage import materialize

BAND_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    downsample_factor: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / downsample_factor) rows from each stratum of n rows, adding n as `stratum_rows`.

    Selects the rows with the lowest hashes of the seed and their unique ID, so the sample does not depend on
    partitioning or row order. To avoid sorting whole strata, hashes are counted in narrow buckets, and only the
    buckets needed to fill the quota are ranked, each separately. Hashes beyond twice the expected cutoff share one
    overflow bucket, which only a small stratum can need.
    """
    row_hash = xxhash64(lit(seed), id_col)
    overflow_bucket = 2 * 2**BAND_BITS // downsample_factor + 1
    bucket = least(shiftrightunsigned(row_hash, 64 - BAND_BITS), lit(overflow_bucket))
    hashed_df = df.withColumns({"_lot": row_hash, "_band": bucket})
    bucket_quotas = (
        hashed_df.groupBy(*strata, "_band")
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(Window.partitionBy(*strata)))
        .withColumn(
            "_wanted",
            ceil(col("stratum_rows") / downsample_factor)
            - count_preceding_rows("_rows", strata, "_band"),
        )
        .filter("_wanted > 0")
    )
    position = row_number().over(
        Window.partitionBy(*strata, "_band").orderBy("_lot", id_col)
    )
    return (
        join_on(hashed_df, materialize(bucket_quotas, "quotas"), [*strata, "_band"])
        .withColumn("_position", position)
        .filter("_position <= _wanted")
        .select(*df.columns, "stratum_rows")
    )
