"""Exact row occurrence counts across two datasets, with low shuffle volume."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tallyflow.functions.names import column

BUCKET_BYTES = 128 * 1024**2
# Types with identical equality semantics in Arrow and Spark.
_PACKABLE_TYPES = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
    "string",
    "binary",
)


def estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of a DataFrame with a flat schema, in a single scan."""
    var_width_cols = (
        column(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    row_bytes = sum(
        (coalesce(octet_length(col), lit(0)) for col in var_width_cols),
        lit(8 * len(df.columns)),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def count_row_occurrences(
    expected_df: DataFrame, actual_df: DataFrame, expected_bytes: int | None = None
) -> DataFrame:
    """Return only the `expected` and `found` counts of each distinct row, compared on all columns of `expected_df`.

    Most rows are distinct, so an aggregation would shuffle each in full. If the types allow, they are shuffled as
    compressed batches instead. `expected_bytes`, an upper bound on `estimate_uncompressed_bytes(expected_df)`,
    avoids a scan of that side.
    """
    cols = list(map(column, expected_df.columns))
    names = [f"value_{position}" for position in range(len(cols))]
    tagged_df = expected_df.select(*cols, lit(1), lit(0)).union(
        actual_df.select(*cols, lit(0), lit(1))
    )
    combined_df = tagged_df.toDF(*names, "expected", "found")
    if any(dtype not in _PACKABLE_TYPES for _, dtype in combined_df.dtypes):
        return (
            combined_df.groupBy(*names)
            .agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
            .drop(*names)
        )

    total_bytes = (
        estimate_uncompressed_bytes(expected_df)
        if expected_bytes is None
        else expected_bytes
    ) + estimate_uncompressed_bytes(actual_df.select(*cols))
    num_buckets = max(
        math.ceil(total_bytes / BUCKET_BYTES),
        combined_df.sparkSession.sparkContext.defaultParallelism,
    )
    # Cast to binary because Spark strings can contain invalid UTF-8, which Arrow strings do not allow.
    binary_casts = {
        name: F.col(name).cast("binary")
        for name, dtype in combined_df.dtypes
        if dtype == "string"
    }
    bucketed_df = combined_df.withColumns(binary_casts).withColumn(
        "bucket", pmod(xxhash64(*names), lit(num_buckets))
    )
    return _count_in_batches(bucketed_df, names, BUCKET_BYTES // 2)


def _count_in_batches(
    bucketed_df: DataFrame, value_cols: list[str], max_buffer_bytes: int
) -> DataFrame:
    """Shuffle rows as compressed batches, then count occurrences within each bucket by comparing full rows.

    Each task flushes one batch per bucket whenever its buffer reaches `max_buffer_bytes`. Duplicates are
    aggregated before serialization, so a very frequent row does not skew its bucket.
    """
    count_cols = ["expected", "found"]

    def sum_counts(table: pa.Table, keys: list[str]) -> pa.Table:
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in count_cols]
        )
        return sums.select(
            [*keys, *(f"{name}_sum" for name in count_cols)]
        ).rename_columns([*keys, *count_cols])

    def serialize_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = sum_counts(
            pa.Table.from_batches(batches), ["bucket", *value_cols]
        ).sort_by("bucket")
        bucket_ids, starts, lengths = np.unique(
            table["bucket"].to_numpy(), return_index=True, return_counts=True
        )
        payloads = []
        for start, length in zip(starts, lengths):
            bucket_table = table.select([*value_cols, *count_cols]).slice(start, length)
            sink = pa.BufferOutputStream()
            pq.write_table(
                bucket_table,
                sink,
                compression="zstd",
                use_dictionary=False,
                write_statistics=False,
                store_schema=False,
            )
            payloads.append(sink.getvalue().to_pybytes())
        return pa.record_batch({"bucket": bucket_ids, "pack": payloads})

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield serialize_batches(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield serialize_batches(buffer)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        tables = [
            pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
            for payload in bucket["pack"]
        ]
        return sum_counts(pa.concat_tables(tables), value_cols).select(count_cols)

    serialized_df = bucketed_df.mapInArrow(
        serialize_partition, "bucket long, pack binary"
    )
    return serialized_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, "expected long, found long"
    )
