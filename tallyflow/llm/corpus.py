"""Shared Spark helpers for normalising operator inputs and running NumPy code over size-limited batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.llm.arrays import slice_by_size

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, which caps the rows per chunk even when texts are short.
ROW_BYTES = 512
# Target corpus bytes per post-shuffle task, which determines how much is recomputed when an executor is lost.
TASK_BYTES = 1 << 27


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, keeping the row whose text sorts last and dropping null ids.

    The duplicate check shuffles only the ids. If there are no duplicates, the text is never shuffled.
    """
    valid_df = docs_df.where(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_df
    row = struct("*")
    return (
        valid_df.groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts(docs_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id` as a long and `text` as non-null, valid UTF-8, followed by `extra_cols`."""
    text = make_valid_utf8(coalesce(F.col("text").cast("string"), lit("")))
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled documents by id hash, returning `doc_id`, `text` and a boolean `label`.

    Null labels are ignored. A document with multiple labels is positive if any of them is true.
    """
    sampled_labels_df = (
        labels_df.where(F.col(label).isNotNull())
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(bool_or(F.col(label).cast("boolean")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return select_texts(deduplicate_by_id(docs_df)).join(
        broadcast(sampled_labels_df), "doc_id"
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_group(rows: DataFrame, key: str, corpus_bytes: int) -> GroupedData:
    """Group by `key`, using one partition per `TASK_BYTES` of corpus if that exceeds the shuffle partition count."""
    n_partitions = -(-corpus_bytes // TASK_BYTES)
    return (
        rows.repartition(n_partitions, key)
        if n_partitions > get_shuffle_partitions(rows)
        else rows
    ).groupBy(key)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `budget` bytes of string and binary data each. Rows are never split."""
    for batch in batches:
        varlen_cols = [
            col
            for col in batch.columns
            if col.type in ("string", "large_string", "binary", "large_binary")
        ]
        row_sizes = ROW_BYTES + sum(
            pc.binary_length(col).fill_null(0).to_numpy().astype(int)
            for col in varlen_cols
        )
        for row_slice in slice_by_size(row_sizes, budget):
            yield batch[row_slice]


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows and return its output columns as a DataFrame."""
    pa_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, budget):
            yield from _table(func(chunk), pa_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group and return its output columns as a DataFrame. Callers must keep groups small."""
    pa_schema = _arrow_schema(schema)
    return groups.applyInArrow(lambda rows: _table(func(rows), pa_schema), schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Like `map_groups`, but apply `func` to each key's left and right groups. Either group may be empty."""
    pa_schema = _arrow_schema(schema)
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: _table(func(lhs, rhs), pa_schema), schema
    )


def _arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _table(columns: Columns, pa_schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in pa_schema.names}).cast(pa_schema)
