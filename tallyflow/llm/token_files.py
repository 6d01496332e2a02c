"""Parallel reader and writer for a corpus stored as one compressed stream of token ids.

The directory contains one Parquet file per shard (a range of document ids). Each row is a block of whole documents:
their ids, their lengths, and their tokens encoded by `range_coder`. A manifest, written last, records each shard's
start offset in the stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.errors import MissingInputError
from tallyflow.llm.arrays import RaggedArray, lengths_to_offsets
from tallyflow.llm.corpus import (
    Columns,
    iter_chunks,
    deduplicate_by_id,
    map_chunks,
    share,
    get_shuffle_partitions,
    select_texts,
)
from tallyflow.llm.range_coder import decode_block, encode_block
from tallyflow.llm.tokenizing import CHUNK_BYTES, WordTokenizer
from tallyflow.storage import Location

MANIFEST = "_manifest.json"
# `shard` is the shard's first document id, and `start` is the block's token offset within the shard.
_BLOCKS_SCHEMA = "shard long, start long, n_tokens long, doc_ids array<long>, lengths array<long>, tokens binary"
# Rows hold megabytes of already compressed data, so disable compression and keep row groups to a few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = CHUNK_BYTES,
    shard_documents: int = 100_000,
) -> None:
    """Tokenize every document, append `end_id`, and write the ids to the new directory `path`, ordered by `doc_id`.

    Writes one shard per `shard_documents` rows or per shuffle partition, whichever gives more, and one block per
    `block_bytes` of text. Null or empty text is encoded as just `end_id`. Rows with a null id are dropped and the
    rest are deduplicated (`deduplicate_by_id`).
    """
    spark = docs.sparkSession
    tokenizer = share(spark, WordTokenizer(tokenizer_path, end_id))

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id, start = None, 0
        for chunk in iter_chunks(batches, block_bytes):
            doc_ids = chunk["doc_id"].to_numpy()
            token_ids = tokenizer.value.encode(chunk["text"])
            shard_id = doc_ids[0] if shard_id is None else shard_id
            row = {
                "shard": shard_id,
                "start": start,
                "n_tokens": len(token_ids.values),
                "doc_ids": doc_ids,
            }
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    | {
                        "lengths": token_ids.lengths,
                        "tokens": encode_block(token_ids.values),
                    }
                ]
            )
            start += len(token_ids.values)

    num_shards = max(-(-docs.count() // shard_documents), get_shuffle_partitions(docs))
    shards = select_texts(deduplicate_by_id(docs)).repartitionByRange(
        num_shards, "doc_id"
    )
    blocks = shards.sortWithinPartitions("doc_id").mapInArrow(
        encode_shard, _BLOCKS_SCHEMA
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(path)
    shard_sizes = sorted(
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(path)
        .groupBy("shard")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    starts = list(accumulate((size for _, size in shard_sizes), initial=0))
    manifest = {
        "end_id": end_id,
        "n_tokens": starts[-1],
        "shards": {row.shard: start for row, start in zip(shard_sizes, starts)},
    }
    (Location(spark, path) / MANIFEST).publish_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, stream offset `start`, `n_tokens`, and little-endian 32-bit `ids`.

    No shuffle is required. The read fails if a block is corrupt or the write did not complete.
    """
    manifest = Location(spark, path) / MANIFEST
    if not manifest.exists():
        raise MissingInputError(f"{path} holds no complete token files")
    shard_starts = json.loads(manifest.read_text())["shards"]

    def decode_row(row: pa.RecordBatch) -> Columns:
        lengths = row["lengths"].flatten().to_numpy()
        token_ids = RaggedArray(
            decode_block(row["tokens"][0].as_py()), lengths_to_offsets(lengths)
        )
        starts = (
            shard_starts[str(row["shard"][0])]
            + row["start"][0].as_py()
            + token_ids.offsets[:-1]
        )
        return {
            "doc_id": row["doc_ids"].flatten(),
            "start": starts,
            "n_tokens": lengths,
            "ids": token_ids.to_binary(),
        }

    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    return map_chunks(
        blocks,
        decode_row,
        "doc_id long, start long, n_tokens long, ids binary",
        budget=1,
    )
