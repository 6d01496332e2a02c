"""Pack tokenized documents into fixed-capacity training sequences using first-fit decreasing bin packing.

Only documents longer than a sequence are split. The resulting segments are hash-partitioned into groups that are packed
independently, so no task handles more than a few thousand segments, regardless of corpus order or skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyflow.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tallyflow.llm.corpus import (
    Columns,
    deduplicate_by_id,
    repartition_and_group,
    map_chunks,
    map_groups,
    share,
    select_texts,
)
from tallyflow.llm.tokenizing import CHUNK_BYTES, TOKEN_DTYPE, WordTokenizer

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    group_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document segment, with its position in a sequence of at most `capacity` tokens.

    The columns are `doc_id`, the segment's `start` and `length`, the document's token count `doc_tokens`, token `ids` as
    little-endian 32-bit integers, `sequence_id`, and the `offset` in that sequence. Sequence IDs are not consecutive.
    Groups average at most `group_size` segments, and depend on `seed` but not on row order or partitioning.

    Every document ends with `end_id`, so a null or empty text yields one token. Segments of equal length are ordered by
    `doc_id`. Rows with a null ID are dropped, and the rest are deduplicated by ID (see `deduplicate_by_id`).
    """
    texts = select_texts(deduplicate_by_id(docs))
    tokenizer = share(docs.sparkSession, WordTokenizer(tokenizer_file, end_id))

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids = tokenizer.value.encode(batch["text"])
        counts = -(-token_ids.lengths // capacity)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        doc_lengths = np.repeat(token_ids.lengths, counts)
        starts = concat_ranges(0, counts) * capacity
        lengths = np.minimum(doc_lengths - starts, capacity)
        segments = RaggedArray(
            token_ids.values, lengths_to_offsets(lengths)
        ).to_binary()
        return {
            "doc_id": doc_ids,
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths,
            "ids": segments,
        }

    def pack_group(group: pa.Table) -> Columns:
        segments = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = np.array(
            first_fit(segments["length"].to_numpy().tolist(), capacity)
        ).T
        assignments = {
            "sequence_id": segments["group"].to_numpy() << 32 | bins,
            "offset": offsets,
        }
        return dict(zip(segments.column_names, segments.columns)) | assignments

    # Each token covers at least one byte, so byte length bounds the segment count without tokenizing twice.
    max_segments = (
        texts.agg(F.sum(floor(octet_length("text") / capacity) + 1)).first()[0] or 1
    )
    group_id = pmod(
        xxhash64("doc_id", "start", lit(seed)), lit(-(-max_segments // group_size))
    )
    doc_segments = map_chunks(
        texts, tokenize_and_split, _PIECES_SCHEMA, CHUNK_BYTES
    ).withColumn("group", group_id)
    groups = repartition_and_group(doc_segments, "group", max_segments * capacity)
    return map_groups(
        groups, pack_group, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble `pack_documents` output into sequences with `sequence_id`, `doc_ids`, `offsets`, `n_tokens` and `ids`.

    `ids` is padded to `capacity` with `pad_id`, unless its length is already a power of two.
    """
    sorted_segments = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(
            lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            "n_tokens",
            concat(token_ids, padding).alias("ids"),
        )
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the first bin with enough free space, and return (bin, offset) pairs.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree.
    Finding a bin and updating the tree are both O(log n).
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    assignments = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        assignments.append((node - n_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return assignments
