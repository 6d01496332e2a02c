"""Exact substring deduplication across documents (Lee et al., "Deduplicating Training Data", 2022).

An index of the whole corpus would not fit in one task. `anchors` routes candidate segments so that all copies of a
window are co-located. Each resulting group is small and highly repetitive, which suits the run-length index in
`run_index`; its matching statistics identify the repeats. Hashes are only used for routing, so the result is exact.

A passage that occurs in very many documents is split across several routes. The first occurrences of each window
on those routes are then compared in a second pass, with one route per distinct window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyflow.functions.names import column
from tallyflow.llm.anchors import ROUTES_SCHEMA, ANCHORS_SCHEMA, SEGMENTS_SCHEMA, Router
from tallyflow.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    rows_of,
    find_run_offsets,
    slice_by_size,
    find_true_runs,
)
from tallyflow.llm.corpus import (
    Columns,
    deduplicate_by_id,
    repartition_and_group,
    map_cogroups,
    map_groups,
    get_shuffle_partitions,
)
from tallyflow.llm.run_index import seen_in_earlier_source

BLOCK_BYTES = 1 << 22
_ROW_BYTES, _INDEX_BYTES = 64, 1 << 18
# Route sizes are more skewed than document sizes. Using several shards per task balances the load.
_SHARDS_PER_BLOCK = 4
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    carry: Column | None = None,
    max_copies: int = 1024,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Returns one row per document: `doc_id`, its UTF-8 size `n_bytes`, the maximal removed `spans` (`start`, exclusive
    `end`), the `kept` bytes, and the value of `carry` as `carried`. Matches are computed on the original input, never
    cross document boundaries, and may overlap; repeats within a single document are kept. With `whole_characters`,
    spans shrink to character boundaries.

    Null text is treated as empty. Rows with a null id are dropped and the rest are deduplicated (`deduplicate_by_id`).
    `max_copies` only limits how many copies of a passage one task processes.
    """
    if min_length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    carried = lit(None).cast("boolean") if carry is None else carry
    unique_docs = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), text, carried.alias("carried")
    )
    total_bytes = (
        unique_docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(-(-total_bytes // BLOCK_BYTES), get_shuffle_partitions(docs))

    def hash_partition(key: str, num_partitions: int = num_blocks) -> Column:
        return pmod(xxhash64(key), lit(num_partitions))

    # The texts are used three times but shuffled only once, because Spark reuses the exchange.
    blocks = repartition_and_group(
        unique_docs.withColumn("block", hash_partition("doc_id")), "block", total_bytes
    )
    router = Router(min_length, num_blocks, max_copies)
    anchors = map_groups(blocks, router.list_anchors, ANCHORS_SCHEMA)
    routes = map_groups(
        repartition_and_group(anchors, "bucket", total_bytes),
        router.route_anchors,
        ROUTES_SCHEMA,
    )
    segments = map_cogroups(
        blocks,
        repartition_and_group(routes, "block", total_bytes),
        router.cut_segments,
        SEGMENTS_SCHEMA,
    )

    def mark_repeats(routed_segments: DataFrame) -> DataFrame:
        shards = routed_segments.withColumn(
            "shard", hash_partition("route", _SHARDS_PER_BLOCK * num_blocks)
        )
        return map_groups(
            repartition_and_group(shards, "shard", total_bytes),
            partial(_mark_shard, width=min_length),
            SEGMENTS_SCHEMA,
        )

    second_pass_route = when(col("text").isNull(), col("doc_id")).otherwise(
        xxhash64("text")
    )
    marks = mark_repeats(mark_repeats(segments).withColumn("route", second_pass_route))
    marks = marks.select(
        hash_partition("doc_id").alias("block"), "doc_id", "start", "windows"
    )
    remove_spans = partial(
        _remove_marked, width=min_length, whole_characters=whole_characters
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(
        unique_docs.schema.toNullable()["carried"]
    )
    return map_cogroups(
        blocks, repartition_and_group(marks, "block", total_bytes), remove_spans, schema
    )


def drop_repeated_passages(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Apply `remove_repeats` to each document's text, preserving all columns.

    Documents left with only whitespace by the removal are dropped. The `n_chars` column is updated if present.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    carry = struct(*map(column, passthrough_cols))
    text = col("kept").cast("string")
    changed = size("spans") > 0
    columns = {name: col("carried")[name] for name in passthrough_cols} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = when(
            changed, length(text).cast(docs.schema["n_chars"].dataType)
        ).otherwise(columns["n_chars"])
    cleaned = remove_repeats(
        docs, min_length, whole_characters=True, carry=carry
    ).filter(~changed | text.rlike(r"\S"))
    return cleaned.select(*(columns[name].alias(name) for name in docs.columns))


def _mark_shard(shard: pa.Table, width: int) -> Columns:
    """Convert segments to marks, which are segments with null text whose windows are all repeats.

    Existing marks pass through. Each unmarked window of a split route is emitted as a separate segment.
    """
    shard = shard.drop_columns("shard")
    segments = shard.filter(pc.is_valid(shard["text"])).sort_by(
        [("route", "ascending"), ("doc_id", "ascending")]
    )
    is_duplicate = _flag_duplicate_segments(segments)
    results = [
        shard.filter(pc.is_null(shard["text"])),
        _replace_columns(
            segments.filter(is_duplicate), text=pa.nulls(is_duplicate.sum())
        ),
    ]
    segments = segments.filter(~is_duplicate)

    texts = RaggedArray.from_binary(segments["text"])
    is_repeat = _flag_repeated_windows(segments, width)
    starts, window_counts = find_true_runs(is_repeat)
    results.append(
        _build_segments_at(
            segments, texts, starts, windows=window_counts, text=pa.nulls(len(starts))
        )
    )
    starts = concat_ranges(
        texts.offsets[:-1],
        segments["windows"].to_numpy() * segments["split"].to_numpy(),
    )
    starts = starts[~is_repeat[starts]]
    unresolved_windows = rows_of(
        texts.values[starts[:, None] + np.arange(width)]
    ).to_binary()
    results.append(
        _build_segments_at(
            segments,
            texts,
            starts,
            windows=np.ones_like(starts),
            text=unresolved_windows,
        )
    )
    return pa.concat_tables(results)


def _flag_duplicate_segments(segments: pa.Table) -> np.ndarray:
    """Flag segments identical to one in a document with a smaller id. Only the first occurrence needs indexing."""
    text_codes = (
        segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    return doc_ids > min_doc_ids[text_codes]


def _flag_repeated_windows(segments: pa.Table, width: int) -> np.ndarray:
    """Flag each byte position where a repeated window starts. `segments` must be sorted by route and document id.

    Routes are indexed in small batches, each route in full. Single-document routes have no repeats and are skipped.
    """
    texts = RaggedArray.from_binary(segments["text"])
    doc_ids = segments["doc_id"].to_numpy()
    route_offsets = find_run_offsets(segments["route"].to_numpy())
    lengths = texts.lengths
    is_multi_doc = doc_ids[route_offsets[:-1]] < doc_ids[route_offsets[1:] - 1]
    route_starts = route_offsets[:-1][is_multi_doc]
    segment_counts = np.diff(route_offsets)[is_multi_doc]
    is_repeat = np.zeros(len(texts.values), bool)
    for route_batch in slice_by_size(
        np.diff(texts.offsets[route_offsets])[is_multi_doc], _INDEX_BYTES
    ):
        rows = concat_ranges(route_starts[route_batch], segment_counts[route_batch])
        positions = concat_ranges(texts.offsets[rows], lengths[rows])
        batch_texts = RaggedArray(
            texts.values[positions], lengths_to_offsets(lengths[rows])
        )
        is_repeat[positions] = seen_in_earlier_source(batch_texts, doc_ids[rows], width)
    return is_repeat


def _build_segments_at(
    segments: pa.Table, texts: RaggedArray, positions: np.ndarray, **columns: pa.Array
) -> pa.Table:
    """Build new segments starting at the given positions in `texts`."""
    rows = np.searchsorted(texts.offsets, positions, "right") - 1
    starts = segments["start"].to_numpy()[rows] + positions - texts.offsets[rows]
    parent_segments = _replace_columns(segments, text=pa.nulls(len(segments))).take(
        rows
    )
    return _replace_columns(
        parent_segments, start=starts, split=np.zeros(len(rows), bool), **columns
    )


def _replace_columns(table: pa.Table, **columns: pa.Array) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    ).cast(table.schema)


def _remove_marked(
    block: pa.Table, marks: pa.Table, width: int, whole_characters: bool
) -> Columns:
    block = block.sort_by("doc_id")
    marks = marks.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = RaggedArray.from_binary(block["text"])
    doc_indices = np.searchsorted(
        block["doc_id"].to_numpy(), marks["doc_id"].to_numpy()
    )
    starts = texts.offsets[doc_indices] + marks["start"].to_numpy()
    ends = starts + marks["windows"].to_numpy() + width - 1
    run_offsets = find_run_offsets(doc_indices, np.cumsum(starts > np.roll(ends, 1)))
    doc_indices, starts, ends = (
        doc_indices[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        ends[run_offsets[1:] - 1],
    )
    if whole_characters:
        is_continuation = np.append(texts.values >> 6 == 0b10, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation[starts],
                ends - is_continuation[ends],
            )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    kept_bytes = texts.values[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))
    spans = pa.StructArray.from_arrays(
        [bound - texts.offsets[doc_indices] for bound in (starts, ends)],
        ["start", "end"],
    )
    return {
        "doc_id": block["doc_id"],
        "n_bytes": texts.lengths,
        "spans": RaggedArray(spans, span_offsets).to_lists(),
        "kept": RaggedArray(
            kept_bytes, texts.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).to_binary(),
        "carried": block["carried"],
    }
