"""Co-locate identical substrings across a corpus without shuffling every position.

The anchor of a text window is the minimum hash of its shorter substrings (a minimizer; Schleimer et al., 2003).
Identical windows have the same anchor, and about 14 adjacent windows share one. Each document block's distinct
anchors, eight bytes each, are shuffled into hash buckets. An anchor that occurs in multiple documents is assigned
a route: a shuffle key identifying the text region where it first occurs. A duplicate passage is therefore shuffled
as a few long segments, and all its copies get the same routes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyflow.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    mix64,
    make_hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
)
from tallyflow.llm.corpus import Columns

ANCHORS_SCHEMA = "bucket long, block long, anchors binary"
ROUTES_SCHEMA = "block long, bucket long, tags binary, routes binary"
# A segment covers `windows` windows of a document from byte offset `start`. `split` marks a salted hot route.
SEGMENTS_SCHEMA = (
    "route long, doc_id long, start long, windows long, split boolean, text binary"
)

_STRETCH_BYTES = 512
_MAX_SEGMENT_WINDOWS = 1024
_SLAB_BYTES = 1 << 15
# The low bits of a route store log2 of its number of salts.
_WAYS_BITS = 6


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. `names` holds the anchor keys: a bucket id followed by a 32-bit tag."""

    starts: np.ndarray
    windows: np.ndarray
    documents: np.ndarray
    names: np.ndarray


@dataclass(frozen=True)
class Router:
    """Three-stage routing of `width`-byte windows. Anchors in more than `max_copies` documents get salted routes."""

    width: int
    buckets: int
    max_copies: int

    def list_anchors(self, block: pa.Table) -> Columns:
        """Return one row of anchors per bucket, each packing its tag, document count and first region in the block."""
        runs = self._anchor(RaggedArray.from_binary(block["text"]))
        order = stable_argsort(runs.names)
        keys = runs.names[order]
        bounds = find_run_offsets(keys)
        doc_counts = np.diff(
            np.searchsorted(find_run_offsets(keys, runs.documents[order]), bounds)
        )
        keys = keys[bounds[:-1]]
        regions = runs.starts[order[bounds[:-1]]] // _STRETCH_BYTES
        packed = keys << 32 | np.minimum(doc_counts, 0xFFFF) << 16 | regions & 0xFFFF
        anchors = RaggedArray(packed, find_run_offsets(keys >> 32))
        buckets = keys[anchors.offsets[:-1]] >> 32
        return {
            "bucket": buckets,
            "block": pa.repeat(block["block"][0], len(buckets)),
            "anchors": anchors.to_binary(),
        }

    def route_anchors(self, bucket: pa.Table) -> Columns:
        """Return each block's tags and routes for the anchors that occur in multiple documents."""
        bucket = bucket.sort_by("block")
        anchors = RaggedArray.from_binary(bucket["anchors"], np.int64)
        block_ids = bucket["block"].to_numpy()
        tags = anchors.values >> 32 & 0xFFFFFFFF
        order = stable_argsort(tags)
        bounds = find_run_offsets(tags[order])
        doc_counts = np.diff(
            lengths_to_offsets(anchors.values[order] >> 16 & 0xFFFF)[bounds]
        )
        shared = np.flatnonzero(doc_counts > 1)
        first_idx = order[bounds[shared]]
        n_blocks = np.diff(bounds)[shared]
        regions = (
            np.repeat(block_ids, anchors.lengths)[first_idx] << 16
            | anchors.values[first_idx] & 0xFFFF
        )
        salt_bits = np.ceil(
            np.log2(np.ceil(doc_counts[shared] / self.max_copies))
        ).astype(int)
        routes = np.full(len(tags), -1)
        routes[order[concat_ranges(bounds[shared], n_blocks)]] = np.repeat(
            regions << _WAYS_BITS | salt_bits, n_blocks
        )
        routed_idx = np.flatnonzero(routes >= 0)
        offsets = np.searchsorted(routed_idx, anchors.offsets)
        return {
            "block": block_ids,
            "bucket": bucket["bucket"],
            "tags": RaggedArray(
                tags[routed_idx].astype(np.uint32), offsets
            ).to_binary(),
            "routes": RaggedArray(routes[routed_idx], offsets).to_binary(),
        }

    def cut_segments(self, block: pa.Table, route_table: pa.Table) -> Columns:
        """Extract a block's text segments: runs of consecutive windows whose shared anchors have the same route."""
        texts = RaggedArray.from_binary(block["text"])
        tags = RaggedArray.from_binary(route_table["tags"], np.uint32)
        runs = self._anchor(texts)
        routed_keys = pd.Index(
            np.repeat(route_table["bucket"].to_numpy(), tags.lengths) << 32
            | tags.values
        )
        route_idx = routed_keys.get_indexer(runs.names)
        starts, windows, doc_idx, _ = (column[route_idx >= 0] for column in runs)
        routes = RaggedArray.from_binary(route_table["routes"], np.int64).values[
            route_idx[route_idx >= 0]
        ]

        window_offsets = lengths_to_offsets(windows)
        bounds = find_run_offsets(routes, doc_idx, starts - window_offsets[:-1])
        run_lengths = np.diff(window_offsets[bounds])
        n_segments = -(-run_lengths // _MAX_SEGMENT_WINDOWS)
        first_idx = np.repeat(bounds[:-1], n_segments)
        rel_starts = concat_ranges(0, n_segments) * _MAX_SEGMENT_WINDOWS
        starts = starts[first_idx] + rel_starts
        doc_idx = doc_idx[first_idx]
        routes = routes[first_idx].view(np.uint64)
        windows = np.minimum(
            np.repeat(run_lengths, n_segments) - rel_starts, _MAX_SEGMENT_WINDOWS
        )

        doc_ids = block["doc_id"].to_numpy()[doc_idx]
        sizes = windows + self.width - 1
        n_salts = 1 << (routes & (1 << _WAYS_BITS) - 1)
        return {
            "route": (mix64(routes) + mix64(doc_ids.view(np.uint64)) % n_salts).view(
                np.int64
            ),
            "doc_id": doc_ids,
            "start": starts - texts.offsets[doc_idx],
            "windows": windows,
            "split": n_salts > 1,
            "text": RaggedArray(
                texts.values[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
            ).to_binary(),
        }

    def _anchor(self, texts: RaggedArray) -> _AnchorRuns:
        run_starts = [np.zeros(0, int)]
        hashes = [np.zeros(0, np.uint64)]
        for chunk_start in range(0, len(texts.values) - self.width + 1, _SLAB_BYTES):
            minima = self._minima(
                texts.values[chunk_start : chunk_start + _SLAB_BYTES + self.width - 1]
            )
            run_offsets = find_run_offsets(minima)[:-1]
            run_starts.append(chunk_start + run_offsets)
            hashes.append(minima[run_offsets])
        run_starts = np.concatenate(run_starts)
        hashes = mix64(np.concatenate(hashes))

        ends = np.maximum(texts.offsets[1:] - self.width + 1, texts.offsets[:-1])
        bounds = np.sort(np.concatenate([run_starts, texts.offsets, ends]))
        bounds = bounds[find_run_offsets(bounds)[:-1]]
        doc_idx = np.repeat(
            np.arange(len(ends)), np.diff(np.searchsorted(bounds, texts.offsets))
        )
        valid_idx = np.flatnonzero(bounds[:-1] < ends[doc_idx])
        hashes = hashes[np.searchsorted(run_starts, bounds[valid_idx], "right") - 1]
        keys = ((hashes >> 32) * self.buckets >> 32) << 32 | hashes & 0xFFFFFFFF
        return _AnchorRuns(
            bounds[valid_idx],
            np.diff(bounds)[valid_idx],
            doc_idx[valid_idx],
            keys.view(np.int64),
        )

    def _minima(self, data: np.ndarray) -> np.ndarray:
        """Return the minimum k-gram hash in each window, where k is about half the window width."""
        words = sliding_uint64(data)[:-8] * 0x9E3779B97F4A7C15
        words ^= words >> 32
        multipliers = make_hash_multipliers(max(1, self.width // 16))
        n_hashes = len(data) - 8 * len(multipliers) + 1
        minima = sum(
            words[8 * i : 8 * i + n_hashes] * multiplier
            for i, multiplier in enumerate(multipliers)
        )
        span = 1
        target_span = self.width - 8 * len(multipliers) + 1
        while span < target_span:
            step = min(span, target_span - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima
