"""Run-length Burrows-Wheeler transform (BWT) index sampled at run boundaries (Gagie, Navarro and Prezza, 2020).

The BWT of a repetitive text has few runs, and the index stores a constant number of words per run. Traversing it
backwards yields the text's matching statistics against itself: for every position, the lexicographically preceding
suffix and the length of their longest common prefix (LCP). Within a run the LCP grows by one per step; samples are
only read at run heads.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyflow.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    lengths_to_offsets,
    stable_argsort,
)

_SYMBOL_BITS, _FIRST_DEPTH = 9, 5


@dataclass(frozen=True)
class RunIndex:
    """Index over concatenated byte segments. All fields except the last two have one entry per run."""

    # The first row of the run, and its LF mapping (the row for the previous text position).
    heads: np.ndarray
    targets: np.ndarray
    # For the LF-mapped row: the preceding suffix, sampled at the end of another run, and the LCP length.
    partners: np.ndarray
    match_lengths: np.ndarray
    # Segment offsets in the text, and the row for the position just past each segment. That row always starts a run.
    bounds: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, segments: RaggedArray) -> RunIndex:
        symbols = np.append(segments.values.astype(np.int16) + 1, np.int16(0))
        suffixes, ranks = sort_suffixes(symbols)
        bwt = symbols[suffixes - 1]
        entry_rows = ranks[segments.offsets[1:]]
        is_head = np.append(True, bwt[1:] != bwt[:-1])
        is_head[entry_rows] = True
        heads = np.flatnonzero(is_head)
        run_lengths = np.diff(heads, append=len(symbols))
        first_samples, last_samples = (
            (suffixes[rows] - 1) % len(symbols)
            for rows in (heads, heads + run_lengths - 1)
        )

        symbol_order = np.argsort(bwt[heads], kind="stable")
        lf_targets = np.empty_like(heads)
        predecessors = np.empty_like(heads)
        lf_targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[:-1]
        predecessors[symbol_order] = np.roll(last_samples[symbol_order], 1)
        match_lengths = _common_prefix_lengths(
            segments.values, first_samples, predecessors
        )
        return cls(
            heads, lf_targets, predecessors, match_lengths, segments.offsets, entry_rows
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of the lexicographically preceding suffix and the LCP length for each text position.

        All segments are traversed in lockstep, each from its last byte to its first.
        """
        sizes = np.diff(self.bounds)
        longest_first = np.argsort(-sizes)
        row = self.entries[longest_first]
        position = self.bounds[1:][longest_first]
        predecessor = np.zeros_like(row)
        match_length = np.zeros_like(row)
        predecessors, match_lengths = np.zeros((2, self.bounds[-1]), np.int64)
        for num_active in (len(sizes) - np.cumsum(np.bincount(sizes)))[:-1].tolist():
            run = self.heads.searchsorted(row[:num_active], "right") - 1
            offset_in_run = row[:num_active] - self.heads[run]
            predecessor = np.where(
                offset_in_run, predecessor[:num_active] - 1, self.partners[run]
            )
            match_length = np.where(
                offset_in_run, match_length[:num_active] + 1, self.match_lengths[run]
            )
            row = self.targets[run] + offset_in_run
            position = position[:num_active] - 1
            predecessors[position], match_lengths[position] = predecessor, match_length
        return predecessors, match_lengths


def seen_in_earlier_source(
    segments: RaggedArray, source_ids: np.ndarray, width: int
) -> np.ndarray:
    """Flag positions whose `width`-byte window fits in its segment and also occurs in one with a smaller source id.

    Equal windows are adjacent in the suffix array, so following matches of at least `width` bytes leads to one root.
    """
    predecessors, match_lengths = RunIndex.build(segments).matching_statistics()
    positions = np.arange(len(predecessors))
    roots = np.where(match_lengths >= width, predecessors, positions)
    active = np.flatnonzero(match_lengths >= width)
    while len(active):
        parents = roots[active]
        roots[active] = grandparents = roots[parents]
        active = active[grandparents != parents]
    in_bounds = positions + width <= np.repeat(segments.offsets[1:], segments.lengths)
    window_sources = np.where(
        in_bounds, np.repeat(source_ids, segments.lengths), source_ids.max()
    )
    min_sources = window_sources.copy()
    np.minimum.at(min_sources, roots, window_sources)
    return in_bounds & (window_sources > min_sources[roots])


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse. `symbols` must end with a unique zero sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied (Larsson and Sadakane).
    """
    num_symbols, depth = len(symbols), _FIRST_DEPTH
    padded = np.append(symbols.astype(np.int64), np.zeros(depth, np.int64))
    keys = sum(
        padded[offset : offset + num_symbols] << _SYMBOL_BITS * (depth - 1 - offset)
        for offset in range(depth)
    )
    ranks = np.empty(num_symbols, np.int64)
    suffixes = np.arange(num_symbols)
    slots = np.arange(num_symbols)
    while len(suffixes):
        order = stable_argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            slots * is_group_start[:-1]
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        suffixes, slots = suffixes[tied], slots[tied]
        keys = group_ranks[tied] * num_symbols + ranks[suffixes + depth]
        depth *= 2
    suffixes = np.empty(num_symbols, np.int64)
    suffixes[ranks] = np.arange(num_symbols)
    return suffixes, ranks


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of start positions, comparing eight bytes at a time."""
    words = sliding_uint64(data).copy()
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros_like(left_starts)
    active = np.flatnonzero(max_lengths)
    while len(active):
        matched_bytes = lengths[active]
        diff_bits = (
            words[left_starts[active] + matched_bytes]
            ^ words[right_starts[active] + matched_bytes]
        )
        lengths[active] = matched_bytes + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        )
        active = active[(diff_bits == 0) & (matched_bytes + 8 < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
