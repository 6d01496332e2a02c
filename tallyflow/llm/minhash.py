"""Word shingling and MinHash LSH keys with tensored banding.

Standard banding needs independent minhashes for every hash table. Tensoring (Andoni and Indyk, 2006; Christiani, 2019)
computes two collections of m half-keys and uses each (left, right) pair as the key of one table. This gives m * m
tables for the minhash cost of m standard ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyflow.llm.arrays import (
    RaggedArray,
    mix64,
    make_hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tallyflow.llm.words import hash_whitespace_tokens


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: two collections of `half_keys` half-keys, with `rows` minhashes per half-key."""

    half_keys: int
    rows: int = 4

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, rows: int = 4
    ) -> Banding:
        """Return the smallest banding with a false negative rate of at most `miss_rate` at the given similarity."""
        mismatch_prob = 1 - similarity**rows
        return cls(
            math.ceil(math.log(miss_rate / 2, mismatch_prob)) if mismatch_prob else 1,
            rows,
        )

    def keys_of(self, sets: RaggedArray) -> np.ndarray:
        """Compute half-keys with shape [side, set, half-key]. Keys for empty sets are not meaningful."""
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        shingles = (sets.values >> 32).astype(np.uint32) | 1
        multipliers = make_hash_multipliers(2 * self.half_keys * self.rows)
        minhashes = np.zeros((len(multipliers), len(non_empty)), np.uint64)
        for row, multiplier in zip(minhashes, multipliers.astype(np.uint32)):
            row[non_empty] = np.minimum.reduceat(shingles * multiplier, starts)
        keys = (
            mix64(minhashes + multipliers[:, None])
            .reshape(2, self.half_keys, self.rows, -1)
            .sum(2)
        )
        return keys.transpose(0, 2, 1).view(np.int64)


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    A text with fewer words yields a single shingle containing all of them. A text with no words yields an empty set.
    """
    words = hash_whitespace_tokens(texts)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.values) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    window_hashes = sum(
        padded[i : i - width] * multiplier
        for i, multiplier in enumerate(make_hash_multipliers(width))
    )
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingles = RaggedArray(
        mix64(window_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )
    for start, end in pairwise(shingles.offsets.tolist()):
        shingles.values[start:end].sort()
    unique_indices = find_run_offsets(shingles.values, shingles.owners())[:-1]
    return RaggedArray(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )


def compute_set_digests(sets: RaggedArray) -> np.ndarray:
    """Return a 128-bit digest per set as two 64-bit halves, with shape [set, half]. Equal sets have equal digests."""
    sums = [
        np.insert(np.cumsum(values), 0, 0)[sets.offsets]
        for values in (sets.values, mix64(sets.values))
    ]
    return np.diff(sums).T
