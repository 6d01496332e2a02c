"""Find all occurrences of a set of fixed-length phrases (word n-grams) in a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallyflow.llm.arrays import (
    RaggedArray,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
)

_MATCH_BATCH_SIZE = 1 << 18


class PhraseIndex(NamedTuple):
    """Inverted index from the 64-bit hash of each distinct `size`-word phrase to the IDs of its sources (`owners`)."""

    size: int
    hashes: pd.Index
    owners: RaggedArray

    @classmethod
    def at(
        cls, words: np.ndarray, starts: np.ndarray, size: int, owner_ids: np.ndarray
    ) -> PhraseIndex:
        """Build an index from the phrases that begin at `starts` and their corresponding `owner_ids`."""
        hashes = _hash_phrases(words, size)[starts]
        order = np.lexsort((owner_ids, hashes))
        order = order[find_run_offsets(hashes[order], owner_ids[order])[:-1]]
        offsets = find_run_offsets(hashes[order])
        return cls(
            size,
            pd.Index(hashes[order[offsets[:-1]]]),
            RaggedArray(owner_ids[order], offsets),
        )

    def matches(self, texts: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (start positions in `texts.values`, owner IDs), with one entry per match and owner."""
        phrase_ids = self.hashes.get_indexer(_hash_phrases(texts.values, self.size))
        positions = np.flatnonzero(phrase_ids >= 0)
        positions = positions[
            positions + self.size
            <= texts.offsets[np.searchsorted(texts.offsets, positions, "right")]
        ]
        starts = self.owners.offsets[phrase_ids[positions]]
        counts = self.owners.lengths[phrase_ids[positions]]
        for batch in slice_by_size(counts, _MATCH_BATCH_SIZE):
            yield np.repeat(positions[batch], counts[batch]), self.owners.values[
                concat_ranges(starts[batch], counts[batch])
            ]


def _hash_phrases(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` words."""
    words, hashes = words.astype(np.uint64), np.zeros(
        max(len(words) - size + 1, 0), np.uint64
    )
    for offset in range(size):
        hashes += words[offset : offset + len(hashes)]
        hashes *= 0xBF58476D1CE4E5B9
    return hashes
