"""Latent semantic analysis (LSA) of corpus passages using a distributed randomised SVD.

Texts are encoded as term ids from a bounded vocabulary, with 0 for out-of-vocabulary words. Each task multiplies its
passages by a small broadcast matrix and emits only the partial sum, so passages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyflow.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
)
from tallyflow.llm.corpus import iter_chunks, share

PASSAGE_WORDS = 16
_OVERSAMPLING = 8
_SUM_SLABS = 256
_ROWS_AT_ONCE = 1024


class Passages(NamedTuple):
    """One zero-padded row of distinct term ids per passage, plus the row offsets of each text."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: RaggedArray, passage_size: int = PASSAGE_WORDS) -> Passages:
        offsets = lengths_to_offsets(-(-texts.lengths // passage_size))
        terms = np.zeros((offsets[-1], passage_size), np.int32)
        terms.ravel()[
            concat_ranges(offsets[:-1] * passage_size, texts.lengths)
        ] = texts.values
        terms.sort()
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(terms, offsets)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the rows of `matrix` indexed by each passage's term ids. Row 0 must be zero."""
        return _sum_rows(matrix, self.terms)

    def gram_times(self, idf: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute `A.T @ A @ matrix`, where the rows of A are the passages' L2-normalised TF-IDF vectors."""
        squared_norms = (idf**2).take(self.terms).sum(1, keepdims=True)
        scores = self.times(idf[:, None] * matrix) / np.maximum(squared_norms, 1e-9)
        flat_idx = np.flatnonzero(self.terms)
        flat_idx = flat_idx[stable_argsort(self.terms.ravel()[flat_idx])]
        bounds = find_run_offsets(self.terms.ravel()[flat_idx])
        # Pack each term's posting list into short rows: NumPy sums whole rows much faster than variable-length runs.
        offsets = lengths_to_offsets(-(-np.diff(bounds) // PASSAGE_WORDS))
        postings = np.zeros((offsets[-1], PASSAGE_WORDS), np.int32)
        postings.ravel()[
            concat_ranges(offsets[:-1] * PASSAGE_WORDS, np.diff(bounds))
        ] = (flat_idx // PASSAGE_WORDS + 1)
        product = np.zeros_like(matrix)
        sums = _sum_rows(np.pad(scores, ((1, 0), (0, 0))), postings)
        product[self.terms.ravel()[flat_idx[bounds[:-1]]]] = np.add.reduceat(
            sums, offsets[:-1]
        )
        return idf[:, None] * product


class LatentSpace(NamedTuple):
    """Passage-level IDF and latent vector per term, weighted so that a text's vector is the sum of its term vectors."""

    idf: np.ndarray
    vectors: np.ndarray


def fit_latent_space(
    corpus: DataFrame, queries: RaggedArray, vocab_size: int, rank: int
) -> LatentSpace:
    """Compute the top right singular vectors of the TF-IDF matrix of all passages in `corpus` and `queries`.

    `corpus` has a binary column `terms` of term ids below `vocab_size`, with the same dtype as `queries`. The queries
    get the same total weight as the corpus to preserve their rare words. One pass counts the passages per term. A
    second computes the sketch for a randomised Nystrom decomposition (Halko, Martinsson and Tropp, 2011, section 5.4).
    """
    query_passages = Passages.cut(queries)
    dtype = queries.values.dtype

    def count_passages(passages: Passages) -> np.ndarray:
        return np.append(
            len(passages.terms),
            np.bincount(passages.terms.ravel(), minlength=vocab_size)[1:],
        )

    corpus_counts = _sum_over_passages(corpus, dtype, count_passages, (vocab_size,))
    counts = corpus_counts + count_passages(query_passages)
    idf = np.append(0, np.log1p(counts[0] / counts[1:].clip(1))).astype(np.float32)

    random_matrix = np.random.default_rng(0).standard_normal(
        (vocab_size, rank + _OVERSAMPLING), np.float32
    )
    basis = np.linalg.qr(query_passages.gram_times(idf, random_matrix))[0]
    broadcast = share(corpus.sparkSession, (idf, basis))
    sketch = _sum_over_passages(
        corpus,
        dtype,
        lambda passages: passages.gram_times(*broadcast.value),
        basis.shape,
    )
    sketch = sketch / max(corpus_counts[0], 1) + query_passages.gram_times(
        idf, basis
    ) / len(query_passages.terms)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    retained = eigvals > 1e-5 * eigvals[-1]
    components, singular_values, _ = np.linalg.svd(
        sketch @ eigvecs[:, retained] / np.sqrt(eigvals[retained]), False
    )
    # Whiten the components, or the leading ones would make any two passages in the same language look similar. Floor
    # the divisor at the weight of two query passages, because with few queries the weaker components are only noise.
    whitened = (
        components / np.maximum(singular_values, np.sqrt(2 / len(query_passages.terms)))
    )[:, :rank]
    return LatentSpace(idf, np.ascontiguousarray(idf[:, None] * whitened, np.float32))


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute `matrix[indices].sum(1)` in batches so that the working set stays in the CPU cache."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _ROWS_AT_ONCE):
        for column in indices[start : start + _ROWS_AT_ONCE].T:
            sums[start : start + _ROWS_AT_ONCE] += matrix.take(column, axis=0)
    return sums


def _sum_over_passages(
    corpus: DataFrame,
    dtype: np.dtype,
    map_fn: Callable[[Passages], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `map_fn` over all chunks. Per-partition sums are split into slabs, which are reduced in parallel."""

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in iter_chunks(batches):
            total += map_fn(
                Passages.cut(RaggedArray.from_binary(chunk["terms"], dtype))
            )
        slabs = RaggedArray(
            total.astype(np.float32).ravel(),
            np.linspace(0, total.size, _SUM_SLABS + 1).astype(int),
        )
        yield pa.record_batch(
            {"slab": np.arange(_SUM_SLABS), "sums": slabs.to_binary().cast(pa.binary())}
        )

    def sum_slabs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for slab, sums in zip(batch["slab"].to_pylist(), batch["sums"].to_pylist()):
                totals[slab] = totals.get(slab, 0) + np.frombuffer(
                    sums, np.float32
                ).astype(float)
        for slab, sums in totals.items():
            yield pa.record_batch({"slab": [slab], "sums": [sums.tobytes()]})

    schema = "slab long, sums binary"
    slabs = (
        corpus.select("terms")
        .mapInArrow(sum_chunks, schema)
        .repartition("slab")
        .mapInArrow(sum_slabs, schema)
    )
    sums = RaggedArray.from_binary(
        slabs.toArrow().sort_by("slab")["sums"], float
    ).values
    return sums.reshape(shape) if len(sums) else np.zeros(shape)
