"""Text quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling and
a hidden layer. The hidden activations are averaged over all chunks and combined with the text length to produce a
single probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyflow.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges, sigmoid
from tallyflow.llm.corpus import (
    Columns,
    sample_labelled_documents,
    map_chunks,
    select_texts,
)

CHUNK_SIZE = 128
FILTER_WIDTH = 5
# Adjacent chunks overlap enough that every convolution window fits entirely within one chunk.
STRIDE = CHUNK_SIZE - FILTER_WIDTH + 1
EMBEDDING, FILTERS, HIDDEN = 4, 32, 16
# Pad texts shorter than a chunk with a byte that never occurs in UTF-8.
PAD_BYTE = 0xFF

TRAINING_CHUNKS_PER_DOCUMENT = 32
_BATCH_DOCUMENTS = 48
_BATCH_CHUNKS = 4
_LEARNING_RATE = 0.02
_CHUNK_BATCH_SIZE = 96


class ByteNetwork(NamedTuple):
    """The weights of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_bytes = RaggedArray.from_binary(texts)
        chunks, counts = split_into_chunks(text_bytes)
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        activations = self.judge(
            np.concatenate([self.responses(batch).max(0).T for batch in batches])
        )
        means = (
            np.add.reduceat(activations, lengths_to_offsets(counts)[:-1], dtype=float)
            / counts[:, None]
        )
        return sigmoid(_build_output_features(means, text_bytes.lengths) @ self.output)

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape [position, filter, chunk]. This layout avoids copying the windows."""
        embedded = (
            self.embedding.take(chunks.T, axis=0)
            .transpose(0, 2, 1)
            .reshape(CHUNK_SIZE * EMBEDDING, -1)
        )
        windows = sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING, axis=0)[
            ::EMBEDDING
        ]
        return self.filters @ windows.transpose(0, 2, 1)

    def judge(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def gradients(
        self, chunks: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> ByteNetwork:
        """Compute the gradients of the mean cross-entropy loss. `chunks` has shape [document, chunk, byte]."""
        n_docs, chunks_per_doc = chunks.shape[:2]
        chunks = chunks.reshape(-1, CHUNK_SIZE)
        feature_maps = self.responses(chunks)
        pooled = feature_maps.max(0).T
        max_positions = feature_maps.argmax(0).T
        activations = self.judge(pooled)
        features = _build_output_features(
            activations.reshape(n_docs, chunks_per_doc, HIDDEN).mean(1), lengths
        )
        grad_logits = (sigmoid(features @ self.output) - labels) / n_docs

        grad_hidden = (
            np.repeat(grad_logits / chunks_per_doc, chunks_per_doc)[:, None]
            * self.output[:HIDDEN]
            * (1 - activations**2)
        )
        grad_pooled = grad_hidden @ self.hidden.T
        window_bytes = chunks[
            np.arange(len(chunks))[:, None, None],
            max_positions[:, :, None] + np.arange(FILTER_WIDTH),
        ]
        windows = self.embedding.take(window_bytes, axis=0).reshape(
            len(chunks), FILTERS, -1
        )
        grad_embedded = (grad_pooled[:, :, None] * self.filters).reshape(-1, EMBEDDING)
        return ByteNetwork(
            embedding=np.stack(
                [
                    np.bincount(window_bytes.ravel(), column, 256)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            filters=np.einsum("cf,cfw->fw", grad_pooled, windows),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(0),
            output=grad_logits @ features,
        )


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Create a network with small random weights and a zero output layer, so every text initially scores 0.5."""
    return ByteNetwork(
        embedding=rng.standard_normal((256, EMBEDDING), np.float32) * 0.3,
        filters=rng.standard_normal((FILTERS, FILTER_WIDTH * EMBEDDING), np.float32)
        * 0.2,
        hidden=rng.standard_normal((FILTERS, HIDDEN), np.float32) * 0.1,
        hidden_bias=np.zeros(HIDDEN, np.float32),
        output=np.zeros(HIDDEN + 2, np.float32),
    )


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8000,
    steps: int = 400,
) -> ByteNetwork:
    """Train the network on the `label_col` column of `labels` (1 = good), joined to `docs` on `doc_id`.

    Spark samples at most `max_documents` labelled documents and takes up to `TRAINING_CHUNKS_PER_DOCUMENT` evenly spaced
    chunks from each. The sample, up to 4 KiB per document, is collected to the driver for training. The result does not
    depend on row order. If there are no labelled documents, the network scores every text as 0.5.
    """

    def sample_chunks(batch: pa.RecordBatch) -> Columns:
        text_bytes = RaggedArray.from_binary(batch["text"])
        chunks, counts = split_into_chunks(text_bytes)
        sample_counts = np.minimum(counts, TRAINING_CHUNKS_PER_DOCUMENT)
        chunk_indices = (
            concat_ranges(0, sample_counts)
            * np.repeat(counts / sample_counts, sample_counts)
        ).astype(int)
        sampled = chunks[
            np.repeat(lengths_to_offsets(counts)[:-1], sample_counts) + chunk_indices
        ]
        packed = RaggedArray(
            sampled.ravel(), lengths_to_offsets(sample_counts) * CHUNK_SIZE
        ).to_binary()
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "length": text_bytes.lengths,
            "chunks": packed,
        }

    labelled_docs = sample_labelled_documents(docs, labels, label_col, max_documents)
    sample = map_chunks(
        labelled_docs,
        sample_chunks,
        "doc_id long, label boolean, length long, chunks binary",
    )
    return _fit(sample.toArrow().sort_by("doc_id"), steps)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that the full text is high quality. No shuffle is required.

    A null or empty text is scored as one chunk of padding.
    """
    return map_chunks(
        select_texts(docs),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "score": network.probabilities(batch["text"]),
        },
        "doc_id long, score double",
    )


def split_into_chunks(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks with shape [chunk, byte] and the chunk count per text. A text's last chunk is aligned to its end."""
    max_starts = np.maximum(texts.lengths - CHUNK_SIZE, 0)
    counts = 1 + -(-max_starts // STRIDE)
    starts = np.repeat(texts.offsets[:-1], counts) + np.minimum(
        concat_ranges(0, counts) * STRIDE, np.repeat(max_starts, counts)
    )
    chunks = sliding_window_view(
        np.concatenate([texts.values, np.zeros(CHUNK_SIZE, np.uint8)]), CHUNK_SIZE
    )[starts]
    chunks[np.arange(CHUNK_SIZE) >= np.repeat(texts.lengths, counts)[:, None]] = (
        PAD_BYTE
    )
    return chunks, counts


def _fit(sample: pa.Table, steps: int) -> ByteNetwork:
    """Train with Adam and linear learning rate decay. Each step samples a mini-batch of documents and a few chunks of each."""
    rng = np.random.default_rng(0)
    network = init_network(rng)
    if not len(sample):
        return network
    chunk_bytes = RaggedArray.from_binary(sample["chunks"])
    chunks = chunk_bytes.values.reshape(-1, CHUNK_SIZE)
    offsets = chunk_bytes.offsets[:, None] // CHUNK_SIZE
    lengths = sample["length"].to_numpy()
    labels = sample["label"].to_numpy()
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        doc_indices = rng.integers(len(sample), size=_BATCH_DOCUMENTS)
        chunk_indices = rng.integers(
            offsets[doc_indices],
            offsets[doc_indices + 1],
            (_BATCH_DOCUMENTS, _BATCH_CHUNKS),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(
            chunks[chunk_indices], lengths[doc_indices], labels[doc_indices]
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _build_output_features(means: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the output layer's inputs: mean hidden activations, log-scaled length in chunks, and a bias term."""
    return np.column_stack(
        [means, np.log((lengths + 1) / CHUNK_SIZE) / 4, np.ones(len(means))]
    )
