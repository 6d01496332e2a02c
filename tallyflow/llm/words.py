"""Batch tokenization of texts, with each token represented by a 64-bit hash."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)
# UTF-8 prefix and byte length of Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))
_FULL_WIDTH_PUNCTUATION = (
    r"[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
UNSPACED_LETTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Yi}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and hash each token."""
    return _hash_words(_translate_bytes(texts, _WHITESPACE_TABLE))


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts, split on whitespace and punctuation, and hash each word."""
    normalized = _translate_bytes(pc.utf8_lower(texts), _PUNCTUATION_TABLE)
    data = normalized.values
    for prefix, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(data == prefix[0])
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        data[positions[:, None] + np.arange(length)] = SPACE
    return _hash_words(normalized)


def hash_multilingual_tokens(texts: pa.Array) -> RaggedArray:
    """Like `hash_normalized_words`, but emit one token per character for scripts written without spaces."""
    texts = pc.replace_substring_regex(texts, _FULL_WIDTH_PUNCTUATION, " ")
    return hash_normalized_words(
        pc.replace_substring_regex(texts, UNSPACED_LETTER, r" \0 ")
    )


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in eight-byte blocks."""
    blocks = sliding_uint64(data)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)] ^ seed
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    block_hashes = mix64(
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        ^ seed
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(block_hashes + offsets.astype(np.uint64)),
        lengths_to_offsets(extra_blocks)[:-1],
    )
    return hashes


def _translate_bytes(texts: pa.Array, table: bytes) -> RaggedArray:
    """Return the translated bytes of each text, with a trailing space to separate it from the next."""
    data, offsets = RaggedArray.from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    return RaggedArray(
        np.frombuffer(bytearray(data).translate(table), np.uint8), offsets
    )


def _hash_words(texts: RaggedArray) -> RaggedArray:
    starts, lengths = find_true_runs(texts.values != SPACE)
    return RaggedArray(
        hash_spans(texts.values, starts, lengths),
        np.searchsorted(starts, texts.offsets),
    )
