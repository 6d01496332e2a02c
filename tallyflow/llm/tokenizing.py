"""Tokenization with a `tokenizers` library file, cached so that each distinct word is encoded only once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyflow.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tallyflow.llm.words import hash_spans

TOKEN_DTYPE = np.dtype("<u4")
# Larger chunks have a higher proportion of duplicate words.
CHUNK_BYTES = 1 << 22
MAX_REMEMBERED_IDS = 1 << 23

_WORDS_PER_TEXT = 200
# Markers that vocabularies use for the space or newline before a word.
_WHITESPACE_MARKERS = ("Ġ", "Ċ", "▁")
# If word-level and full-text encoding differ on this text, fall back to full-text encoding.
_PROBE_TEXT = "It's 12.5%, isn't it?  Two  spaces,\ttab.\n\n Año  está; ΟΔΟΣ.\né ́x... end!! a.b,c# d* \r\n"

# Split between two characters if `_PREV_CHAR_FLAGS` for the first and `_NEXT_BYTE_FLAGS` for the second share a bit.
_GAP, _STOP = 1, 2
_PREV_CHAR_FLAGS = np.array(
    [
        _GAP * (not c.isspace()) + _STOP * c.lower().isalpha()
        for c in map(chr, range(0x800))
    ],
    np.uint8,
)
_NEXT_BYTE_FLAGS = bytes(
    _GAP * (byte in b" \n") + _STOP * (byte in b".,;:!?#$%&*)") for byte in range(256)
)
# Characters longer than two bytes are classified by their last byte, and may be whitespace if it is in this set.
_MULTIBYTE_SPACE_LAST_BYTES = {
    c.encode()[-1] for c in map(chr, range(0x800, 0x3001)) if c.isspace()
}
_PREV_BYTE_FLAGS = bytes(
    [
        *_PREV_CHAR_FLAGS[:0x80],
        *(
            _GAP * (byte not in _MULTIBYTE_SPACE_LAST_BYTES)
            for byte in range(0x80, 0x100)
        ),
    ]
)


class _WordTokenCache:
    """Caches token ids per word, using two 64-bit hashes: a lookup key and a checksum to detect collisions."""

    def __init__(self) -> None:
        # Sorted by key. The first entry is a sentinel, so every search returns a valid index.
        self._keys, self._checks = np.zeros((2, 1), np.uint64)
        self._starts, self._lengths = np.zeros((2, 1), np.int32)
        self.ids = np.zeros(0, TOKEN_DTYPE)

    def lacks(self, keys: np.ndarray, checksums: np.ndarray) -> np.ndarray:
        indices = self._find(keys)
        return (self._keys[indices] != keys) | (self._checks[indices] != checksums)

    def recall(self, keys: np.ndarray) -> RaggedArray:
        indices = self._find(keys)
        return RaggedArray(
            self.ids[concat_ranges(self._starts[indices], self._lengths[indices])],
            lengths_to_offsets(self._lengths[indices]),
        )

    def add(self, keys: np.ndarray, checksums: np.ndarray, ids: RaggedArray) -> None:
        """Add words to the cache. The inputs must be sorted by key."""
        indices = self._find(keys) + 1
        self._keys, self._checks = np.insert(self._keys, indices, keys), np.insert(
            self._checks, indices, checksums
        )
        self._starts = np.insert(
            self._starts, indices, len(self.ids) + ids.offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, indices, ids.lengths)
        self.ids = np.append(self.ids, ids.values)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._keys, keys, "right") - 1


class WordTokenizer:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    Texts are split where the tokenizer itself would split them: before whitespace, and between a letter and a
    punctuation mark. Each word's token ids are cached across batches.
    """

    def __init__(self, path: str, end_id: int):
        self.end_id = end_id
        self._memory = _WordTokenCache()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        boundary_ids = [
            token_id
            for token, token_id in vocab.items()
            if (
                token.endswith(suffix)
                if suffix
                else token.startswith(_WHITESPACE_MARKERS)
            )
        ]
        self._marks_ends = bool(suffix)
        self._is_marked = np.isin(np.arange(max(vocab.values()) + 1), boundary_ids)
        self._by_word = np.array_equal(
            self._encode_by_word(pa.array([_PROBE_TEXT])).values,
            self._encode([_PROBE_TEXT]).values,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode(texts.to_pylist())
        )
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids.offsets)),
        )

    def _encode(self, texts: list[str]) -> RaggedArray:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, TOKEN_DTYPE)
            for text in texts
        ]
        return RaggedArray(
            np.concatenate([np.zeros(0, TOKEN_DTYPE), *ids]),
            lengths_to_offsets([len(row) for row in ids]),
        )

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        data = RaggedArray.from_binary(texts)
        boundaries = _find_word_boundaries(data)
        words = RaggedArray(data.values, boundaries).to_binary().dictionary_encode()
        ids = RaggedArray.from_binary(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._memory.ids) > MAX_REMEMBERED_IDS:
            self._memory = _WordTokenCache()
        word_bytes = RaggedArray.from_binary(words)
        keys, checksums = (
            hash_spans(
                word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths, seed
            )
            for seed in (0, 1)
        )
        order = np.argsort(keys)
        is_miss = self._memory.lacks(keys[order], checksums[order])
        hits, misses = order[~is_miss], order[is_miss]
        cached_ids = self._memory.recall(keys[hits])
        new_ids = self._encode_words(words.take(misses).cast(pa.string()))
        self._memory.add(
            keys[misses],
            checksums[misses],
            RaggedArray.from_binary(new_ids, TOKEN_DTYPE),
        )
        return _interleave_arrays(cached_ids.to_binary(), hits, new_ids, misses)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, concatenating most words to reduce the tokenizer's per-text overhead.

        This applies to words made of one space or newline followed by letters. Their ids are split again at tokens
        that the vocabulary marks as the start or end of a word. All other words are encoded individually.
        """
        is_plain = pc.match_substring_regex(words, r"\A[ \n]\pL+\z").to_numpy(
            zero_copy_only=False
        )
        data, offsets = RaggedArray.from_binary(words.filter(is_plain))
        concatenated = RaggedArray(
            data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])
        ).to_binary()
        ids = self._encode(concatenated.cast(pa.string()).to_pylist()).values
        boundaries = np.flatnonzero(self._is_marked[ids])
        if len(boundaries) != is_plain.sum():
            return self._encode(words.to_pylist()).to_binary()
        plain_ids = RaggedArray(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._marks_ends
                else np.append(boundaries, len(ids))
            ),
        )
        other_ids = self._encode(words.filter(~is_plain).to_pylist())
        return _interleave_arrays(
            plain_ids.to_binary(),
            np.flatnonzero(is_plain),
            other_ids.to_binary(),
            np.flatnonzero(~is_plain),
        )


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    data = texts.values
    prev_flags, next_flags = (
        np.frombuffer(bytearray(data).translate(flags), np.uint8)
        for flags in (_PREV_BYTE_FLAGS, _NEXT_BYTE_FLAGS)
    )
    two_byte_starts = np.flatnonzero(data & 0xE0 == 0xC0)
    prev_flags[two_byte_starts + 1] = _PREV_CHAR_FLAGS[
        (data[two_byte_starts] & 0x1F).astype(int) << 6
        | data[two_byte_starts + 1] & 0x3F
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = prev_flags[:-1] & next_flags[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _interleave_arrays(
    left: pa.Array,
    left_positions: np.ndarray,
    right: pa.Array,
    right_positions: np.ndarray,
) -> pa.Array:
    """Merge two arrays, placing each element at its given output position."""
    source_indices = np.empty(len(left) + len(right), int)
    source_indices[np.append(left_positions, right_positions)] = np.arange(
        len(source_indices)
    )
    return pa.concat_arrays([left, right]).take(source_indices)
