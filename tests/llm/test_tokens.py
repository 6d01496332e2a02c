"""Tests for tokenization, range coding, token files and packing, using round trips and reference implementations."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyflow.errors import MissingInputError
from tallyflow.llm import tokenizing
from tallyflow.llm.packing import assemble_sequences, first_fit, pack_documents
from tallyflow.llm.queries import tokenizer_file
from tallyflow.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tallyflow.llm.token_files import read_token_files, write_token_files
from tallyflow.llm.tokenizing import TOKEN_DTYPE, WordTokenizer
from tests.comparing import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

PIECES = [
    *" \n\t\r.,'!aZé9  \x85\x1ćΣ😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "#",
    "*)",
    *"ßàİ×",
]


def reference_token_ids(name, texts, end_id):
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, TOKEN_DTYPE).tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 500)
    word_tokenizer = WordTokenizer(tokenizer_file(name), 7)
    reference = Tokenizer.from_file(tokenizer_file(name))

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(PIECES) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert word_tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == expected

    assert_matches_reference()


def test_falls_back_to_full_text_when_tokens_span_spaces(tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "a b": 1}, unk_token="?")).save(
        str(tmp_path / "phrases.json")
    )
    assert WordTokenizer(str(tmp_path / "phrases.json"), 7).encode(
        pa.array(["a b"])
    ).values.tolist() == [1, 7]


@pytest.mark.parametrize("count", [0, 1, 511, 1025, 60_001])
@pytest.mark.parametrize("alphabet", [1, 3, MAX_ALPHABET])
def test_block_round_trip(count, alphabet):
    ids = np.random.default_rng(count).integers(alphabet, size=count)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_compresses_efficiently_at_each_context_order(order):
    rng = random.Random(0)
    alphabet = rng.sample(range(50_000), 32)
    transitions = {}
    ids = [0, 0]
    for _ in range(200_000):
        likely_id = transitions.setdefault(
            tuple(ids[len(ids) - order :]), rng.choice(alphabet)
        )
        ids.append(likely_id if rng.random() < 0.9 else rng.choice(alphabet))
    assert 8 * len(encode_block(np.array(ids))) / len(ids) < 1.4


def test_rejects_corrupt_block():
    block = encode_block(np.arange(2000))
    # Deliberately corrupt the block by truncating it or flipping one bit in the checksum, header or payload.
    flipped = (
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in (0, 5, 9, len(block) - 1)
    )
    for corrupt_block in (b"", block[:-4], *flipped):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_token_files_contain_all_documents_ordered_by_id(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(make_prose(seed, 40) for seed in range(100))]
    texts = dict(
        sorted(zip(random.Random(0).sample(range(-999, 999), len(texts)), texts))
    )
    docs_df = documents(spark, texts).repartition(3)
    token_dir = str(tmp_path / "tokens")
    with pytest.raises(MissingInputError):
        read_token_files(spark, token_dir)
    write_token_files(
        docs_df,
        token_dir,
        tokenizer_file("word_bpe_49k.json"),
        end_id=2,
        block_bytes=5000,
    )
    ids = reference_token_ids("word_bpe_49k.json", texts.values(), 2)
    expected = list(
        zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert (
        sorted(
            (*row[:3], unpack_token_ids(row.ids))
            for row in read_token_files(spark, token_dir).collect()
        )
        == expected
    )


@settings(database=None)
@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_usage, expected = Counter(), []
    for length in lengths:
        bin_index = next(i for i in range(len(lengths)) if bin_usage[i] + length <= 20)
        expected.append((bin_index, bin_usage[bin_index]))
        bin_usage[bin_index] += length
    assert first_fit(lengths, 20) == expected


def test_sequences_contain_each_token_once_with_low_padding_overhead(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(make_prose(seed, seed % 90) for seed in range(900)),
    ]
    options = {
        "tokenizer_file": tokenizer_file("byte_bpe_50k.json"),
        "end_id": 1,
        "capacity": 128,
        "group_size": 800,
    }
    chunks_df = pack_documents(documents(spark, texts), **options)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, pad_id=9, capacity=128).collect()
    }
    chunks = sorted(chunks_df.collect())
    restored_ids = [[] for _ in texts]
    for chunk in chunks:
        assert chunk.start == len(restored_ids[chunk.doc_id])
        restored_ids[chunk.doc_id] += unpack_token_ids(
            sequences[chunk.sequence_id].ids
        )[chunk.offset :][: chunk.length]
    assert restored_ids == reference_token_ids("byte_bpe_50k.json", texts, 1)
    for row in sequences.values():
        assert unpack_token_ids(row.ids)[row.n_tokens :] == [9] * (
            0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        )
    assert sum(map(len, restored_ids)) > 0.97 * 128 * len(sequences)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 2
    assert to_multiset(
        pack_documents(documents(spark, texts).repartition(3), **options)
    ) == to_multiset(chunks)
