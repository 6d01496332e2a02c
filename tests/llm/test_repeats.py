"""Test the run-length index and substring deduplication against naive reference implementations."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.arrays import RaggedArray, find_true_runs
from tallyflow.llm.repeats import drop_repeated_passages, remove_repeats
from tallyflow.llm.run_index import RunIndex
from tests.comparing import to_multiset, get_query_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose


def reference_remove_repeats(texts, width):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, repeat_mask = [
            data[i : i + width] for i in range(len(data) - width + 1)
        ], np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                repeat_mask[start : start + width] = True
        seen.update(windows)
        spans = [
            (start, start + length)
            for start, length in zip(*find_true_runs(repeat_mask))
        ]
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.text("\0ab", min_size=1, max_size=40), min_size=1, max_size=5))
def test_matching_statistics_return_preceding_suffix_and_lcp_length(segments):
    text = "".join(segments)
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    predecessors, lcp_lengths = RunIndex.build(
        RaggedArray.from_binary(pa.array(segments))
    ).matching_statistics()
    for prev, start in zip(suffix_array, suffix_array[1:]):
        assert (predecessors[start], lcp_lengths[start]) == (
            prev,
            len(commonprefix([text[prev:], text[start:]])),
        )


def test_duplicate_texts_barely_increase_index_size():
    single_index, repeated_index = (
        RunIndex.build(RaggedArray.from_binary(pa.array([make_prose(0, 300)] * copies)))
        for copies in (1, 50)
    )
    assert len(repeated_index.heads) < 1.1 * len(single_index.heads)


@pytest.mark.parametrize(("width", "max_copies"), [(50, 4096), (50, 3), (9, 5)])
def test_remove_repeats_matches_reference(spark, width, max_copies):
    rng = random.Random(0)
    passage = make_prose("passage", 500, "br")

    def sample_excerpt():
        start = rng.randrange(200)
        return passage[start : start + rng.choice((30, 49, 50, 51, 80, 3000))]

    texts = [
        *EDGE_CASE_TEXTS[: None if width == 50 else -1],
        *EDGE_CASE_TEXTS[:-1],
        "y" * 49,
        "y" * 50,
        "y" * 25,
        "y" * 51,
    ]
    texts += [
        make_prose(i, rng.randrange(9)) + sample_excerpt() + sample_excerpt()
        for i in range(80)
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = remove_repeats(documents(spark, texts), width, max_copies=max_copies)
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    }
    assert actual == reference_remove_repeats(texts, width)
    assert get_query_plan(result_df).count("ReusedExchange") == 2


def test_drop_repeated_passages_preserves_multibyte_characters_and_columns(spark):
    passage = make_prose(0, 20)
    texts = [f"é{passage}é", f"©{passage}è", f" {passage}\n", None]
    docs = documents(spark, texts).selectExpr("'x' AS `a.b`", "*", "-1 AS n_chars")
    expected = [("x", 0, texts[0], -1), ("x", 1, "©è", 2), ("x", 3, "", -1)]
    assert to_multiset(drop_repeated_passages(docs)) == to_multiset(expected)
