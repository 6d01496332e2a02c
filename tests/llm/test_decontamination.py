"""Test benchmark leak detection on synthetic documents, and its components against reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm import queries
from tallyflow.llm.arrays import rows_of
from tallyflow.llm.decontamination import LeakRules, lcs_length, find_leaks
from tallyflow.llm.latent import PASSAGE_WORDS, fit_latent_space
from tests.comparing import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose, words


@settings(database=None)
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            table[i + 1, j + 1] = (
                table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
            )
    assert lcs_length(left, right) == table[-1, -1]


def test_distributed_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    vocab_size = 61
    rank = 4
    passages, questions = (
        (
            rng.integers(1, 16, (count, PASSAGE_WORDS))
            + 15 * (np.arange(count)[:, None] % rank)
        ).astype(np.uint8)
        for count in (400, 40)
    )
    corpus_df = spark.createDataFrame(
        [(row.tobytes(),) for row in passages], "terms binary"
    )
    space = fit_latent_space(corpus_df, rows_of(questions), vocab_size, rank)

    def tf_idf(rows):
        matrix = np.array(
            [np.isin(np.arange(vocab_size), row) * space.idf for row in rows]
        )
        return (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True) / np.sqrt(len(rows))
        )

    _, expected_values, expected_vectors = np.linalg.svd(
        np.vstack([tf_idf(passages), tf_idf(questions)])
    )
    scaled_vectors = space.vectors[1:] / space.idf[1:, None]
    singular_values = 1 / np.linalg.norm(scaled_vectors, axis=0)
    assert (
        np.linalg.svd(expected_vectors[:rank, 1:] @ (scaled_vectors * singular_values))[
            1
        ].min()
        > 0.99
    )
    assert singular_values == pytest.approx(expected_values[:rank], rel=0.02)


@pytest.mark.parametrize("block_bytes", [30_000, LeakRules.block_bytes])
def test_flags_copies_and_paraphrases_but_not_clean_documents(spark, block_bytes):
    questions = [words(f"item {i}", 15 + i % 40) for i in range(150)] + [
        words("long", 400)
    ]
    items = [
        (i, " ".join(question), f"answer{i}") for i, question in enumerate(questions)
    ]
    items += [
        (900, None, None),
        (901, "ka", "ka"),
        (None, make_prose(0, 99), None),
        items[0],
    ]
    texts, expected = list(EDGE_CASE_TEXTS), []

    def add_document(passage, item_id=None):
        if item_id is not None:
            expected.append((len(texts), item_id))
        texts.append(
            f"{make_prose(len(texts), len(texts))}\n{' '.join(passage)}. {make_prose(-len(texts), 50)}"
        )

    for i in range(0, 150, 5):
        paraphrase = [
            "other" if position % 3 == 1 else word
            for position, word in enumerate(questions[i])
        ]
        add_document([f"{word.upper()}," for word in questions[i]], i)
        add_document([*paraphrase, "so", f"answer{i}"], i)
        add_document(paraphrase)
        add_document([*reversed(questions[i]), f"answer{i}"])
    add_document(questions[-1][200:260], 150)

    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, answer string"
    )
    leaks_df = find_leaks(
        documents(spark, texts), benchmark_df, LeakRules(block_bytes=block_bytes)
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(expected)


def test_flags_all_exact_copies_with_few_extra_matches(spark, medium_dir):
    docs, items = (
        queries.read_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    flags = queries.benchmark_leaks(spark, medium_dir).collect()
    actual = {(row.doc_id, item_id) for row in flags for item_id in row.item_ids}
    assert (
        len(flags) == len(docs)
        and expected
        and expected <= actual
        and len(actual) <= 1.1 * len(expected)
    )


def collect_leaks(spark, texts, items):
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, answer string"
    )
    return {
        (row.doc_id, row.item_id): row
        for row in find_leaks(documents(spark, texts), benchmark_df).collect()
    }


def test_finds_short_items_in_full_block_at_every_length_and_offset(spark):
    questions = [words(f"short {i}", 8 + i % 13) for i in range(2700)]
    items = [(i, " ".join(question), None) for i, question in enumerate(questions)]
    assert (
        0.95 * LeakRules.block_bytes
        < sum(len(text) + 8 for _, text, _ in items)
        <= LeakRules.block_bytes
    )
    paraphrases = [
        ["other" if i % 4 == 3 else word for i, word in enumerate(question)]
        for question in questions
    ]
    texts = [
        f"{make_prose(i, 32 + i % 32)} {' '.join(passage)} {make_prose(f'after {i}', 40)}"
        for i, passage in enumerate(questions + paraphrases)
    ]
    leaks = set(collect_leaks(spark, texts, items))
    n_copies, n_paraphrases = (
        sum((offset + i, i) in leaks for i in range(2700)) for offset in (0, 2700)
    )
    assert (n_copies, len(leaks)) == (
        2700,
        n_copies + n_paraphrases,
    ) and n_paraphrases >= 0.95 * 2700


def test_finds_long_quotation_at_any_offset_in_item(spark):
    question = words("quoted", 59, "br")
    spans = [(start, size) for size in (13, 23, 30) for start in range(60 - size)]
    texts = [
        f"{make_prose(start, start + size)} {' '.join(question[start : start + size])} {make_prose(size, 40)}"
        for start, size in spans
    ]
    # Quotations one word below the minimum length must not match, even if the next document continues them.
    texts += [
        f"{make_prose(0, 40)} {' '.join(question[5:17])}",
        f"{' '.join(question[17:29])} {make_prose(1, 40)}",
    ]
    leaks = collect_leaks(
        spark,
        texts,
        [(0, " ".join(question), None), (1, make_prose("unquoted", 59), None)],
    )
    assert set(leaks) == {(doc_id, 0) for doc_id in range(len(spans))}
    assert all(13 / 32 <= row.overlap <= 1 for row in leaks.values())


def test_matches_short_and_unspaced_items_exactly_and_logs_unsearchable_count(
    spark, caplog
):
    # The questions and answers are synthetic.
    unspaced = "一列火车每小时行驶六十公里，三小时后它一共行驶了多少公里"
    items = [
        (0, "Who founded Zorbia?", "Queen Ilsabet"),
        (1, "Name the moons of Tarn", None),
        (2, unspaced, "一百八十"),
        (3, "塔恩在哪里", "北方"),
        (4, "Is Tarn red or blue?", "blue"),
        *((5, "ka", "ka"), (6, "?!", "ka"), (7, None, None)),
    ]
    copies = [
        (
            0,
            f"{make_prose(0, 40)} Q: WHO founded Zorbia\nA: queen Ilsabet. {make_prose(1, 40)}",
        ),
        (0, "Queen Ilsabet, who founded Zorbia"),
        (1, f"{make_prose(2, 40)} name the moons of Tarn."),
        (2, f"请问{unspaced.replace('，', ', ')}呢"),
        (3, "请问塔恩在哪里？答案是北方。"),
        (4, "Is Tarn red or blue? Blue."),
    ]
    clean_texts = [
        "Who founded Zorbia?",
        "Queen Ilsabet",
        "Is Tarn red or blue?",
        "Name the moons",
        "of Tarn",
        "塔恩在哪里",
    ]
    clean_texts += [
        unspaced[:-9],
        f"Who founded Zorbia? {make_prose(3, 200)} Queen Ilsabet",
        *EDGE_CASE_TEXTS,
    ]
    leaks = collect_leaks(spark, [text for _, text in copies] + clean_texts, items)
    expected = {
        (doc_id, item_id): item_id in (0, 3, 4)
        for doc_id, (item_id, _) in enumerate(copies)
    }
    assert {pair: row.has_answer for pair, row in leaks.items()} == expected
    assert "3 benchmark items cannot be searched for" in caplog.text
