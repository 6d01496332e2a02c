"""Test the language, quality and toxicity classifiers against reference implementations and held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from tallyflow.llm import quality, queries
from tallyflow.llm.arrays import RaggedArray
from tallyflow.llm.language import (
    DOCUMENT_PROFILE_SIZE,
    identify_languages,
    keep_known_languages,
    learn_profiles,
)
from tallyflow.llm.toxicity import score_toxicity, train_toxicity_model
from tallyflow.llm.words import hash_normalized_words
from tests.comparing import to_multiset
from tests.llm.texts import SYLLABLES, documents, make_prose, words


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        letters = "".join(
            letter if letter.isalpha() else " " for letter in (text or "").lower()
        )
        for word in map(" {} ".format, letters.split()):
            counts.update(
                word[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) - n + 1)
            )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :size
    ]
    return {ngram: rank for rank, ngram in enumerate(ranked)}


def test_language_and_score_match_reference_out_of_place_distance(spark):
    size = 400
    samples = [
        (make_prose(n, 60, language), language)
        for language in SYLLABLES
        for n in range(9)
    ]
    train_df = spark.createDataFrame(
        [(0, *row) for row in [*samples, ("zzz", None)]], ["doc_id", "text", "lang"]
    )
    profiles = {
        name: build_ngram_profile(
            [text for text, lang in samples if lang == name], size
        )
        for name in SYLLABLES
    }
    texts = [None, "", "12 + 34", "q", "".join(map(chr, range(0x4E00, 0x5E00)))]
    texts += [
        make_prose("new", n, language).title() + "!"
        for language in SYLLABLES
        for n in (1, 5, 900)
    ]

    def predict_language(doc_profile):
        distance, name = min(
            (
                sum(
                    abs(profile[ngram] - rank) if ngram in profile else size
                    for ngram, rank in doc_profile.items()
                ),
                name,
            )
            for name, profile in profiles.items()
        )
        return (
            (name, 1 - distance / (size * len(doc_profile)))
            if doc_profile
            else ("und", 0.0)
        )

    result_df = identify_languages(
        documents(spark, texts), learn_profiles(train_df, size)
    )
    assert to_multiset(result_df) == to_multiset(
        (n, *predict_language(build_ngram_profile([text], DOCUMENT_PROFILE_SIZE)))
        for n, text in enumerate(texts)
    )


def test_keeps_only_documents_in_known_languages(spark):
    docs = documents(
        spark,
        [make_prose(0, 3), make_prose(1, 500), make_prose(2, 50, "ru"), "123", None],
    )
    profiles = learn_profiles(
        docs.selectExpr("*", "if(doc_id = 1, 'ka', NULL) AS lang")
    )
    assert to_multiset(
        keep_known_languages(docs, profiles).select("doc_id")
    ) == to_multiset([(0,), (1,)])
    assert (
        keep_known_languages(
            docs, learn_profiles(docs.withColumn("lang", lit(None)))
        ).count()
        == 3
    )


def test_chunks_cover_every_convolution_window():
    texts = [
        random.Random(length).randbytes(length)
        for length in (0, 4, 127, 128, 129, 252, 253, 1000)
    ]
    chunks, counts = quality.split_into_chunks(RaggedArray.from_binary(pa.array(texts)))
    for text, text_chunks in zip(texts, np.split(chunks, np.cumsum(counts))):
        windows = (
            text[start : start + quality.FILTER_WIDTH] for start in range(len(text))
        )
        assert len(text_chunks) and all(
            any(window in chunk.tobytes() for chunk in text_chunks)
            for window in windows
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = quality.ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in quality.init_network(rng))
    )
    chunks = rng.integers(255, size=(3, 1, quality.CHUNK_SIZE), dtype=np.uint8)
    labels = np.array([1, 0, 1])

    def loss(model):
        probabilities = model.probabilities(
            pa.array([chunk.tobytes() for chunk in chunks])
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = network.gradients(chunks, np.full(3, quality.CHUNK_SIZE), labels)
    for name, weights, gradient in zip(network._fields, network, gradients):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_diff = loss(network._replace(**{name: weights + step})) - loss(
            network._replace(**{name: weights - step})
        )
        assert loss_diff / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-14
        )


def test_word_hashes_ignore_case_and_punctuation():
    plain, punctuated = (
        hash_normalized_words(pa.array([text])).values
        for text in ("é a b c d", "«É» a—b、“C”, d.")
    )
    assert len(set(plain)) == 5 and plain.tolist() == punctuated.tolist()


def test_toxicity_model_is_normalized_and_learns_words_and_phrases(spark):
    # Synthetic vocabulary: "blorg" is toxic, as is the phrase "go away", although each of its words is harmless alone.
    def make_text(seed, *phrases):
        body = words(seed, 60)
        for position, phrase in zip((10, 40), phrases):
            body.insert(position, phrase)
        return " ".join(body)

    variants = [("blorg",), ("go away",), ("away", "go"), ("away", "go"), (), ()]
    docs = documents(spark, [make_text(i, *variants[i % 6]) for i in range(360)])
    model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 6 < 2) AS toxic")
    )
    word_ids = np.arange(-1, len(model.words))
    for previous_id in (-1, 0, *((model.pairs.to_numpy() >> 32) - 1)):
        assert model.probabilities(np.full_like(word_ids, previous_id), word_ids).sum(
            0
        ) == pytest.approx([1, 1])
    unseen = [
        make_text("a", "Blorg!"),
        make_text("b", "go away"),
        make_text("c", "away", "go"),
        make_text("d"),
        "",
        None,
    ]
    scores = [
        row.score for row in score_toxicity(documents(spark, unseen), model).collect()
    ]
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.1
    short_score, long_score = model.score(
        pa.array([f"{make_prose(0, count)} blorg blorg" for count in (500, 50_000)])
    )["worst_passage"]
    assert long_score == pytest.approx(short_score, abs=0.01)


@pytest.mark.parametrize(
    ("query", "table", "found", "wanted", "least_accuracy"),
    [
        (queries.document_languages, "documents", "lang_pred", "lang", 0.98),
        (queries.quality_scores, "labels", "predicted", "quality", 0.9),
        (queries.toxicity_scores, "labels", "predicted", "toxic", 0.85),
    ],
)
def test_held_out_accuracy_meets_threshold_per_class(
    spark, large_dir, query, table, found, wanted, least_accuracy
):
    held_out_df = (
        query(spark, large_dir)
        .filter("held_out")
        .join(queries.read_table(spark, large_dir, table), "doc_id")
    )
    accuracies = (
        held_out_df.groupBy(wanted)
        .agg(avg((col(found) == col(wanted)).cast("int")))
        .collect()
    )
    assert (
        len(accuracies) > 1
        and min(accuracy for _, accuracy in accuracies) >= least_accuracy
    )
