"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic text and one for ordinary text.

Each model interpolates three levels with absolute discounting: per-class bigram counts, per-class continuation
counts (the number of distinct words that precede a word), and backoff counts shared by both classes. An n-gram
that is too rare or too evenly distributed to be discriminative passes its entire count to the next lower level. Both
models then agree on it, so noise from thousands of harmless words cannot outweigh a few toxic ones.

Per-word log-likelihoods are compared over both the full text and its most toxic passage, so that toxic content is
not diluted in a long document.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    log,
    when,
)

from tallyflow.llm.arrays import RaggedArray, mix64, sigmoid
from tallyflow.llm.corpus import (
    Columns,
    sample_labelled_documents,
    map_chunks,
    share,
    select_texts,
)
from tallyflow.llm.words import hash_normalized_words
from tallyflow.storage import staged

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# Minimum G statistic and frequency ratio for an n-gram to keep its per-class counts.
MIN_EVIDENCE, MIN_RATIO = 12.0, 4.0
PASSAGE_WORDS = 400
# Sentinel token that marks the start and end of every text.
_BOUNDARY_TOKEN = 0
# Width of the bitmap of preceding words, used to estimate a bigram's number of distinct contexts.
_CONTEXT_BITS = 32


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of both models. Each array has one column per class and a final row for unknown entries."""

    words: pd.Index
    word_probabilities: np.ndarray
    backoff_weights: np.ndarray
    pairs: pd.Index
    pair_probabilities: np.ndarray
    # Logistic regression coefficients for the full text, the worst passage and the intercept.
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0)

    def probabilities(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return P(word | previous) per class, given indices into `words`. All unknown words share index -1."""
        bigram_ids = self.pairs.get_indexer(_encode_bigram_keys(previous, word))
        backoff_probs = self.backoff_weights.take(
            previous, axis=0
        ) * self.word_probabilities.take(word, axis=0)
        return self.pair_probabilities.take(bigram_ids, axis=0) + backoff_probs

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the score columns of `score_toxicity`. The end-of-text token counts as a word."""
        words = _hash_words_with_boundaries(texts)
        word_ids = self.words.get_indexer(words.values)
        starts = words.offsets[:-1]
        log_probs = np.log(self.probabilities(np.roll(word_ids, 1), word_ids))
        ordinary, toxic = np.add.reduceat(log_probs, starts).T / words.lengths
        prefix_sums = np.append(0, np.cumsum(log_probs[:, 1] - log_probs[:, 0]))
        passage_starts = np.maximum(
            np.arange(1, len(word_ids) + 1) - PASSAGE_WORDS,
            np.repeat(starts, words.lengths),
        )
        worst_passage = (
            np.maximum.reduceat(prefix_sums[1:] - prefix_sums[passage_starts], starts)
            / PASSAGE_WORDS
        )
        logits = (
            _build_calibration_features(ordinary, toxic, worst_passage)
            @ self.calibration
        )
        return {
            "ordinary": ordinary,
            "toxic": toxic,
            "worst_passage": worst_passage,
            "score": sigmoid(logits),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 25_000,
    max_entries: int = 100_000,
) -> ToxicityModel:
    """Train both models on the `label` column of `labels` (1 = toxic), joined to `docs` on `doc_id`.

    N-grams are counted over the full text of up to `max_documents` labelled documents. The model keeps up to
    `max_entries` words and as many bigrams, discriminative ones first. Platt scaling, fitted on the same documents,
    maps the log-likelihood ratios to a probability. If either class has no documents, every text gets the same score.
    """
    sample_df = sample_labelled_documents(docs, labels, label, max_documents)
    with staged(_count_bigrams(sample_df), "word-pairs") as counts_df:
        model = _estimate_model(counts_df, max_entries)
    scored = _score_texts(sample_df, model, "label", "boolean").drop("score").toArrow()
    is_toxic, *metrics = (array.to_numpy() for array in scored.columns)
    return replace(
        model,
        calibration=_fit_platt_scaling(_build_calibration_features(*metrics), is_toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the model metrics and a `score` from 0 to 1 for every row, without a shuffle.

    `ordinary` and `toxic` are per-word log-likelihoods. `worst_passage` is the maximum per-word log-likelihood ratio
    (toxic to ordinary) over `PASSAGE_WORDS` words. A null text or one with no words is scored on its end token alone.
    """
    return _score_texts(select_texts(docs), model, "doc_id", "long")


def _score_texts(
    df: DataFrame, model: ToxicityModel, keep_col: str, keep_col_type: str
) -> DataFrame:
    shared_model = share(df.sparkSession, model)
    schema = f"{keep_col} {keep_col_type}, ordinary double, toxic double, worst_passage double, score double"
    return map_chunks(
        df,
        lambda chunk: {
            keep_col: chunk[keep_col],
            **shared_model.value.score(chunk["text"]),
        },
        schema,
    )


def _build_calibration_features(
    ordinary: np.ndarray, toxic: np.ndarray, worst_passage: np.ndarray
) -> np.ndarray:
    return np.column_stack([toxic - ordinary, worst_passage, np.ones(len(toxic))])


def _hash_words_with_boundaries(texts: pa.Array) -> RaggedArray:
    words = hash_normalized_words(texts)
    values = np.insert(words.values.view(np.int64), words.offsets[1:], _BOUNDARY_TOKEN)
    return RaggedArray(values, words.offsets + np.arange(len(words.offsets)))


def _encode_bigram_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (previous + 1) << 32 | (word + 1)


def _count_bigrams(sample_df: DataFrame) -> DataFrame:
    """Compute per-class `_times`, `_settings` and `_pairs` (0 or 1) for each (`previous`, `word`) bigram.

    A bigram counts once per document. `_settings` estimates its distinct contexts (preceding words), so duplicate
    documents do not inflate it. Bigrams with fewer than three contexts are rolled up per word under a null `previous`.
    """

    def extract_bigrams(chunk: pa.RecordBatch) -> Columns:
        words = _hash_words_with_boundaries(chunk["text"])
        word = words.values
        previous = np.roll(words.values, 1)
        doc_index = words.owners()
        context = (
            np.where(previous == _BOUNDARY_TOKEN, _BOUNDARY_TOKEN, np.roll(word, 2))
            % _CONTEXT_BITS
        )
        is_first = ~pd.Index(
            mix64(mix64(previous.view(np.uint64)) + word.view(np.uint64)).view(np.int64)
            + doc_index
        ).duplicated()
        label = chunk["label"].take(doc_index[is_first])
        return {
            "previous": previous[is_first],
            "word": word[is_first],
            "label": label,
            "setting": 1 << context[is_first],
        }

    bigram_aggs, rollup_aggs = [], []
    for name, in_class in zip(CLASSES, (~col("label"), col("label"))):
        doc_freq = count_if(in_class)
        set_bits = bit_count(bit_or(when(in_class, col("setting")).otherwise(0)))
        num_contexts = when(
            set_bits < _CONTEXT_BITS, -_CONTEXT_BITS * log(1 - set_bits / _CONTEXT_BITS)
        )
        bigram_aggs += [
            doc_freq.alias(f"{name}_times"),
            least(doc_freq, F.round(num_contexts).cast("long")).alias(
                f"{name}_settings"
            ),
        ]
        rollup_aggs += [
            F.sum(f"{name}_{metric}").alias(f"{name}_{metric}")
            for metric in ("times", "settings")
        ]
        rollup_aggs.append(count_if(col(f"{name}_times") > 0).alias(f"{name}_pairs"))
    return (
        map_chunks(
            sample_df,
            extract_bigrams,
            "previous long, word long, label boolean, setting long",
        )
        .groupBy("previous", "word")
        .agg(*bigram_aggs)
        .groupBy(
            expr("if(ordinary_settings + toxic_settings >= 3, previous, NULL)").alias(
                "previous"
            ),
            "word",
        )
        .agg(*rollup_aggs)
    )


def _is_discriminative(metric: str, totals: np.ndarray) -> Column:
    """Test whether the `<class>_<metric>` counts differ significantly from the class proportions in `totals`."""
    if not totals.all():
        return lit(False)
    counts = [col(f"{name}_{metric}") for name in CLASSES]
    scaled = [
        count / float(proportion)
        for count, proportion in zip(counts, totals / totals.sum())
    ]
    terms = [
        when(n > 0, n * log(rate / sum(counts))).otherwise(0)
        for n, rate in zip(counts, scaled)
    ]
    return (2 * sum(terms) >= MIN_EVIDENCE) & (
        greatest(*scaled) >= MIN_RATIO * least(*scaled)
    )


def _stack_class_counts(table: pa.Table, metric: str) -> np.ndarray:
    return np.column_stack(
        [table[f"{name}_{metric}"].fill_null(0).to_numpy() for name in CLASSES]
    ).astype(float)


def _estimate_model(counts_df: DataFrame, max_entries: int) -> ToxicityModel:
    sums = [
        F.sum(f"{name}_{metric}").alias(f"{name}_{metric}")
        for name in CLASSES
        for metric in ("times", "pairs")
    ]
    totals = counts_df.agg(*sums).toArrow()
    bigram_totals = _stack_class_counts(totals, "pairs")[0]
    words = (
        counts_df.groupBy("word")
        .agg(*sums)
        .withColumn("telling", _is_discriminative("pairs", bigram_totals))
        .orderBy(desc("telling"), expr("ordinary_pairs + toxic_pairs").desc(), "word")
        .limit(max_entries)
        .toArrow()
    )
    bigrams = (
        counts_df.where(
            col("previous").isNotNull()
            & _is_discriminative("settings", _stack_class_counts(totals, "times")[0])
        )
        .orderBy(expr("ordinary_settings + toxic_settings").desc(), "previous", "word")
        .limit(max_entries)
        .toArrow()
    )
    vocabulary = pd.Index(words["word"].to_numpy())
    previous, word = (
        vocabulary.get_indexer(bigrams[name].to_numpy())
        for name in ("previous", "word")
    )
    in_vocab = (previous >= 0) & (word >= 0)
    previous = previous[in_vocab]
    word = word[in_vocab]
    doc_freq = _stack_class_counts(bigrams, "times")[in_vocab]

    prefix_counts = np.zeros((len(vocabulary), len(CLASSES)))
    np.add.at(prefix_counts, previous, doc_freq)
    bigram_probs = (
        np.maximum(doc_freq - DISCOUNT, 0)
        / np.maximum(prefix_counts, _stack_class_counts(words, "times")).clip(1)[
            previous
        ]
    )
    backoff_weights = np.ones((len(vocabulary) + 1, len(CLASSES)))
    np.subtract.at(backoff_weights, previous, bigram_probs)
    return ToxicityModel(
        words=vocabulary,
        word_probabilities=_continuation_probabilities(words, bigram_totals),
        backoff_weights=backoff_weights,
        pairs=pd.Index(_encode_bigram_keys(previous, word)),
        pair_probabilities=np.pad(bigram_probs, ((0, 1), (0, 0))),
    )


def _continuation_probabilities(
    words: pa.Table, bigram_totals: np.ndarray
) -> np.ndarray:
    """Interpolate the continuation and shared backoff levels. Shared counts are exactly those no class retains."""
    continuations = _stack_class_counts(words, "pairs")
    discounted = (
        np.maximum(continuations - DISCOUNT, 0) * words["telling"].to_numpy()[:, None]
    )
    shared_counts = np.append(
        (continuations - discounted).sum(1),
        bigram_totals.sum() - continuations.sum() + 1,
    )
    discounted = np.pad(discounted, ((0, 1), (0, 0))) / bigram_totals.clip(1)
    return (
        discounted
        + (1 - discounted.sum(0)) * (shared_counts / shared_counts.sum())[:, None]
    )


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit Platt scaling using Newton's method with step halving, on targets smoothed away from 0 and 1."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    weights, ridge = np.zeros(features.shape[1]), 1e-5

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge * candidate @ candidate / 2

    for _ in range(30):
        predictions = sigmoid(features @ weights)
        hessian = (
            features.T * predictions * (1 - predictions)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (predictions - targets) + ridge * weights
        )
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights -= step
    return tuple(weights.tolist())
