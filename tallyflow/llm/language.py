"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length 1 to 3. N-grams are extracted from lowercased words
padded with a space on each side. Ties are broken by shorter n-gram first, then by ascending code points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
)

from tallyflow.errors import DeclarationError
from tallyflow.llm.arrays import (
    RaggedArray,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
)
from tallyflow.llm.corpus import Columns, iter_chunks, map_chunks, share, select_texts

UNDETERMINED = "und"
DOCUMENT_PROFILE_SIZE = 300
LANGUAGE_PROFILE_SIZE = 1000
MAX_LANGUAGES = 256
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks as `ranks[language, n-gram]`. Out-of-profile n-grams and the extra last column have rank `size`."""

    languages: list[str]
    ngrams: pd.Index
    ranks: np.ndarray
    size: int

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest language for each text and its score, 1 - distance / maximum possible distance."""
        doc_idx, ngrams, doc_rank = _build_document_profiles(texts)
        ngram_idx = self.ngrams.get_indexer(ngrams)
        max_distance = np.bincount(doc_idx, minlength=len(texts)) * self.size
        labels = np.full(len(texts), UNDETERMINED, object)
        best_distance = np.full(len(texts), np.inf)
        for language, ranks in zip(self.languages, self.ranks):
            lang_rank = ranks[ngram_idx]
            penalty = np.where(
                lang_rank < self.size,
                np.minimum(np.abs(lang_rank - doc_rank), self.size),
                self.size,
            )
            distance = np.bincount(doc_idx, penalty, len(texts))
            is_closer = (distance < best_distance) & (max_distance > 0)
            labels[is_closer], best_distance[is_closer] = language, distance[is_closer]
        return labels, np.maximum(0.0, 1 - best_distance / np.maximum(max_distance, 1))


def learn_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build an n-gram profile for each value of the `lang` column, using all rows where it is not null.

    Counts are pre-aggregated before the shuffle. Keeps the top `size` n-grams for up to `MAX_LANGUAGES` languages.
    """

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        languages = chunk["lang"].dictionary_encode()
        lang_idx, ngrams, counts = _count_ngrams(
            chunk["text"], languages.indices.to_numpy()
        )
        return {
            "lang": languages.dictionary.take(lang_idx),
            "ngram": ngrams,
            "times": counts,
        }

    labelled_docs = (
        select_texts(docs, col("lang").cast("string"))
        .where("lang IS NOT NULL")
        .drop("doc_id")
    )
    top_ngrams = (
        map_chunks(
            labelled_docs,
            count_chunk,
            "lang string, ngram long, times long",
            budget=1 << 21,
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("times").alias("times"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("lang").orderBy(desc("times"), "ngram")
            ),
        )
        .where(col("rank") <= size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    languages, lang_idx = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise DeclarationError(
            f"the column lang names more than {MAX_LANGUAGES} languages"
        )
    ngrams, ngram_idx = np.unique(top_ngrams["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams) + 1), size, np.min_scalar_type(size))
    ranks[lang_idx, ngram_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), pd.Index(ngrams), ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` in [0, 1] for each row, based on its full text. Does not shuffle.

    Ties between languages are broken alphabetically. Null texts and texts without letters are labelled `und` with
    score 0, as is every text if `profiles` has no languages.
    """
    broadcast = share(docs.sparkSession, profiles)

    def identify_chunk(chunk: pa.RecordBatch) -> Columns:
        labels, scores = broadcast.value.identify(chunk["text"])
        return {"doc_id": chunk["doc_id"], "lang_pred": labels, "score": scores}

    return map_chunks(
        select_texts(docs),
        identify_chunk,
        "doc_id long, lang_pred string, score double",
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.2
) -> DataFrame:
    """Filter to rows whose text scores at least `min_score` for a learned language, preserving all columns.

    Texts without letters are always dropped. If `profiles` has no languages, the rest cannot be scored and are kept.
    """
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    broadcast = share(docs.sparkSession, profiles)

    @arrow_udf("boolean")
    def is_known(texts: pa.Array) -> pa.Array:
        results = (
            broadcast.value.identify(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": texts})])
        )
        masks = [
            (labels != UNDETERMINED) & (scores >= min_score)
            for labels, scores in results
        ]
        return pa.array(np.concatenate([np.zeros(0, bool), *masks]))

    return docs.where(is_known(make_valid_utf8(coalesce("text", lit("")))))


def _build_document_profiles(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top n-grams of each document as parallel arrays of (document index, n-gram, rank)."""
    doc_idx, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    max_count = counts.max(initial=0)
    order = stable_argsort(doc_idx * (max_count + 1) + max_count - counts)
    bounds = find_run_offsets(doc_idx[order])
    profile_sizes = np.minimum(np.diff(bounds), DOCUMENT_PROFILE_SIZE)
    top_idx = order[concat_ranges(bounds[:-1], profile_sizes)]
    return doc_idx[top_idx], ngrams[top_idx], concat_ranges(0, profile_sizes)


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of (group id, n-gram, count), with each n-gram's code points packed into one integer.

    Only the trigrams are sorted. Shorter n-grams are their prefixes, so they form contiguous runs in the same order.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), "  ", ""
    )
    code_points = np.frombuffer(
        str(RaggedArray.from_binary(padded).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    alphabet = np.array(
        [
            ord(" "),
            *(cp for cp in np.sort(pd.unique(code_points)) if chr(cp).isalpha()),
        ],
        int,
    )
    base = len(alphabet)
    dtype = np.uint32 if (int(group_ids.max()) + 1) * base**3 < 2**32 else np.uint64
    digit_lookup = np.zeros(code_points.max() + 1, dtype)
    digit_lookup[alphabet] = np.arange(base)
    digits = digit_lookup.take(code_points)
    keys = np.repeat(group_ids.astype(dtype), pc.utf8_length(padded).to_numpy())[:-2]
    for shifted in (digits[:-2], digits[1:-1], digits[2:]):
        keys *= base
        keys += shifted
    keys.sort()

    results, cumulative_counts = [], None
    for length in (3, 2, 1):
        bounds = find_run_offsets(keys)
        keys = keys[bounds[:-1]]
        cumulative_counts = (
            bounds if cumulative_counts is None else cumulative_counts[bounds]
        )
        group, chars = keys, []
        for _ in range(length):
            quotient = group // base
            chars.append(group - quotient * base)
            group = quotient
        within_word = np.flatnonzero(chars[1] if length == 3 else chars[0] | chars[-1])
        ngrams = sum(
            alphabet[char[within_word]] << _CODE_POINT_BITS * k
            for k, char in enumerate(chars)
        )
        results.append(
            (
                group[within_word].astype(int),
                ngrams,
                np.diff(cumulative_counts)[within_word],
            )
        )
        keys = keys // base
    return tuple(np.concatenate(column) for column in zip(*reversed(results)))
