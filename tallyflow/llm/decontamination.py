"""Benchmark decontamination: detect documents that contain verbatim or paraphrased benchmark items.

Documents and items are split into sliding windows of two passages. A document window is a candidate if it is similar
to an item window in the latent space (see `latent`) or shares a short word n-gram with it. Short items are also
compared against narrower windows, which reduces the influence of the surrounding text. Candidates are then verified
by their longest common subsequence (LCS) with the item; weaker matches also require the document to contain the
item's answer. A long verbatim match always counts as a leak.

Items that are too short for fuzzy matching, or written in scripts without spaces, are matched exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallyflow.llm.arrays import RaggedArray, concat_ranges
from tallyflow.llm.corpus import (
    Columns,
    deduplicate_by_id,
    map_chunks,
    share,
    select_texts,
)
from tallyflow.llm.latent import PASSAGE_WORDS, LatentSpace, Passages, fit_latent_space
from tallyflow.llm.phrases import PhraseIndex
from tallyflow.llm.words import (
    UNSPACED_LETTER,
    hash_normalized_words,
    hash_multilingual_tokens,
)
from tallyflow.storage import materialize, staged

log = logging.getLogger(__name__)

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
)
_COSINES_AT_ONCE = 1 << 20
_CANDIDATES_AT_ONCE = 2048
# Minimum fraction of the IDF weight in the shared words, since frequent words form long common subsequences by chance.
_MIN_WEIGHT = 0.35
# Number of trailing words used as the fallback answer for an item that has none.
_CLOSING_WORDS = 5
# Seed n-gram length. A window that shares a seed with an item is a candidate regardless of cosine similarity.
_SEED_WORDS = 4
# Maps each narrow window stride to the maximum item length, in words, that it is used for.
_NARROW_STRIDES = {8: 24, 4: 12}
# Maximum number of words between a short item and its answer.
_ANSWER_GAP = 32
# Number of letters that count as one word in scripts without spaces.
_LETTERS_PER_WORD = 2

# Batches of candidate pairs, as parallel arrays of document window indices and item window indices.
_PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. `overlap` is the LCS length divided by the number of words in the item window."""

    rank: int = 96
    min_cosine: float = 0.5
    min_overlap: float = 0.75
    min_overlap_with_answer: float = 0.5
    # Shorter items also resemble clean text, so they require an exact match, near the answer if one is provided.
    min_item_words: int = 8
    # Larger benchmarks are processed in blocks of about this size. This bounds both the broadcast size and the number
    # of items that the `rank` latent dimensions must distinguish.
    block_bytes: int = 1 << 18
    # A verbatim match of this many consecutive words is a leak regardless of cosine similarity and overlap.
    min_run_words: int = 13


class _Windows(NamedTuple):
    """Sliding windows, each with a text index, a start offset into the flattened terms and a unit latent vector."""

    texts: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray
    width: int

    @classmethod
    def cover(
        cls, terms: RaggedArray, space: LatentSpace, stride: int = PASSAGE_WORDS
    ) -> _Windows:
        passages = Passages.cut(terms, stride)
        passage_counts = np.diff(passages.offsets)
        projected = passages.times(space.vectors)
        window_counts = passage_counts - (passage_counts > 1)
        text_idx = np.repeat(np.arange(len(passage_counts)), window_counts)
        window_idx = concat_ranges(0, window_counts)
        first = passages.offsets[text_idx] + window_idx
        vectors = projected.take(first, axis=0) + projected.take(
            first + (passage_counts[text_idx] > 1), axis=0
        )
        vectors /= np.sqrt(np.einsum("wk,wk->w", vectors, vectors)).clip(1e-9)[:, None]
        return cls(
            text_idx, terms.offsets[text_idx] + window_idx * stride, vectors, 2 * stride
        )

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last window that contains each word position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def phrases(
        self, terms: RaggedArray, ngram_size: int, counts: np.ndarray
    ) -> PhraseIndex:
        """Index the first `counts` n-grams of each text, mapping each n-gram to its window."""
        starts = concat_ranges(terms.offsets[:-1], counts)
        return PhraseIndex.at(terms.values, starts, ngram_size, self.holding(starts))

    def words(
        self, terms: RaggedArray, window_idx: np.ndarray, margin: int = 0
    ) -> np.ndarray:
        """Return a row of terms per window, extended by `margin` on each side and zero-padded outside the text."""
        positions = self.starts[window_idx, None] + np.arange(
            -margin, self.width + margin
        )
        text_idx = self.texts[window_idx, None]
        in_bounds = (positions >= terms.offsets[text_idx]) & (
            positions < terms.offsets[text_idx + 1]
        )
        return terms.values.take(positions, mode="clip") * in_bounds


@dataclass(frozen=True)
class _FuzzySearch:
    """Fuzzy matcher that searches batches of documents for one block of benchmark items."""

    rules: LeakRules
    space: LatentSpace
    item_ids: np.ndarray
    items: RaggedArray
    answers: list[np.ndarray]
    queries: _Windows
    seeds: PhraseIndex
    runs: PhraseIndex

    def leaks_in(self, chunk: pa.RecordBatch) -> Columns:
        terms = RaggedArray.from_binary(chunk["terms"], self.items.values.dtype)
        windows = _Windows.cover(terms, self.space)
        doc_ids = chunk["doc_id"].to_numpy()
        leaks = self._confirm(
            doc_ids,
            terms,
            windows,
            self._close(windows, np.arange(len(self.queries.texts))),
        )
        leaks += self._confirm(
            doc_ids, terms, windows, self._sharing(terms, windows, self.seeds)
        )
        leaks += self._quoted(doc_ids, terms, windows)
        for stride, max_item_words in _NARROW_STRIDES.items():
            short_queries = np.flatnonzero(
                self.items.lengths[self.queries.texts] <= max_item_words
            )
            if len(short_queries):
                narrow_windows = _Windows.cover(terms, self.space, stride)
                leaks += self._confirm(
                    doc_ids,
                    terms,
                    narrow_windows,
                    self._close(narrow_windows, short_queries),
                )
        return _leaks_to_columns(leaks)

    def _close(self, windows: _Windows, queries: np.ndarray) -> _PairBatches:
        query_vectors = self.queries.vectors[queries]
        batch_size = max(1, _COSINES_AT_ONCE // len(queries))
        for start in range(0, len(windows.vectors), batch_size):
            cosines = windows.vectors[start : start + batch_size] @ query_vectors.T
            for window, query in _iter_pair_batches(
                np.flatnonzero(cosines >= self.rules.min_cosine), len(queries)
            ):
                yield start + window, queries[query]

    def _sharing(
        self, terms: RaggedArray, windows: _Windows, phrase_index: PhraseIndex
    ) -> _PairBatches:
        num_queries = len(self.queries.texts)
        for positions, queries in phrase_index.matches(terms):
            yield from _iter_pair_batches(
                np.unique(windows.holding(positions) * num_queries + queries),
                num_queries,
            )

    def _confirm(
        self,
        doc_ids: np.ndarray,
        terms: RaggedArray,
        windows: _Windows,
        pairs: _PairBatches,
    ) -> list[tuple]:
        leaks, has_answer = [], {}
        for window, query in pairs:
            context = windows.words(terms, window, margin=windows.width)
            overlaps = self._overlaps(self.queries.words(self.items, query), context)
            for hit in np.flatnonzero(overlaps >= self.rules.min_overlap_with_answer):
                doc = windows.texts[window[hit]]
                item = self.queries.texts[query[hit]]
                if (doc, item) not in has_answer:
                    has_answer[doc, item] = _contains_phrase(
                        terms.row(doc), self.answers[item]
                    )
                if has_answer[doc, item] or overlaps[hit] >= self.rules.min_overlap:
                    cosine = (
                        windows.vectors[window[hit]] @ self.queries.vectors[query[hit]]
                    )
                    leaks.append(
                        (
                            doc_ids[doc],
                            self.item_ids[item],
                            cosine,
                            overlaps[hit],
                            has_answer[doc, item],
                        )
                    )
        return leaks

    def _quoted(
        self, doc_ids: np.ndarray, terms: RaggedArray, windows: _Windows
    ) -> list[tuple]:
        leaks, has_answer = [], {}
        for window, query in self._sharing(terms, windows, self.runs):
            targets = self.queries.words(self.items, query)
            context = windows.words(terms, window, margin=windows.width)
            cosines = np.einsum(
                "wk,wk->w", windows.vectors[window], self.queries.vectors[query]
            )
            for hit, (doc, item) in enumerate(
                zip(windows.texts[window], self.queries.texts[query])
            ):
                if (doc, item) not in has_answer:
                    has_answer[doc, item] = _contains_phrase(
                        terms.row(doc), self.answers[item]
                    )
                item_terms = targets[hit][targets[hit] > 0].tolist()
                overlap = lcs_length(item_terms, context[hit].tolist()) / len(
                    item_terms
                )
                leaks.append(
                    (
                        doc_ids[doc],
                        self.item_ids[item],
                        cosines[hit],
                        overlap,
                        has_answer[doc, item],
                    )
                )
        return leaks

    def _overlaps(self, targets: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Return the LCS overlap of each row pair, or 0 if the count or IDF weight of shared words is too low."""
        shared = (targets[:, :, None] == context[:, None, :]).any(2) & (targets > 0)
        lengths = np.count_nonzero(targets, axis=1)
        weights = self.space.idf[targets] ** 2
        eligible = shared.sum(1) >= self.rules.min_overlap_with_answer * lengths
        overlaps = np.zeros(len(targets))
        for row in np.flatnonzero(
            eligible & ((weights * shared).sum(1) >= _MIN_WEIGHT * weights.sum(1))
        ):
            overlaps[row] = (
                lcs_length(targets[row, : lengths[row]].tolist(), context[row].tolist())
                / lengths[row]
            )
        return overlaps


@dataclass(frozen=True)
class _ExactSearch:
    """Prefix-indexed exact matcher for the items of a block that are short or use a script without spaces."""

    item_ids: np.ndarray
    items: RaggedArray
    answers: RaggedArray
    needs_answer: np.ndarray
    openings: list[PhraseIndex]
    unsearchable: int

    @classmethod
    def prepare(cls, items: pa.Table, rules: LeakRules) -> _ExactSearch:
        questions = hash_multilingual_tokens(items["text"])
        answers = hash_multilingual_tokens(items["answer"])
        n_words = hash_normalized_words(items["text"]).lengths
        min_len = max(rules.min_item_words, 1)
        is_unspaced = pc.match_substring_regex(
            items["text"], UNSPACED_LETTER
        ).to_numpy()
        distinct_counts = np.array(
            [len({*questions.row(i), *answers.row(i)}) for i in range(len(items))]
        )
        # A single matching word is not evidence of a leak.
        is_searchable = (questions.lengths > 0) & (
            distinct_counts > np.where(is_unspaced, _LETTERS_PER_WORD, 1)
        )
        sizes = np.minimum(questions.lengths, _SEED_WORDS) * (
            is_searchable & ((n_words < min_len) | is_unspaced)
        )
        prefixes = [
            PhraseIndex.at(
                questions.values,
                questions.offsets[:-1][sizes == size],
                size,
                np.flatnonzero(sizes == size),
            )
            for size in np.unique(sizes[sizes > 0])
        ]
        needs_answer = (answers.lengths > 0) & (
            n_words + (questions.lengths - n_words) // _LETTERS_PER_WORD < min_len
        )
        num_unsearchable = np.count_nonzero((n_words < min_len) & ~is_searchable)
        return cls(
            items["doc_id"].to_numpy(),
            questions,
            answers,
            needs_answer,
            prefixes,
            num_unsearchable,
        )

    def leaks_in(self, chunk: pa.RecordBatch) -> Columns:
        tokens = hash_multilingual_tokens(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        leaks = set()
        for doc, start, item in self._copies(tokens):
            doc_tokens, answer = tokens.row(doc), self.answers.row(item)
            context_size = _ANSWER_GAP + len(answer)
            end = start + len(self.items.row(item))
            contexts = (
                doc_tokens[:start][-context_size:],
                doc_tokens[end:][:context_size],
            )
            has_answer = len(answer) > 0 and any(
                _contains_phrase(context, answer) for context in contexts
            )
            if has_answer or not self.needs_answer[item]:
                leaks.add((doc_ids[doc], self.item_ids[item], 1.0, 1.0, has_answer))
        return _leaks_to_columns(list(leaks))

    def _copies(self, tokens: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, token offset within the document, item index) for each exact match."""
        for prefix_index in self.openings:
            for positions, items in prefix_index.matches(tokens):
                docs = np.searchsorted(tokens.offsets, positions, "right") - 1
                lengths = self.items.lengths[items]
                active = np.flatnonzero(positions + lengths <= tokens.offsets[docs + 1])
                offset = 0
                while len(active):
                    expected = self.items.values[
                        self.items.offsets[items[active]] + offset
                    ]
                    active = active[
                        tokens.values[positions[active] + offset] == expected
                    ]
                    offset += 1
                    matched = active[lengths[active] == offset]
                    active = active[lengths[active] > offset]
                    yield from zip(
                        docs[matched],
                        positions[matched] - tokens.offsets[docs[matched]],
                        items[matched],
                    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per leaked (`doc_id`, `item_id`) pair with its maximum `cosine`, `overlap` and `has_answer`.

    `benchmark` has the columns `item_id` (an integer), `text` and optionally `answer`. Matching ignores case and
    punctuation, and one matching window of a long item is enough. Null and empty texts never match. Items and
    documents with a null id are skipped. Items that share an id are reported as one, and documents are deduplicated
    with `deduplicate_by_id`. Items that have no words, or only a single word even with their answer, cannot be
    distinguished from clean text; their count is logged as a warning.
    """
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    renamed = benchmark.select(
        col("item_id").alias("doc_id"),
        "text",
        coalesce(answer, lit("")).alias("answer"),
    )
    items = select_texts(renamed, "answer").where("doc_id IS NOT NULL").distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer") + 8)).first()[0]
        or 1
    )
    num_blocks = -(-total_bytes // rules.block_bytes)
    texts = select_texts(deduplicate_by_id(docs))
    block_id_col = pmod(xxhash64(*items.columns), lit(num_blocks))
    leak_dfs, num_unsearchable = [], 0
    for block_id in range(num_blocks):
        block = items.where(block_id_col == block_id).toArrow()
        exact_search = _ExactSearch.prepare(block, rules)
        num_unsearchable += exact_search.unsearchable
        leak_dfs.append(_search_block(texts, block, rules))
        if exact_search.openings:
            leak_dfs.append(_find_exact_matches(texts, exact_search))
    if num_unsearchable:
        log.warning(
            "%d benchmark items cannot be searched for: they are empty or a single word",
            num_unsearchable,
        )
    agg_exprs = (
        F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")
    )
    return (
        reduce(DataFrame.union, leak_dfs).groupBy("doc_id", "item_id").agg(*agg_exprs)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `contaminated`, the sorted leaked `item_ids` and their maximum `overlap` (0 if none) per document id."""
    leaks = find_leaks(docs, benchmark, rules)
    return (
        docs.select("doc_id")
        .where("doc_id IS NOT NULL")
        .join(leaks, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            (count("item_id") > 0).alias("contaminated"),
            array_sort(collect_set("item_id")).alias("item_ids"),
            coalesce(F.max("overlap"), lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Deduplicate documents by id and drop those reported by `find_leaks`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    leaks = find_leaks(docs, benchmark, rules).select("doc_id")
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")


def lcs_length(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel method of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for term in right:
        matches = unmatched & position_masks.get(term, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()


def _search_block(texts: DataFrame, items: pa.Table, rules: LeakRules) -> DataFrame:
    spark = texts.sparkSession
    items = items.filter(
        hash_normalized_words(items["text"]).lengths >= max(rules.min_item_words, 1)
    )
    if not len(items):
        return spark.createDataFrame([], _LEAKS_SCHEMA)
    items = items.sort_by([(name, "ascending") for name in items.column_names])
    hashes = np.concatenate(
        [hash_normalized_words(items[name]).values for name in ("text", "answer")]
    )
    vocabulary = pd.Index(np.unique(hashes))
    dtype = np.min_scalar_type(len(vocabulary))

    def to_term_ids(strings: pa.Array) -> RaggedArray:
        words = hash_normalized_words(strings)
        return RaggedArray(
            (vocabulary.get_indexer(words.values) + 1).astype(dtype), words.offsets
        )

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "terms": to_term_ids(chunk["text"]).to_binary(),
        }

    questions = to_term_ids(items["text"])
    provided = to_term_ids(items["answer"])
    answers = [
        provided.row(i) if n else questions.row(i)[-_CLOSING_WORDS:]
        for i, n in enumerate(provided.lengths)
    ]
    with staged(
        map_chunks(texts, encode_chunk, "doc_id long, terms binary"), "terms"
    ) as corpus:
        space = fit_latent_space(corpus, questions, len(vocabulary) + 1, rules.rank)
        queries = _Windows.cover(questions, space)
        # Don't seed on the trailing words alone, because they may also serve as the fallback answer.
        seed_counts = (questions.lengths - _CLOSING_WORDS).clip(1)
        seeds = queries.phrases(
            questions, min(_SEED_WORDS, questions.lengths.min()), seed_counts
        )
        runs = queries.phrases(
            questions,
            rules.min_run_words,
            (questions.lengths - rules.min_run_words + 1).clip(0),
        )
        item_ids = items["doc_id"].to_numpy()
        search = share(
            spark,
            _FuzzySearch(
                rules, space, item_ids, questions, answers, queries, seeds, runs
            ),
        )
        return materialize(
            map_chunks(
                corpus, lambda chunk: search.value.leaks_in(chunk), _LEAKS_SCHEMA
            ),
            "leaks",
        )


def _find_exact_matches(texts: DataFrame, exact_search: _ExactSearch) -> DataFrame:
    search = share(texts.sparkSession, exact_search)
    return materialize(
        map_chunks(texts, lambda chunk: search.value.leaks_in(chunk), _LEAKS_SCHEMA),
        "leaks",
    )


def _leaks_to_columns(leaks: list[tuple]) -> Columns:
    column_names = ("doc_id", "item_id", "cosine", "overlap", "has_answer")
    return {name: [leak[i] for leak in leaks] for i, name in enumerate(column_names)}


def _iter_pair_batches(flat_indices: np.ndarray, width: int) -> _PairBatches:
    for start in range(0, len(flat_indices), _CANDIDATES_AT_ONCE):
        yield np.divmod(flat_indices[start : start + _CANDIDATES_AT_ONCE], width)


def _contains_phrase(terms: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.arange(len(terms) - len(phrase) + 1)
    for offset, term in enumerate(phrase):
        starts = starts[terms[starts + offset] == term]
    return len(starts) > 0
