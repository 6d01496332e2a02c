"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm.minhash import Banding, compute_shingle_sets
from tallyflow.llm.near_duplicates import group_near_duplicates
from tests.comparing import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose, words


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_groups(texts, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def mutate_text(base_words, rng, n_changes):
    mutated = list(base_words)
    for position in rng.sample(range(len(base_words)), n_changes):
        mutated[position] = str(rng.random())
    return " ".join(mutated)


@pytest.mark.parametrize("tile_shingles", [1500, 500_000])
def test_groups_match_brute_force(spark, tile_shingles):
    rng = random.Random(0)
    chain_words = words("chain", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        *("One two", "one\tTWO", "two one", "É x", "é x"),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)),
        *(
            mutate_text(words("crowd", 150), rng, rng.choice((1, 2, 2, 3)))
            for _ in range(90)
        ),
        *(make_prose("at the threshold", count) for count in (104, 89)),
        *(make_prose("just below", count) for count in (104, 88)),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = group_near_duplicates(
        documents(spark, texts), 0.85, tile_shingles=tile_shingles
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_groups(texts, 85))


def test_half_key_collision_rate_follows_jaccard_similarity():
    texts = pa.array(
        [make_prose(seed, count) for seed in range(300) for count in (104, 84)]
    )
    banding = Banding.for_similarity(0.8, miss_rate=1e-5)
    keys = banding.keys_of(compute_shingle_sets(texts, 5))
    collisions = keys[:, ::2] == keys[:, 1::2]
    assert collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.02)
    assert collisions.any(2).all() and not np.any(keys[:, :-2] == keys[:, 2:])
