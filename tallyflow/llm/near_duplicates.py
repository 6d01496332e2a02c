"""Near-duplicate document detection using the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets, keeping the smallest ID as the representative.
2. Hash the representatives into LSH buckets using tensored MinHash banding.
3. Compare each one, by exact similarity, with its leader: the smallest-ID document it collides with in any table.
   This resolves a cluster of near-identical documents of any size with one comparison per member.
4. Split buckets whose members are not yet known to be connected into tiles of bounded size. Each tile computes exact
   similarities by matrix multiplication and emits only a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tallyflow.errors import DeclarationError
from tallyflow.llm.arrays import RaggedArray, rows_of
from tallyflow.llm.corpus import (
    Columns,
    deduplicate_by_id,
    map_chunks,
    map_groups,
    select_texts,
)
from tallyflow.llm.minhash import Banding, compute_set_digests, compute_shingle_sets
from tallyflow.operators.graphs import connected_components
from tallyflow.operators.joins import join_on, spread
from tallyflow.storage import materialize, staged

# Target number of shingles per side of a tile. Each document counts as at least 1/1000 of this budget.
TILE_SHINGLES = 500_000
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class _SimilarityVerifier:
    """Checks the exact Jaccard similarity of candidate pairs against a threshold."""

    threshold: Fraction
    width: int

    def holds(
        self, overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * self.threshold.denominator
            >= (left_sizes + right_sizes - overlaps) * self.threshold.numerator
        )

    def follow_leaders(self, batch: pa.RecordBatch) -> Columns:
        """Set each document's `label` to its leader's ID if the pair meets the threshold, or to its own ID otherwise."""
        leader_texts = batch["leader_text"].dictionary_encode()
        left = compute_shingle_sets(batch["text"], self.width)
        right = compute_shingle_sets(leader_texts.dictionary, self.width)
        leader_indices = leader_texts.indices.to_numpy()
        overlaps = [
            len(np.intersect1d(left.row(i), right.row(j), True))
            for i, j in enumerate(leader_indices)
        ]
        is_match = self.holds(
            np.array(overlaps), left.lengths, right.lengths[leader_indices]
        )
        labels = np.where(
            is_match, batch["leader"].to_numpy(), batch["doc_id"].to_numpy()
        )
        return {
            "doc_id": batch["doc_id"],
            "tried": batch["leader"],
            "label": labels,
            "n_shingles": left.lengths,
        }

    def link_tile(self, tile: pa.Table) -> Columns:
        """Return spanning forest edges over a tile's labels, based on all matches between its two blocks."""
        labels, nodes = np.unique(tile["label"].to_numpy(), return_inverse=True)
        masks = [
            tile["block"].to_numpy() == tile[name].to_numpy()
            for name in ("one_block", "other_block")
        ]
        left = compute_shingle_sets(tile["text"].filter(masks[0]), self.width)
        right = (
            left
            if masks[0].all() and masks[1].all()
            else compute_shingle_sets(tile["text"].filter(masks[1]), self.width)
        )
        rows, columns = np.nonzero(
            self.holds(
                _intersection_sizes(left, right), left.lengths[:, None], right.lengths
            )
        )
        roots = _label_local_components(
            nodes[masks[0]][rows], nodes[masks[1]][columns], len(labels)
        )
        non_root = roots != np.arange(len(labels))
        return {"doc_id": labels[non_root], "label": labels[roots[non_root]]}


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (its cluster's smallest ID) and `kept` (true for that ID).

    Two documents match if the Jaccard similarity of their shingle sets is at least `similarity`. There are no false
    positives. The false negative rate is at most `miss_rate` at the threshold and much lower above it. Words are split
    on ASCII whitespace, with A-Z lowercased. Null texts and texts with no words never match. Rows with a null ID are
    dropped, and the rest are deduplicated by ID (see `deduplicate_by_id`).
    """
    if not 0 < similarity <= 1:
        raise DeclarationError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    texts = select_texts(deduplicate_by_id(docs))
    verifier = _SimilarityVerifier(
        Fraction(similarity).limit_denominator(10_000), shingle_words
    )
    with staged(
        _compute_signatures(
            texts, Banding.for_similarity(similarity, miss_rate), shingle_words
        ),
        "signatures",
    ) as sigs:
        by_digest = sigs.where("n_shingles > 0").groupBy("digest")
        unique_sigs = by_digest.agg(
            *map(
                expr,
                [
                    "min(doc_id) AS doc_id",
                    "first(left) AS left",
                    "first(right) AS right",
                ],
            )
        )
        with staged(_find_bucket_collisions(unique_sigs), "collisions") as collisions:
            components = _find_components(collisions, texts, verifier, tile_shingles)
        members = join_on(
            sigs, by_digest.agg(F.min("doc_id").alias("node")), ["digest"], "left"
        )
        members = members.select(
            "doc_id", "n_shingles", coalesce("node", "doc_id").alias("node")
        )
        clusters = join_on(members, components, ["node"], "left").select(
            "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
        )
        return materialize(clusters, "near-duplicates").withColumn(
            "kept", col("doc_id") == col("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest ID in each `group_near_duplicates` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = group_near_duplicates(docs, similarity, shingle_words).where(
        "NOT kept"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_signatures(texts: DataFrame, banding: Banding, width: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        sets = compute_shingle_sets(batch["text"], width)
        left, right = (rows_of(side).to_lists() for side in banding.keys_of(sets))
        digests = rows_of(compute_set_digests(sets)).to_binary()
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "digest": digests,
            "left": left,
            "right": right,
        }

    return map_chunks(
        texts,
        hash_batch,
        "doc_id long, n_shingles long, digest binary, left array<long>, right array<long>",
    )


def _find_bucket_collisions(sigs: DataFrame) -> DataFrame:
    """Return `doc_id`, `half`, `bucket` and `leader` (the bucket's smallest ID) for members of multi-document buckets.

    A bucket key combines a left half-key (`half`) with a right one. Left half-keys unique to one document are skipped.
    Left half-keys shared by exactly the same documents would produce identical buckets, so only one of them is kept.
    """
    left_keys = sigs.select("doc_id", explode("left").alias("half"))
    key_stats = left_keys.groupBy("half").agg(
        count("*").alias("count"), bit_xor(xxhash64("doc_id")).alias("members")
    )
    shared_keys = (
        key_stats.where("count > 1")
        .groupBy("count", "members")
        .agg(F.min("half").alias("half"))
        .select("half")
    )
    entries = (
        join_on(left_keys, shared_keys, ["half"])
        .join(sigs.select("doc_id", "right"), "doc_id")
        .select("doc_id", "half", explode("right").alias("other_half"))
        .select("doc_id", "half", xxhash64("half", "other_half").alias("bucket"))
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return join_on(entries, buckets.where("leader < last").drop("last"), ["bucket"])


def _find_components(
    collisions: DataFrame,
    texts: DataFrame,
    verifier: _SimilarityVerifier,
    tile_shingles: int,
) -> DataFrame:
    """Return the `component` of each `node` that is connected to a smaller ID through verified matches."""
    leaders = collisions.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    with staged(
        texts.join(leaders.hint("shuffle_hash"), "doc_id"), "candidates"
    ) as candidates:
        pairs = join_on(
            candidates,
            candidates.selectExpr("doc_id AS leader", "text AS leader_text"),
            ["leader"],
        )
        labelled = map_chunks(
            pairs,
            verifier.follow_leaders,
            "doc_id long, tried long, label long, n_shingles long",
        )
        with staged(labelled, "labels") as labels, staged(
            _find_unresolved_candidates(collisions, labels), "unsettled"
        ) as pending:
            tiles = _assign_tiles(
                pending, candidates.select("doc_id", "text"), tile_shingles
            )
            tile_keys = ["half", "one_block", "other_block"]
            tile_edges = map_groups(
                spread(tiles, tile_keys).groupBy(*tile_keys),
                verifier.link_tile,
                "doc_id long, label long",
            )
            with staged(
                labels.select("doc_id", "label").union(tile_edges), "links"
            ) as edges:
                return connected_components(edges, "doc_id", "label")


def _find_unresolved_candidates(collisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-label buckets, once per left half-key. Skip two-member buckets that were already compared."""
    members = collisions.join(labels, "doc_id")
    is_unresolved = "min(label) < max(label) AND (count(*) > 2 OR bool_or(doc_id != leader AND tried != leader))"
    buckets = (
        members.groupBy("bucket")
        .agg(expr(is_unresolved).alias("is_open"))
        .where("is_open")
    )
    return (
        join_on(members, buckets, ["bucket"])
        .select("half", "doc_id", "label", "n_shingles")
        .distinct()
    )


def _assign_tiles(
    members: DataFrame, texts: DataFrame, tile_shingles: int
) -> DataFrame:
    """Hash-partition each left half-key's members into blocks and replicate each row to every tile that uses its block.

    Members of the highest-weight label are already connected, so their blocks come last and pair only with other labels' blocks.
    """
    weight = F.sum(greatest("n_shingles", lit(tile_shingles // 1000)))
    block_counts = (
        members.groupBy("half", "label")
        .agg(weight.alias("load"))
        .groupBy("half")
        .agg(
            F.max(struct("load", "label"))["label"].alias("main_label"),
            ceil(F.max("load") / tile_shingles).alias("main_blocks"),
            ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("other_blocks"),
        )
    )
    return (
        join_on(members, block_counts, ["half"])
        .selectExpr(
            "half",
            "doc_id",
            "label",
            "if(label = main_label, other_blocks + pmod(xxhash64(doc_id), main_blocks),"
            " pmod(xxhash64(doc_id), other_blocks)) AS block",
            "other_blocks + if(label = main_label, 0, main_blocks) AS partners",
        )
        .join(texts, "doc_id")
        .selectExpr(
            "half",
            "label",
            "text",
            "block",
            "explode(sequence(0, partners - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(block, partner) AS one_block",
            "greatest(block, partner) AS other_block",
        )
    )


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the shingle sets in `left` and `right`."""
    shared = pd.Index(
        np.intersect1d(pd.unique(left.values), pd.unique(right.values), True)
    )
    entries = [
        (sets.owners(), shared.get_indexer(sets.values), len(sets.lengths))
        for sets in (left, right)
    ]
    sizes = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for start in range(0, len(shared), _SHINGLES_PER_PRODUCT):
        n_columns = min(_SHINGLES_PER_PRODUCT, len(shared) - start)
        incidences = []
        for rows, columns, n_rows in entries:
            in_range = (columns >= start) & (columns < start + n_columns)
            incidences.append(np.zeros((n_rows, n_columns), np.float32))
            incidences[-1][rows[in_range], columns[in_range] - start] = 1
        sizes += (incidences[0] @ incidences[1].T).astype(np.int64)
    return sizes


def _label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the smallest node in their connected component, given edges (`src`, `dst`)."""
    roots = np.arange(n_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
