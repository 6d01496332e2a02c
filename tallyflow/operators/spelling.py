"""Fuzzy string matching within an edit distance of two, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from tallyflow.operators.joins import spread
from tallyflow.storage import materialize

MAX_EDITS = 2
SEGMENTS = 5
SKEW_THRESHOLD = 32


def fuzzy_join(
    query_df: DataFrame,
    reference_df: DataFrame,
    within: Sequence[str],
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Join rows that match on the `within` columns and whose `text` values are at most two edits apart.

    The result has the remaining columns of both sides and the Levenshtein `distance`. Every matching pair is
    returned, possibly more than once:

    1. Each reference string is split into five segments. Two edits affect at most two of them, so for each pair
       of segments the string is indexed by a signature of the other three. Each query string is looked up by the
       same signatures, for every way the edits could have shifted the segments.
    2. Reference strings that share a signature differ only in the two omitted segments. If the signature is
       skewed, that remainder, with up to two characters deleted, becomes part of the signature: two remainders
       within two edits always share such a deletion variant.

    The join key is a hash that few strings share, so the size of a `within` group does not matter.
    """
    index_df = materialize(
        _generate_signatures(
            spread(reference_df, reference_df.columns), within, shifts=(0,)
        ),
        "signatures",
    )
    probe_df = _generate_signatures(
        spread(query_df, query_df.columns), within, shifts=(-1, 0, 1)
    )
    skew_flags = index_df.groupBy("_signature").agg(
        (count("*") > skew_threshold).alias("_crowded")
    )
    skewed_signatures = materialize(skew_flags.filter("_crowded"), "crowded")
    candidates = _split_skewed_signatures(
        index_df, skewed_signatures
    ).withColumnsRenamed({"text": "_known"})
    return (
        _split_skewed_signatures(probe_df, skewed_signatures)
        .join(candidates, ["_signature", *within])
        .withColumn("distance", levenshtein("text", "_known", MAX_EDITS))
        .filter("distance >= 0")
        .drop("_signature", "text", "_known")
    )


def _edit_patterns(shifts: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """List each pair of segments to omit, combined with the possible length change of each segment."""
    patterns = {}
    for (first, second), length_deltas in product(
        combinations(range(SEGMENTS), 2), product(shifts, repeat=2)
    ):
        # For adjacent segments, only the combined length change matters.
        effective_delta = sum(length_deltas) if second == first + 1 else length_deltas
        patterns[first, second, effective_delta] = (first, second, *length_deltas)
    return list(patterns.values())


def _generate_signatures(
    df: DataFrame, within: Sequence[str], shifts: Sequence[int]
) -> DataFrame:
    """Emit each row once per edit pattern, with a `_signature` of the retained segments and the omitted `_remainder`.

    Segment boundaries are zero-based and derived from `_length`, the string's length before the edits.
    """

    def slice_text(start: str, end: str) -> Column:
        return expr(f"substring(text, {start} + 1, {end} - {start})")

    patterns = ", ".join(f"struct{pattern}" for pattern in _edit_patterns(shifts))
    retained = (
        slice_text("0", "_first_start"),
        slice_text("_first_end", "_second_start"),
        slice_text("_second_end", "_own_length"),
    )
    omitted = (
        slice_text("_first_start", "_first_end"),
        slice_text("_second_start", "_second_end"),
    )
    return (
        df.selectExpr("*", "length(text) AS _own_length")
        .selectExpr(
            "*",
            f"inline(array({patterns})) AS (_first, _second, _first_grew, _second_grew)",
        )
        .selectExpr("*", "_own_length - _first_grew - _second_grew AS _length")
        .selectExpr(
            "*",
            f"int(_first * _length DIV {SEGMENTS}) AS _first_start",
            f"int((_first + 1) * _length DIV {SEGMENTS}) + _first_grew AS _first_end",
            f"int(_second * _length DIV {SEGMENTS}) + _first_grew AS _second_start",
            f"int((_second + 1) * _length DIV {SEGMENTS}) + _first_grew + _second_grew AS _second_end",
        )
        .select(
            *df.columns,
            xxhash64(*within, "_length", "_first", "_second", *retained).alias(
                "_signature"
            ),
            concat(*omitted).alias("_remainder"),
        )
    )


def _split_skewed_signatures(
    signatures: DataFrame, skewed_signatures: DataFrame
) -> DataFrame:
    """Split each skewed signature by the deletion variants of its remainder. Position 0 deletes nothing."""
    df = signatures.join(skewed_signatures, "_signature", "left").withColumns(
        {
            "_remainder": when(col("_crowded"), col("_remainder")).otherwise(""),
            "_position": lit(0),
        }
    )
    for _ in range(MAX_EDITS):
        next_positions = expr(
            "sequence(least(_position, length(_remainder)), length(_remainder))"
        )
        deletion_variant = expr(
            "concat(left(_remainder, _position - 1), substring(_remainder, _position + 1))"
        )
        df = df.withColumn("_position", explode(next_positions)).withColumn(
            "_remainder", deletion_variant
        )
    return df.withColumn("_signature", xxhash64("_signature", "_remainder")).drop(
        "_remainder", "_crowded", "_position"
    )
