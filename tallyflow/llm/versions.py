"""Change detection between document versions, using `fingerprints` sketches and only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, transform, when

from tallyflow.functions.names import column, temp_column_name
from tallyflow.llm.corpus import deduplicate_by_id, select_texts
from tallyflow.llm.fingerprints import compare_sketches, fingerprint, sketch


def with_fingerprints(
    df: DataFrame, text_col: str = "text", version_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `<name>_fingerprint` for `text_col` and each of `version_cols`, and `<name>_difference` for each version.

    A difference is the `compare_sketches` result from `text_col` to that version. All rows are kept, there is no
    shuffle, and each text is sketched once. Null text is treated as empty. Existing output columns are overwritten.
    """
    names = [text_col, *version_cols]
    sketches_col = temp_column_name("sketches")
    diffs_col = temp_column_name("differences")
    base_sketch = col(sketches_col)[0]
    version_sketches = F.slice(sketches_col, 2, len(version_cols))
    return (
        df.withColumn(sketches_col, transform(array(*map(column, names)), sketch))
        .withColumn(
            diffs_col,
            transform(
                version_sketches, lambda other: compare_sketches(base_sketch, other)
            ),
        )
        .withColumns(
            {
                f"{name}_fingerprint": fingerprint(col(sketches_col)[i])
                for i, name in enumerate(names)
            }
        )
        .withColumns(
            {
                f"{name}_difference": col(diffs_col)[i]
                for i, name in enumerate(version_cols)
            }
        )
        .drop(sketches_col, diffs_col)
    )


def compare_corpora(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the `change` type and the `compare_sketches` fields for each `doc_id` in either corpus version.

    `change` is 'added', 'removed', 'edited' or 'same', ignoring paragraph order. Only the sketches are shuffled,
    never the text. Null or missing text is treated as empty. Rows without an id are dropped, and the rest are
    deduplicated by id (see `deduplicate_by_id`).
    """
    old_sketches, new_sketches = (
        select_texts(deduplicate_by_id(docs)).select(
            "doc_id", sketch(col("text")).alias(side)
        )
        for side, docs in (("old", old_df), ("new", new_df))
    )
    difference = compare_sketches(
        *(coalesce(side, sketch(lit(""))) for side in ("old", "new"))
    )
    change = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("likeness") < 1, "edited")
        .otherwise("same")
    )
    diff_df = old_sketches.join(new_sketches, "doc_id", "full").select(
        "*", inline(array(difference))
    )
    return diff_df.select(
        "doc_id", change.alias("change"), "removed", "added", "cells", "likeness"
    )
