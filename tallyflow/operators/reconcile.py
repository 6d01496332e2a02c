"""Reconciliation of a stated total against the sum of its parts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from tallyflow.functions.names import any_null
from tallyflow.operators.combinations import (
    SIDE,
    VALUE,
    Combinations,
    find_combinations,
)
from tallyflow.operators.latest import latest_by_category


@dataclass(frozen=True)
class Breakdown:
    """A category column in which one label represents the total of several others.

    `parts` maps output column names to part labels. The output column for the total is `stated`.
    """

    category: str
    total: str
    parts: Mapping[str, str]

    @property
    def labels(self) -> dict[str, str]:
        return {"stated": self.total, **self.parts}


def reconcile_latest(
    df: DataFrame,
    keys: Sequence[str],
    breakdown: Breakdown,
    value: Column,
    version: Column,
) -> DataFrame:
    """Pivot the latest total and part values into one row per key, skipping keys that contain nulls.

    Returns the columns of `latest_by_category` plus `parts_found`, the number of non-null parts;
    `parts_sum`, their sum; and `difference`, the total minus all parts (null if any of them is null).
    """
    pivoted_df = latest_by_category(
        df.filter(~any_null(keys)),
        keys,
        breakdown.category,
        breakdown.labels,
        value,
        version,
    )
    return pivoted_df.withColumns(
        {
            "parts_found": expr(
                " + ".join(f"int({part} IS NOT NULL)" for part in breakdown.parts)
            ),
            "parts_sum": expr(
                " + ".join(f"coalesce({part}, 0)" for part in breakdown.parts)
            ),
            "difference": expr(" - ".join(breakdown.labels)),
        }
    )


def find_mismatched_combinations(
    df: DataFrame,
    keys: Sequence[str],
    breakdown: Breakdown,
    value: Column,
    tolerance: float = 0,
) -> Combinations:
    """Find row combinations whose `parts_sum` differs from the `stated` total by more than `tolerance`.

    A combination is one total row and one row per part. The input is not deduplicated, so duplicates multiply
    the results. Missing rows and nulls are not reported as mismatches.
    """
    side = coalesce(
        *(
            when(col(breakdown.category) == label, name)
            for name, label in breakdown.labels.items()
        )
    )
    values_df = df.select(*keys, side.alias(SIDE), value.alias(VALUE)).filter(
        ~any_null([*keys, SIDE, VALUE])
    )
    stated = col("stated")
    parts_sum = expr(" + ".join(breakdown.parts))
    is_mismatch = (parts_sum != stated) & (F.abs(parts_sum - stated) > tolerance)
    mismatches = find_combinations(values_df, keys, list(breakdown.labels), is_mismatch)
    return mismatches.select(*keys, *breakdown.labels, parts_sum.alias("parts_sum"))
