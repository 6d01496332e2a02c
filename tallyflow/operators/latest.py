"""Deduplication that keeps the latest row for each key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, when

from tallyflow.functions.names import column, temp_column_name
from tallyflow.operators.columns import resolve_names


def latest_per_key(
    rows: DataFrame,
    keys: str | Iterable[str],
    order_by: str | Iterable[str],
    keep_order: bool = True,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values.

    Null keys are grouped together, and nulls in `order_by` sort as oldest. End `order_by` with an ID as a
    tiebreaker: rows that tie on every ordering column are treated as duplicates. If `keep_order` is false, the
    ordering columns are omitted from the result. Unlike dropping them afterwards, this avoids shuffling them twice.

    Uses an aggregation rather than a window, so each task shuffles one row per key however many it read.
    """
    keys, order_cols = resolve_names(rows, keys), resolve_names(rows, order_by)
    output_cols = [
        name
        for name in rows.columns
        if keep_order or name in keys or name not in order_cols
    ]
    version = struct(*map(column, order_cols))
    values = struct(*(column(name) for name in output_cols if name not in keys))
    latest = temp_column_name("latest")
    latest_df = rows.groupBy(*map(column, keys)).agg(
        max_by(values, version).alias(latest)
    )
    return latest_df.select(
        *(
            column(name) if name in keys else col(latest)[name].alias(name)
            for name in output_cols
        )
    )


def latest_by_category(
    rows: DataFrame,
    keys: Sequence[str],
    category: str,
    labels: Mapping[str, str],
    value: Column,
    version: Column,
) -> DataFrame:
    """Pivot the latest value of each category into one row per key.

    `labels` maps output column names to category values. Each name produces three columns: `<name>`, the
    value of the category's latest row (null if there is none); `<name>_version`, that row's version; and
    `<name>_rows`, the category's row count. Spark prunes any that are unused.

    Deduplicating and pivoting in one aggregation costs a single shuffle of one row per key and task.
    """
    projected_df = rows.select(
        *keys, category, value.alias("_value"), version.alias("_version")
    )
    aggregates = []
    for name, label in labels.items():
        in_category = column(category) == label
        category_version = when(in_category, col("_version"))
        aggregates += [
            max_by("_value", category_version).alias(name),
            F.max(category_version).alias(f"{name}_version"),
            count_if(in_category).alias(f"{name}_rows"),
        ]
    return projected_df.groupBy(*keys).agg(*aggregates)
