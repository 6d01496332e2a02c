"""Declarative joins and aggregations, specified by column names and SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyflow.errors import SchemaError
from tallyflow.functions.names import column
from tallyflow.operators.columns import resolve_names
from tallyflow.operators.expressions import Field, Scope
from tallyflow.operators.joins import join_on

# In these join types every output row comes from a left-side row, so it can still be traced to its source file.
JOIN_TYPES = ("inner", "left", "semi", "anti")


def join_datasets(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    columns: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns, adding the given `columns` from `right` (all by default).

    Raises `SchemaError` if an added column already exists in `left`. Spark broadcasts `right` if it is small,
    and otherwise splits the join partitions that are skewed in `left`.
    """
    left_keys = resolve_names(left, keys)
    right_keys = resolve_names(right, keys)
    requested_cols = (
        resolve_names(right, columns or right.columns)
        if how in ("inner", "left")
        else ()
    )
    added_cols = [name for name in requested_cols if name not in right_keys]
    if duplicate_cols := [
        name for name in added_cols if name.lower() in map(str.lower, left.columns)
    ]:
        raise SchemaError(
            f"both sides of the join have the columns {', '.join(duplicate_cols)}"
        )
    projected_right = right.select(*map(column, [*right_keys, *added_cols])).toDF(
        *left_keys, *added_cols
    )
    return join_on(left, projected_right, left_keys, how, null_safe)


def aggregate_rows(
    df: DataFrame, keys: Sequence[str], fields: Sequence[Field], scope: Scope = Scope()
) -> DataFrame:
    """Compute the aggregates in `fields` per key, grouping nulls together. With no keys, return a single row."""
    grouped = df.groupBy(*map(column, resolve_names(df, keys)))
    aggregates = [
        expr(scope.bind(field.expression, df)).alias(field.name) for field in fields
    ]
    return grouped.agg(*aggregates) if aggregates else grouped.agg({})
