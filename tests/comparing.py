"""Helpers for order-insensitive comparison of query results."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyflow.sources.datasets import SCHEMAS


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or an iterable as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the datasets in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, non-nested types and rows match the DuckDB result, with a tolerance for doubles."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type == expected_field.type or pa.types.is_nested(
            expected_field.type
        ), f"{field} instead of {expected_field}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    count_diff = Counter(key for key, _ in actual_rows)
    count_diff.subtract(key for key, _ in expected_rows)
    assert not any(
        count_diff.values()
    ), f"surplus {list(+count_diff)[:5]}, missing {list(-count_diff)[:5]}"
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        is_close = (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert all(is_close), f"{key}: {actual_floats} instead of {expected_floats}"


def _sorted_rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Return the rows as sorted (repr of non-float values, float values) pairs."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        (
            repr([... if isinstance(v, float) else v for v in row]),
            [v for v in row if isinstance(v, float)],
        )
        for row in rows
    )
