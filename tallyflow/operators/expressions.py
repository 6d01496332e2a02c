"""Derived columns and filters declared as Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyflow.errors import DeclarationError
from tallyflow.functions.names import temp_column_name, may_reference, quoted
from tallyflow.operators.peers import with_peer_aggregate, with_peer_rank

# Matches the two scope-dependent constructs: the current date and the `*` wildcard. Quoted text, comments and
# count(*) are matched first and skipped to avoid false positives.
_SCOPED = re.compile(
    r"""\br'[^']*' | \br"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*`
      | --[^\n]* | /\*.*?\*/ | \bcount \s*\(\s*\*\s*\)
      | (?P<today> (?<![\w.]) (?: (?:current_date|curdate) \s*\(\s*\) | current_date\b ) )
      | (?P<all_columns> [(,] \s*\* (?=\s*[),]) )""",
    re.IGNORECASE | re.VERBOSE | re.DOTALL,
)


@dataclass(frozen=True)
class Field:
    """A column to add or replace.

    The expression can be anything Spark SQL accepts in a select list, including window functions and generators.
    Two options replace the most common window functions for groups too large for a single task:

    aggregate_within: evaluate the expression as an aggregate, grouped by these columns.
    rank_within: rank by the numeric expression in descending order, partitioned by these columns.
    """

    name: str
    expression: str
    aggregate_within: tuple[str, ...] = ()
    rank_within: tuple[str, ...] = ()

    @property
    def peers(self) -> tuple[str, ...]:
        return self.aggregate_within or self.rank_within

    def may_use(self, name: str) -> bool:
        """Return whether the field may reference a column, by name or through a wildcard as in `hash(*)`."""
        return "*" in self.expression or any(
            may_reference(text, name) for text in (self.expression, *self.peers)
        )


@dataclass(frozen=True)
class Scope:
    """Evaluation context for an expression, beyond the columns of the current row.

    name: the table alias that subqueries use for the input DataFrame.
    datasets: the other datasets that a subquery may select from.
    today: the fixed value of `current_date()`, so that a run spanning midnight uses a single date.
    separate_by: additional grouping columns for every peer aggregate and rank.
    hidden: internal columns excluded from wildcard expansion, as in `hash(*)`.
    """

    name: str = "input"
    datasets: Mapping[str, DataFrame] = field(default_factory=dict)
    today: date | None = None
    separate_by: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()

    def bind(self, sql: str, df: DataFrame) -> str:
        """Rewrite `sql` to use this scope's date and exclude hidden columns from wildcards."""

        def replace_match(match: re.Match) -> str:
            if match["today"] and self.today:
                return f"DATE '{self.today.isoformat()}'"
            if match["all_columns"] and (
                hidden := [name for name in self.hidden if name in df.columns]
            ):
                return f"{match[0]} EXCEPT ({', '.join(map(quoted, hidden))})"
            return match[0]

        return _SCOPED.sub(replace_match, sql)


def add_fields(
    df: DataFrame, fields: Iterable[Field], scope: Scope = Scope()
) -> DataFrame:
    """Apply `fields` in order, so that later fields can reference earlier ones.

    A field whose name matches an existing column (case-insensitively) replaces it in place. Each field gets its own
    projection, because Spark evaluates generators first within a projection. Spark collapses projections where safe.
    """
    # Consecutive peer fields compute their statistics from the same base DataFrame, not from each other's joins.
    base_df, added_cols = df, []
    for field_spec in fields:
        if any(map(field_spec.may_use, added_cols)):
            base_df, added_cols = df, []
        extended_df, value = _evaluate(field_spec, df, base_df, scope)
        temp_cols = (
            extended_df.columns[len(df.columns) :] if extended_df is not df else ()
        )
        df = extended_df.withColumn(field_spec.name, value).drop(*temp_cols)
        base_df, added_cols = (
            (base_df, [*added_cols, field_spec.name]) if field_spec.peers else (df, [])
        )
    return df


def filter_rows(df: DataFrame, predicate: str, scope: Scope = Scope()) -> DataFrame:
    """Keep the rows where the predicate is true, dropping those where it is false or null."""
    if not isinstance(predicate, str) or not predicate.strip():
        raise DeclarationError("a filter needs a predicate")
    predicate = scope.bind(predicate, df)
    if may_reference(predicate, "select"):
        return _query(df, scope, "*", predicate)
    return df.filter(predicate)


def _evaluate(
    field_spec: Field, df: DataFrame, base_df: DataFrame, scope: Scope
) -> tuple[DataFrame, Column]:
    """Return `df` with any temporary column the field needs, and the expression for the field's value."""
    sql = scope.bind(field_spec.expression, df)
    temp_col = temp_column_name("field")
    if field_spec.aggregate_within:
        group_cols = [*scope.separate_by, *field_spec.aggregate_within]
        return with_peer_aggregate(df, temp_col, expr(sql), group_cols, base_df), col(
            temp_col
        )
    if field_spec.rank_within:
        group_cols = [*scope.separate_by, *field_spec.rank_within]
        return with_peer_rank(df, temp_col, expr(sql), group_cols, base_df), col(
            temp_col
        )
    if may_reference(sql, "select"):
        return _query(df, scope, f"*, ({sql}\n) AS {temp_col}", "true"), col(temp_col)
    return df, expr(sql)


def _query(df: DataFrame, scope: Scope, select_list: str, predicate: str) -> DataFrame:
    """Query `df` with the other datasets exposed as CTEs, leaving the session's views unchanged."""
    referenced = [
        name
        for name in scope.datasets
        if may_reference(f"{select_list} {predicate}", name)
    ]
    dfs = {f"dataset_{i}": scope.datasets[name] for i, name in enumerate(referenced)}
    ctes = ", ".join(
        f"{_escape_braces(quoted(n))} AS (TABLE {{{placeholder}}})"
        for n, placeholder in zip(referenced, dfs)
    )
    return df.sparkSession.sql(
        f"""{f"WITH {ctes}" if ctes else ""}
        SELECT {_escape_braces(select_list)}
        FROM {{rows}} AS {_escape_braces(quoted(scope.name))}
        WHERE {_escape_braces(predicate)}""",
        rows=df,
        **dfs,
    )


def _escape_braces(text: str) -> str:
    """Escape braces so that `spark.sql` does not treat them as DataFrame placeholders."""
    return text.replace("{", "{{").replace("}", "}}")
