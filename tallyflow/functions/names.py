"""Helpers for source column names, which may contain dots, spaces, backticks or mixed case."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as struct field access."""
    return col(quoted(name))


def to_name_tuple(names: str | Iterable[str] | None) -> tuple[str, ...]:
    """Normalize None, a single name or an iterable of names to a tuple."""
    if not names:
        return ()
    return (names,) if isinstance(names, str) else tuple(names)


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with existing columns."""
    return f"_{prefix}_{uuid4().hex[:8]}"


def any_null(names: Sequence[str]) -> Column:
    """Check whether any of the given columns is null."""
    return reduce(or_, (column(name).isNull() for name in names))


def may_reference(sql: str, identifier: str) -> bool:
    """Check whether `sql` may reference `identifier`. Matches inside string literals also count."""
    return (
        re.search(
            rf"(?<!\w){re.escape(identifier.replace('`', '``'))}(?!\w)",
            sql,
            re.IGNORECASE,
        )
        is not None
    )
