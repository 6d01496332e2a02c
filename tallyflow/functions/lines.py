"""Helpers for parsing raw delimited text in jobs that must never drop or merge lines, even malformed ones.

All regex quantifiers are possessive, so lines of any length are matched in linear time and constant stack space.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

_VALID_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^;"]*+)'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def strip_bom(line: Column) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return regexp_replace(line, r"^\x{FEFF}", "")


def is_well_quoted(line: Column) -> Column:
    """Check that each field either has no quotes or is fully quoted, with embedded quotes escaped by doubling."""
    return ~line.contains('"') | line.rlike(
        rf"^{_VALID_FIELD_PATTERN}(?:;{_VALID_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column, delimiter: str = ";") -> Column:
    """Split a line into fields, preserving quotes. An unterminated quoted field extends to the end of the line."""
    sep = rf"\x{{{ord(delimiter):x}}}"
    quote_aware = regexp_extract_all(
        concat(lit(delimiter), line), lit(f'{sep}((?:"[^"]*+"?+)*+[^{sep}]*+)')
    )
    return when(line.contains('"'), quote_aware).otherwise(
        split(line, re.escape(delimiter))
    )


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if the result is empty."""
    unquoted = replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
