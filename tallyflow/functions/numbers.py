"""Parse numbers from raw strings. Invalid input yields null instead of raising an error.

Each format is validated with a regex before casting, because a cast alone also accepts tabs, 'NaN',
'1d' and hexadecimal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.names import quoted

_COUNT_PATTERN = "[0-9]{1,9}|[0-9]{1,3}([.][0-9]{3}){1,2}"
_DOUBLE_PATTERN = "[+-]?([0-9]++([.][0-9]*+)?|[.][0-9]++)([eE][+-]?[0-9]++)?"
_PLAIN_DECIMAL_PATTERN = "-?[0-9]{1,12}([.][0-9]{1,3})?"
_SPANISH_DECIMAL_PATTERN = "-?([0-9]{1,12}|[0-9]{1,3}([.][0-9]{3}){1,3})(,[0-9]{1,3})?"


def _when_matches_sql(pattern: str, expr: str, result_expr: str) -> str:
    return rf"CASE WHEN trim({expr}) RLIKE r'^({pattern})\z' THEN {result_expr} END"


def parse_count_sql(expr: str) -> str:
    """Build SQL to parse a count as bigint: one to nine digits, with optional thousands separators ('1.234')."""
    return _when_matches_sql(
        _COUNT_PATTERN, expr, f"CAST(replace({expr}, '.', '') AS BIGINT)"
    )


def parse_plain_decimal_sql(expr: str) -> str:
    """Build SQL to parse a decimal(15,3) with up to 12 integer and 3 fractional digits ('1234.5')."""
    return _when_matches_sql(
        _PLAIN_DECIMAL_PATTERN, expr, f"CAST({expr} AS DECIMAL(15, 3))"
    )


def parse_spanish_decimal_sql(expr: str) -> str:
    """Build SQL to parse a decimal(15,3) with up to 12 integer and 3 fractional digits ('1234,5' or '1.234,5')."""
    normalized_expr = f"replace(replace({expr}, '.', ''), ',', '.')"
    return _when_matches_sql(
        _SPANISH_DECIMAL_PATTERN, expr, f"CAST({normalized_expr} AS DECIMAL(15, 3))"
    )


def parse_count(col_name: str) -> Column:
    """Parse a string column as a population count; see `parse_count_sql`."""
    return F.expr(parse_count_sql(quoted(col_name)))


def parse_double(col_name: str) -> Column:
    """Parse a string column in decimal or scientific notation as a double. The decimal separator is a dot."""
    expr = quoted(col_name)
    return F.expr(_when_matches_sql(_DOUBLE_PATTERN, expr, f"CAST({expr} AS DOUBLE)"))
