"""Fields derived from the rows of the population files.

Each field list can be passed to `add_fields` for any dataset with the referenced columns. Regexes end in `\\z`
because `$` would also match before a trailing newline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.numbers import (
    parse_count_sql,
    parse_plain_decimal_sql,
    parse_spanish_decimal_sql,
)
from tallyflow.jobs.population import DOMAIN, RUN_DATE, SENIOR_AGE, WORKING_AGE
from tallyflow.operators.expressions import Field, Scope, add_fields
from tallyflow.sources.datasets import read_dataset

SIZE_CLASSES = (
    Field("Domain", f"'{DOMAIN}'"),
    Field("load_date", "current_date()"),
    Field("total", "replace(trim(total), '.', '')"),
    Field("people", r"CASE WHEN total RLIKE r'^[0-9]{1,9}\z' THEN bigint(total) END"),
    Field(
        "size_class",
        "CASE WHEN people IS NULL THEN 'unknown' WHEN people < 1000 THEN 'small' ELSE 'large' END",
    ),
    Field("domain", "Domain || '/' || size_class"),
)


def size_classes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add load metadata, strip thousands separators from `total`, and append the size class to `domain`."""
    df = add_fields(
        read_dataset(spark, data_dir, "population_rows"),
        SIZE_CLASSES,
        Scope(today=run_date),
    )
    return df.select("row_id", "total", "domain", "load_date", "people", "size_class")


def _split_code_and_name(column: str, prefix: str) -> tuple[Field, Field]:
    return (
        Field(f"{prefix}_code", f"regexp_substr(trim({column}), '^[0-9]++(?= )')"),
        Field(
            f"{prefix}_name",
            f"ltrim(substring(trim({column}), 1 + coalesce(length({prefix}_code), 0)))",
        ),
    )


PLACE_CODES = (
    *_split_code_and_name("provincia", "province"),
    *_split_code_and_name("municipio", "municipality"),
    Field("code_matches", "startswith(municipality_code, province_code)"),
)


def place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split place labels into code and name, and flag whether the municipality code starts with the province code."""
    df = add_fields(read_dataset(spark, data_dir, "population_rows"), PLACE_CODES)
    return df.select("row_id", *(field.name for field in PLACE_CODES))


_STRIP_DIACRITICS = r"regexp_replace(name_key, r'[\x{300}-\x{36F}]', '')"
_MOVE_ARTICLE_FIRST = (
    r"regexp_replace(name_key, r'(?s)^(.*), (el|la|los|las)\z', '$2 $1')"
)

# Each of the two regexes above is guarded by a cheap check, so most names skip it.
NAME_KEY = (
    Field("name_key", r"translate(lower(municipio), 'áéíóúüñç\u00A0', 'aeiouunc ')"),
    Field(
        "name_key",
        f"if(octet_length(name_key) > length(name_key), {_STRIP_DIACRITICS}, name_key)",
    ),
    Field("name_key", "rtrim(trim(LEADING '0123456789 ' FROM name_key))"),
    Field("name_key", f"if(contains(name_key, ', '), {_MOVE_ARTICLE_FIRST}, name_key)"),
    Field("name_key", "trim(regexp_replace(name_key, '[^a-z0-9]+', ' '))"),
    Field("name_key", "nullif(name_key, '')"),
)


def comparable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise municipality names into match keys, ignoring code, case, accents, punctuation and article position."""
    df = add_fields(read_dataset(spark, data_dir, "population_rows"), NAME_KEY)
    return df.select("row_id", "municipio", "name_key")


NOTATIONS = (
    Field("plain_value", parse_plain_decimal_sql("total")),
    Field("local_value", parse_spanish_decimal_sql("total")),
    Field(
        "status",
        """CASE WHEN coalesce(trim(total), '') = '' THEN 'missing'
                WHEN coalesce(plain_value, local_value) IS NULL THEN 'unreadable'
                WHEN local_value IS NULL THEN 'plain_only'
                WHEN plain_value IS NULL THEN 'local_only'
                WHEN plain_value = local_value THEN 'same'
                ELSE 'ambiguous' END""",
    ),
)


def totals_by_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each total in both plain and Spanish notation, and flag ambiguous values such as '1.234'."""
    df = add_fields(read_dataset(spark, data_dir, "population_rows"), NOTATIONS)
    return df.select("row_id", "total", "plain_value", "local_value", "status")


AGE_BOUNDS = (
    Field("label", "replace(lower(trim(edad)), ' a ', '-')"),
    Field(
        "bounds",
        r"CASE WHEN label RLIKE r'^[0-9]{1,3}(-[0-9]{1,3}|[+])?\z' THEN label END",
    ),
    Field("low", "int(substring_index(replace(bounds, '+', ''), '-', 1))"),
    Field(
        "high",
        "CASE WHEN NOT endswith(bounds, '+') THEN int(substring_index(bounds, '-', -1)) END",
    ),
    Field("age_from", "if(low > high, NULL, low)"),
    Field("age_to", "if(low > high, NULL, high)"),
    Field(
        "band",
        f"""CASE WHEN label = 'total' THEN 'all'
                 WHEN age_from IS NULL THEN 'unknown'
                 WHEN age_from >= {SENIOR_AGE} THEN 'senior'
                 WHEN age_to < {WORKING_AGE} THEN 'child'
                 WHEN age_from >= {WORKING_AGE} AND age_to < {SENIOR_AGE} THEN 'working'
                 ELSE 'mixed' END""",
    ),
)


def age_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse age labels such as '5-9', '5 a 9' or '85+' into numeric bounds and a broad age band."""
    df = add_fields(read_dataset(spark, data_dir, "population_ages"), AGE_BOUNDS)
    return df.select("row_id", "age_from", "age_to", "band")


_SHARE_PARTITION_KEYS = ("file_year", "provincia", "sexo")
PROVINCE_SHARES = (
    Field("people", parse_count_sql("total")),
    Field("size_rank", "people", rank_within=_SHARE_PARTITION_KEYS),
    Field("province_people", "sum(people)", aggregate_within=_SHARE_PARTITION_KEYS),
    Field("share", "try_divide(people, province_people)"),
    Field("size_rank", "int(size_rank)"),
)


def province_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's population share and rank within its file year, province and sex."""
    df = add_fields(read_dataset(spark, data_dir, "population_rows"), PROVINCE_SHARES)
    return df.select("row_id", "people", "province_people", "share", "size_rank")
