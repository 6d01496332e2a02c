"""Strict JSON parsing.

Spark's parsers stop after the first value, so two concatenated records would silently parse as just the first. To
detect trailing content, the input is parsed as the first element of an array whose second element must be a sentinel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tallyflow.functions.names import column

_END_SENTINEL = "tallyflow_end_of_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def json_object_sql(json_expr: str) -> str:
    """Build SQL that parses `json_expr` as a variant, yielding null unless it is exactly one complete JSON object."""
    return rf"""
        CASE WHEN {json_expr} RLIKE r'^\s*[{{]' THEN transform(
            array(try_parse_json(concat('[', {json_expr}, ',"{_END_SENTINEL}"]'))),
            marked -> if(
                try_variant_get(marked, '$[1]', 'string') = '{_END_SENTINEL}', variant_get(marked, '$[0]'), NULL
            )
        )[0] END"""


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse `json_col` into the struct `output_col`, yielding null unless it is one complete object matching `schema`.

    String fields with a non-string JSON value, such as a number, are set to null instead of being coerced by Spark.

    The parsed value is passed through `explode` as an optimization barrier. Otherwise Spark would re-parse the JSON
    for every field referenced by a downstream filter.
    """
    wrapped = concat(
        lit('{"items":['), column(json_col), lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{schema}, {_END_SENTINEL} boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    record, sentinel = (
        get(column(output_col)["items"], position) for position in (0, 1)
    )
    is_valid = column(output_col)["corrupt"].isNull() & sentinel[_END_SENTINEL]
    validated = _nullify_coerced_strings(
        record.dropFields(_END_SENTINEL), column(json_col), StructType.fromDDL(schema)
    )
    return df.withColumn(output_col, explode(array(parsed))).withColumn(
        output_col, explode(array(when(is_valid, validated)))
    )


def _nullify_coerced_strings(
    record: Column, json_text: Column, schema: StructType
) -> Column:
    """Nullify string fields coerced from other JSON types. Types are only checked if some value is unquoted."""
    variants = from_json(
        json_text,
        StructType([StructField(field.name, VariantType()) for field in schema]),
    )

    def nullify_if_coerced(field: StructField) -> Column:
        is_string = schema_of_variant(variants[field.name]) == "STRING"
        return (
            when(is_string, record[field.name])
            if field.dataType == StringType()
            else record[field.name]
        )

    validated = struct(
        *(nullify_if_coerced(field).alias(field.name) for field in schema)
    )
    return when(json_text.rlike(r':\s*+[^"]'), validated).otherwise(record)
