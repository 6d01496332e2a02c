"""Schema validation and alignment helpers. None of them reads any data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tallyflow.errors import SchemaError
from tallyflow.functions.names import to_name_tuple, column

# Maps each numeric type to the types that can be losslessly widened to it.
_NARROWER_TYPES = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


def require_columns(
    df: DataFrame, required: Iterable[str], source_name: str = "the input"
) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing all missing required columns. Matching is case-sensitive."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(f"{source_name} lacks the columns {', '.join(missing)}")
    return df


def resolve_names(df: DataFrame, names: str | Iterable[str]) -> list[str]:
    """Resolve `names` to the column names of `df`, matching case-insensitively as Spark does."""
    canonical_names = {name.lower(): name for name in df.columns}
    resolved = list(
        dict.fromkeys(
            canonical_names.get(name.lower(), name) for name in to_name_tuple(names)
        )
    )
    require_columns(df, resolved)
    return resolved


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to the column order, names and types of `schema`, filling missing columns with null."""
    existing_cols = {name.lower() for name in df.columns}
    values = [
        column(field.name) if field.name.lower() in existing_cols else lit(None)
        for field in schema
    ]
    fields = schema.toNullable()
    return df.select(
        *(value.cast(f.dataType).alias(f.name) for value, f in zip(values, fields))
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null.

    Spark re-analyses the plan on every union, so a balanced tree is much faster than a chain for many inputs.
    """
    if len(dfs) < 2:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def merge_schemas(
    existing: StructType,
    incoming: StructType,
    allow_evolution: bool = False,
    source_name: str = "",
) -> StructType:
    """Return the table schema that results from writing rows with the `incoming` schema.

    Shared columns must be compatible with the existing type. New or missing columns require `allow_evolution`.
    """
    old_fields = {field.name.lower(): field for field in existing}
    new_fields = {field.name.lower(): field for field in incoming}
    added = [field for name, field in new_fields.items() if name not in old_fields]
    errors = [
        f"{field.name} is {new_fields[name].dataType.simpleString()} instead of {field.dataType.simpleString()}"
        for name, field in old_fields.items()
        if name in new_fields and not _is_compatible_type(new_fields[name], field)
    ]
    if not allow_evolution:
        errors += [
            f"{field.name} is missing"
            for name, field in old_fields.items()
            if name not in new_fields
        ]
        errors += [f"{field.name} is new" for field in added]
    if errors:
        raise SchemaError(
            f"the columns{f' of {source_name}' if source_name else ''} do not fit the table: {'; '.join(errors)}"
        )
    return StructType([*existing, *added]).toNullable()


def _is_compatible_type(incoming: StructField, existing: StructField) -> bool:
    source_type = incoming.dataType.simpleString()
    target_type = existing.dataType.simpleString()
    return source_type in (target_type, "void", *_NARROWER_TYPES.get(target_type, ()))
