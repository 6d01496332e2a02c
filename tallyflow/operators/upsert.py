"""Key-based upserts of source rows into a target DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr, struct, when
from pyspark.sql.types import StructType

from tallyflow.errors import DeclarationError
from tallyflow.functions.names import to_name_tuple, column, temp_column_name
from tallyflow.operators.columns import merge_schemas, conform, resolve_names
from tallyflow.operators.joins import join_on

# Optional source column for partial updates: the lower-case names of the columns that a row does not supply.
UNSUPPLIED = "_tallyflow_unsupplied"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging source rows into a target.

    keys: one or more columns that must all be equal for rows to match.
    null_safe: whether null keys match. If false, a row with a null in its key never matches and is inserted.
    widen: whether to allow schema evolution. New columns are null in rows that are not updated, and
        columns missing from the source keep their target values.
    version_by: if given, a target row is replaced only by a source row that is greater in these columns.
    delete_when: an SQL predicate; a source row that satisfies it deletes its key instead of upserting it.
    """

    keys: tuple[str, ...]
    null_safe: bool = False
    widen: bool = False
    version_by: tuple[str, ...] = ()
    delete_when: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", to_name_tuple(self.keys))
        object.__setattr__(self, "version_by", to_name_tuple(self.version_by))
        if not self.keys:
            raise DeclarationError("a merge needs key columns")

    def is_deletion(self) -> Column:
        return expr(self.delete_when or "false").eqNullSafe(True)


def upsert(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    matched_keys: DataFrame | None = None,
) -> DataFrame:
    """Return `target` merged with `source`: matched rows are updated, new keys inserted, and other rows kept.

    `source` must have at most one row for each key that can match. Duplicate keys in `target` are preserved.
    If given, `matched_keys` holds the keys present on both sides and saves a pass over `target`.

    Uses a left join and an anti join instead of a full outer join, for which Spark cannot split partitions
    skewed by a hot key in the target.
    """
    schema = merge_schemas(target.schema, source.drop(UNSUPPLIED).schema, rule.widen)
    source_cols = {name.lower() for name in source.columns}
    metadata_fields = [source.schema[UNSUPPLIED]] if UNSUPPLIED in source_cols else []
    target, source = conform(target, schema), conform(
        source, StructType([*schema, *metadata_fields])
    )
    keys = resolve_names(target, rule.keys)
    update_cols = [
        name
        for name in schema.names
        if name.lower() in source_cols and name not in keys
    ]

    payload_col = temp_column_name("offer")
    delete_col = temp_column_name("deletes")
    payload = struct(
        *map(column, update_cols), *(field.name for field in metadata_fields)
    )
    changes_df = source.select(
        *map(column, keys),
        payload.alias(payload_col),
        rule.is_deletion().alias(delete_col),
    )
    should_apply = col(payload_col).isNotNull()
    if rule.version_by:
        version_cols = resolve_names(target, rule.version_by)
        source_version = struct(
            *(col(payload_col)[name].alias(name) for name in version_cols)
        )
        should_apply &= source_version > struct(*map(column, version_cols))

    def merge_column(name: str) -> Column:
        use_source = (
            should_apply & ~array_contains(col(payload_col)[UNSUPPLIED], name.lower())
            if metadata_fields
            else should_apply
        )
        return when(use_source, col(payload_col)[name]).otherwise(column(name))

    updated_df = (
        join_on(target, changes_df, keys, "left", rule.null_safe)
        .filter(~(should_apply & col(delete_col)))
        .withColumns({name: merge_column(name) for name in update_cols})
        .drop(payload_col, delete_col)
    )
    target_keys = (
        target.select(*map(column, keys)).distinct()
        if matched_keys is None
        else matched_keys.toDF(*keys)
    )
    inserted_df = join_on(
        source.filter(~rule.is_deletion()),
        target_keys,
        keys,
        "left_anti",
        rule.null_safe,
    )
    return updated_df.unionByName(inserted_df.drop(UNSUPPLIED))
