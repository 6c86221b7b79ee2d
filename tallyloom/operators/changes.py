"""Inserts, updates and deletes implemented as DataFrame transformations.

Nothing is modified in place. The caller writes the result, usually with ``Store.replace``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.operators.joins import lookup_join
from tallyloom.operators.reshape import conform_to_schema


class ChangeResult(NamedTuple):
    """The table after a change, and the rows that the change matched or inserted."""

    table: DataFrame
    affected: DataFrame


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 for an empty table. New keys start at this value plus 1."""
    return df.agg(coalesce(F.max(key), lit(0))).first()[0]


def get_min_matching_key(df: DataFrame, condition: Column, key: str) -> Column:
    """Return the minimum key among matching rows as a literal, which is null if none match."""
    min_key = df.filter(condition).agg(F.min(key)).first()[0]
    return lit(min_key).cast(df.schema[key].dataType)


def apply_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with defaults but preserving nulls."""
    unknown_cols = set(df.columns) - set(schema.names)
    if unknown_cols:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown_cols))}")

    def get_column_or_default(name: str) -> Column:
        return col(name) if name in df.columns else lit((defaults or {}).get(name))

    return conform_to_schema(
        df.select([get_column_or_default(name).alias(name) for name in schema.names]),
        schema,
    )


def insert_rows(target_df: DataFrame, source_df: DataFrame) -> ChangeResult:
    """Append rows to a table, filling missing columns with null."""
    inserted_df = apply_defaults(source_df, target_df.schema)
    return ChangeResult(target_df.unionByName(inserted_df), inserted_df)


def insert_with_lookup(
    target_df: DataFrame,
    source_df: DataFrame,
    parent_df: DataFrame,
    foreign_key: str,
    parent_name_col: str,
    parent_key: str,
) -> ChangeResult:
    """Insert rows after resolving the parent names in their ``foreign_key`` column to parent keys.

    Each name resolves to the smallest matching parent key. Rows with no match are skipped.
    """
    parents_by_name = parent_df.groupBy(col(parent_name_col).alias(foreign_key))
    resolved_df = lookup_join(
        source_df,
        parents_by_name.agg(F.min(parent_key).alias("_key")),
        foreign_key,
        "inner",
    )
    return insert_rows(
        target_df, resolved_df.withColumn(foreign_key, col("_key")).drop("_key")
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> ChangeResult:
    """Update all matching rows. Expressions are evaluated against the pre-update values."""
    updated_cols = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return ChangeResult(df.withColumns(updated_cols), df.filter(condition))


def update_first(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any], key: str
) -> ChangeResult:
    """Update the matching row with the smallest key."""
    return update_where(
        df, col(key) == get_min_matching_key(df, condition, key), assignments
    )


def update_from_aggregate(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    target_col: str,
    agg_expr: Column,
) -> DataFrame:
    """Set a parent column to an aggregate of its child rows, unless that is missing or null."""
    aggregated_df = child_df.groupBy(key).agg(agg_expr.alias("_computed"))
    joined_df = parent_df.join(aggregated_df, key, "left")
    return joined_df.withColumn(target_col, coalesce("_computed", target_col)).select(
        parent_df.columns
    )


def patch_by_key(
    target_df: DataFrame,
    patches_df: DataFrame,
    key: str,
    fields: Sequence[str],
    sequence_col: str,
    field_mask_col: str = "named_fields",
) -> DataFrame:
    """Apply partial updates in ``sequence_col`` order, ignoring patches for unknown keys.

    A patch sets only the fields listed in its ``field_mask_col`` array, and may set them to null.
    Patches are partially aggregated to the last write per field before the shuffle, so a key with
    millions of patches does not cause skew.
    """

    def get_last_write(field: str) -> Column:
        write_sequence = when(array_contains(field_mask_col, field), col(sequence_col))
        return max_by(struct(col(field).alias("value")), write_sequence).alias(
            f"_new_{field}"
        )

    def get_patched_value(field: str) -> Column:
        last_write = col(f"_new_{field}")
        return when(last_write.isNotNull(), last_write["value"]).otherwise(col(field))

    joined_df = target_df.join(
        patches_df.groupBy(key).agg(*map(get_last_write, fields)), key, "left"
    )
    return joined_df.withColumns(
        {field: get_patched_value(field) for field in fields}
    ).select(target_df.columns)


def delete_where(df: DataFrame, condition: Column) -> ChangeResult:
    """Delete matching rows. As in SQL, rows where the condition is null are retained."""
    return ChangeResult(
        df.filter(~coalesce(condition, lit(False))), df.filter(condition)
    )


def delete_first(df: DataFrame, condition: Column, key: str) -> ChangeResult:
    """Delete the matching row with the smallest key."""
    return delete_where(df, col(key) == get_min_matching_key(df, condition, key))


def delete_first_and_unlink(
    parent_df: DataFrame,
    child_df: DataFrame,
    condition: Column,
    key: str,
    foreign_key: str,
) -> tuple[ChangeResult, ChangeResult]:
    """Delete the matching parent with the smallest key and null its children's foreign key."""
    key_to_delete = get_min_matching_key(parent_df, condition, key)
    return (
        delete_where(parent_df, col(key) == key_to_delete),
        update_where(child_df, col(foreign_key) == key_to_delete, {foreign_key: None}),
    )
