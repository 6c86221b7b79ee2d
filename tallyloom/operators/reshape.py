"""Reshape DataFrames between nested, wide and long formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, explode, posexplode
from pyspark.sql.types import DataType, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. A missing column raises an error."""
    nullable_schema = schema.toNullable()
    return df.select(
        [col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in nullable_schema]
    )


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct columns into one column per field, e.g. ``size_width``."""

    def flatten_column(column: Column, name: str, data_type: DataType) -> list[Column]:
        if not isinstance(data_type, StructType):
            return [column.alias(name)]
        return [
            leaf
            for field in data_type
            for leaf in flatten_column(
                column[field.name], name + separator + field.name, field.dataType
            )
        ]

    column_groups = (
        flatten_column(col(f"`{field.name}`"), field.name, field.dataType)
        for field in df.schema
    )
    return df.select([leaf for columns in column_groups for leaf in columns])


def explode_struct_array(
    df: DataFrame,
    array_col: str,
    fields: Sequence[str],
    parent_cols: Sequence[Column | str] = (),
    position_col: str = "position",
) -> DataFrame:
    """Explode an array of structs into rows with a 1-based position and the selected fields.

    A null element produces a row of null fields; a null or empty array produces no rows. Fields
    are selected before exploding so the Parquet reader can prune the other nested columns.
    """
    pruned_array = arrays_zip(*[col(array_col)[field].alias(field) for field in fields])
    exploded_df = df.select(
        *parent_cols, posexplode(pruned_array).alias("_place", "_child")
    )
    parent_names = exploded_df.columns[:-2]
    return exploded_df.select(
        *parent_names, (col("_place") + 1).alias(position_col), "_child.*"
    )


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``measure`` (the column name) and ``value`` (a double)."""
    value_cols = [col(column).cast("double").alias(column) for column in columns]
    return df.select(*id_cols, *value_cols).unpivot(
        list(id_cols), list(columns), "measure", "value"
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Spark inlines a regular column's expression into every downstream filter on it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def drop_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns where the regex ``pattern`` matches the start of the name."""
    return df.drop(*[column for column in df.columns if re.match(pattern, column)])
