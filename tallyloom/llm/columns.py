"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once. Spark re-evaluates each reference in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def nest_input_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unnest_input_columns(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Undo ``nest_input_columns``. ``added_cols`` replace same-named columns or are appended."""
    names = rows.schema["row"].dataType.names
    input_cols = {name.lower(): col("row")[name].alias(name) for name in names}
    return rows.select(
        *(input_cols | {name: col(name) for name in added_cols}).values()
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a column. The struct is computed once per row."""
    nested = nest_input_columns(rows, record=struct_col)
    return unnest_input_columns(
        nested.select("row", "record.*"), *nested.schema["record"].dataType.names
    )
