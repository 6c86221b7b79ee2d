"""Array expressions for labels and scores."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    get,
    lit,
    split,
    when,
)


def argmax(scores: Column) -> Column:
    """Return the 0-based index of the first occurrence of the maximum."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def class_index(label: Column, classes: Sequence[str]) -> Column:
    """Return the 0-based index of a label in ``classes``, or null for an unknown label."""
    position = array_position(lit(list(classes)), label)
    return when(position > 0, position - 1).cast("int")


def class_name(index: Column, classes: Sequence[str]) -> Column:
    """Return the label at a 0-based index of ``classes``."""
    return get(lit(list(classes)), index.cast("int"))


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode a 0-based ``index`` as an array of ``size`` doubles; null stays null."""
    indicators = [(index == position).cast("double") for position in range(size)]
    return when(index.isNotNull(), array(*indicators))


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant array, sent to Spark as a single string literal regardless of its size."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
