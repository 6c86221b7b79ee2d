"""Expressions for parsing, rounding and clipping numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, rint, sqrt, try_divide, when

_DECIMAL_NUMERAL = r"^ *[+-]?(\d+(\.\d*)?|\.\d+) *\z"


def to_number(text: Column) -> Column:
    """Parse a plain decimal as a double, ignoring surrounding spaces; otherwise return null."""
    return when(text.rlike(_DECIMAL_NUMERAL), text.try_cast("double"))


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null, since Spark would otherwise treat them as numbers."""
    return when(F.abs(value) < float("inf"), value)


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round the scaled double with ties to even, as NumPy and pandas do."""
    return rint(value * 10**places) / 10**places


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round the scaled double with ties away from zero, as SQL databases do."""
    return F.round(value * 10**places) / 10**places


def exact_ratio(total: Column, count: Column, places: int) -> Column:
    """Compute ``total / count`` as a decimal, rounding ties away from zero; null if ``count`` is 0.

    Spark's ``avg`` of a decimal keeps only four extra digits, so rounding it again can be off by
    one in the last place. This quotient keeps sixteen digits before it is rounded.
    """
    return F.round(try_divide(total.cast("decimal(26,4)"), count), places)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``; null stays null."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def stddev_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation of small integers from sums; null if ``count < 2``."""
    count, total, sum_squares = (
        column.cast("double") for column in (count, total, sum_squares)
    )
    variance_numerator = greatest(count * sum_squares - total * total, lit(0.0))
    return when(count > 1, sqrt(variance_numerator / (count * (count - 1))))
