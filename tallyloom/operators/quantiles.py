"""Exact and approximate quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tallyloom.functions.bands import Bands
from tallyloom.operators.ordering import running_totals
from tallyloom.operators.reshape import unpivot_measures

LOWER_QUARTILE = Fraction(1, 4)
MEDIAN = Fraction(1, 2)
UPPER_QUARTILE = Fraction(3, 4)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one column per named quantile, interpolated at sorted position ``q * (n - 1)``.

    Nulls are ignored, and all-null groups are omitted. Spark's ``percentile`` holds all values of
    a group in one task's memory. To avoid that, this counts each distinct value and computes
    cumulative counts across partitions. It then searches only the partitions that contain a value
    needed for interpolation.
    """

    def partition_filter(
        start_count: Column, end_count: Column, total: Column
    ) -> Column:
        def overlaps_quantile(q: Fraction) -> Column:
            scaled_pos = (total - 1) * q.numerator
            return ((start_count - 1) * q.denominator < scaled_pos) & (
                scaled_pos < end_count * q.denominator
            )

        return reduce(or_, map(overlaps_quantile, quantiles.values()))

    non_null_df = df.filter(col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(
        *group_cols, col(value_col).cast("double").alias("_value")
    ).count()
    cumulative_df = running_totals(
        counts_df, {"_reached": "count"}, ["_value"], group_cols, partition_filter
    )
    return cumulative_df.groupBy(*group_cols).agg(
        *[_interpolate(q).alias(name) for name, q in quantiles.items()]
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[Fraction]
) -> dict[str, tuple[float | None, ...]]:
    """Compute exact quantiles per column in one pass, using ``None`` if a column has no values."""
    named_quantiles = {f"q{i}": q for i, q in enumerate(quantiles)}
    quantiles_df = exact_quantiles(
        unpivot_measures(df, columns), "value", named_quantiles, ["measure"]
    )
    results = {
        row.measure: tuple(row[name] for name in named_quantiles)
        for row in quantiles_df.collect()
    }
    return {column: results.get(column, (None,) * len(quantiles)) for column in columns}


def quantile_bands(
    df: DataFrame, columns: Sequence[str], labels: Sequence[str]
) -> dict[str, Bands]:
    """Build equal-frequency bands for each column. Tied values always fall in the same band."""
    quantiles = [Fraction(i, len(labels)) for i in range(1, len(labels))]
    return {
        column: Bands((float("-inf"), *(edge or 0.0 for edge in edges)), tuple(labels))
        for column, edges in column_quantiles(df, columns, quantiles).items()
    }


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    group_col: str,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles with fixed-size sketches, per group and overall (under a null key).

    Returns one row per group and ``quantile_name`` with the exact ``value_count``. Every estimate
    is an actual value from the group.
    """
    probabilities = [float(q) for q in quantiles.values()]
    # Merging sketches can increase the error, so use a higher accuracy than rank_error requires.
    estimates = percentile_approx(value_col, probabilities, round(4 / rank_error))
    rollup_df = df.rollup(group_col).agg(
        count(value_col).alias("value_count"), estimates.alias("_found")
    )
    quantile_map = map_from_arrays(lit(list(quantiles)), "_found")
    return rollup_df.select(
        group_col,
        "value_count",
        explode(quantile_map).alias("quantile_name", value_col),
    )


def _interpolate(q: Fraction) -> Column:
    """Build an aggregate expression that interpolates quantile ``q`` from cumulative counts.

    The position uses integer arithmetic to avoid floating-point error, so 1/3 of 3 is exactly 1.
    """
    if not 0 <= q <= 1:
        raise ValueError(f"quantile {q} is outside 0..1")
    scaled_pos = (col("_reached_total") - 1) * q.numerator
    scaled_count = col("_reached") * q.denominator
    lower = F.min(when(scaled_count > scaled_pos, col("_value")))
    upper = F.min(when(scaled_count >= scaled_pos + q.denominator, col("_value")))
    weight = F.max(scaled_pos % q.denominator) / q.denominator
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)
