"""Table-level statistics: profiles, summaries, correlations and trend lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyloom.operators.quantiles import (
    LOWER_QUARTILE,
    MEDIAN,
    UPPER_QUARTILE,
    exact_quantiles,
)


def profile_columns(df: DataFrame, distinct: bool = False) -> DataFrame:
    """Return one row per column with its position, type, row count and null count, in one scan.

    If ``distinct`` is true, also include the exact count of distinct non-null values.
    """
    profiles = []
    for position, field in enumerate(df.schema, start=1):
        column = col(f"`{field.name}`")
        metrics = [
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
        ]
        if distinct:
            metrics.append(count_distinct(column).alias("distinct_count"))
        profiles.append(struct(*metrics))
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per measure.

    Expects ``(measure, value)`` rows. Every listed measure gets a row, with a count of 0 if it has
    no values.
    """
    stats_df = df.groupBy("measure").agg(
        count("value").alias("value_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = {"q25": LOWER_QUARTILE, "q50": MEDIAN, "q75": UPPER_QUARTILE}
    measures_df = _create_single_row_df(df).select(
        explode(lit(list(measures))).alias("measure")
    )
    return (
        measures_df.join(stats_df, "measure", "left")
        .join(exact_quantiles(df, "value", quartiles, ["measure"]), "measure", "left")
        .fillna(0, ["value_count"])
        .select(*stats_df.drop("max_value").columns, *quartiles, "max_value")
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, dropping nulls pairwise.

    The correlation is null if either column is constant over the remaining rows. Only the upper
    triangle of the matrix is aggregated, then mirrored.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    points = [
        struct(
            lit(pair_id).alias("pair"),
            col(a).cast("double").alias("x"),
            col(b).cast("double").alias("y"),
        )
        for pair_id, (a, b) in enumerate(pairs)
    ]
    pearson = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson))
    correlations_df = (
        df.select(inline(array(*points)))
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            when(_is_non_constant("x") & _is_non_constant("y"), clamped).alias(
                "correlation"
            ),
        )
    )
    cells = [
        struct(lit(pair_id).alias("pair"), lit(a).alias("a"), lit(b).alias("b"))
        for pair_id, pair in enumerate(pairs)
        for a, b in sorted({pair, pair[::-1]})
    ]
    is_valid_diagonal = (col("a") == col("b")) & col("correlation").isNotNull()
    matrix_df = (
        _create_single_row_df(df)
        .select(inline(array(*cells)))
        .join(correlations_df, "pair", "left")
    )
    return matrix_df.select(
        col("a").alias("measure_a"),
        col("b").alias("measure_b"),
        coalesce("pair_count", lit(0)).alias("pair_count"),
        when(is_valid_diagonal, 1.0).otherwise(col("correlation")).alias("correlation"),
    )


def with_linear_trend(
    df: DataFrame, x_col: str, y_col: str, fitted_col: str
) -> DataFrame:
    """Add the ``slope`` and ``intercept`` of the least-squares line and each row's fitted value.

    All three are null unless the complete rows have at least two distinct ``x_col`` values.
    """
    estimates = (
        when(_is_non_constant(x_col), agg_fn(y_col, x_col))
        for agg_fn in (regr_slope, regr_intercept)
    )
    coefficients = df.dropna(subset=[x_col, y_col]).agg(*estimates).first()
    slope, intercept = (lit(estimate).cast("double") for estimate in coefficients)
    return df.withColumns(
        {
            "slope": slope,
            "intercept": intercept,
            fitted_col: intercept + slope * col(x_col),
        }
    )


def _is_non_constant(column: str) -> Column:
    """Build an aggregate expression that checks for more than one distinct value.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.min(column) < F.max(column)


def _create_single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(0, 1, 1, 1)
