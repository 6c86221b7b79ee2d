"""Statistics for histograms, box plots and density curves.

All three functions take a long-format DataFrame with a double ``value`` column and ignore nulls.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tallyloom.operators.joins import join_group_stats
from tallyloom.operators.quantiles import (
    LOWER_QUARTILE,
    MEDIAN,
    UPPER_QUARTILE,
    exact_quantiles,
)
from tallyloom.workspace import materialize

_FENCE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-12


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram over the value range of each ``measure`` in ``bins``.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are
    returned. A constant measure uses a range of width 1 centered on its value.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    num_bins = map_from_arrays(lit(list(bins)), lit(list(bins.values())))[
        col("measure")
    ]
    width = (high - low) / num_bins

    def get_edge(bin_index: Column) -> Column:
        return when(bin_index == num_bins, high).otherwise(low + bin_index * width)

    df = df.filter(value.isNotNull() & col("measure").isin(list(bins)))
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges_df = df.groupBy("measure").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    # Rounding can leave the bin off by one near an edge, so correct it against the output edges.
    raw_bin = floor((value - low) / width)
    corrected_bin = when(value < get_edge(raw_bin), raw_bin - 1).when(
        value >= get_edge(raw_bin + 1), raw_bin + 1
    )
    bin_no = (
        least(corrected_bin.otherwise(raw_bin), num_bins - 1)
        .cast("int")
        .alias("bin_no")
    )
    # The broadcast and collect_list stay small: one range per measure and one map entry per bin.
    bin_counts_df = (
        df.join(broadcast(ranges_df), "measure")
        .groupBy("measure", "low", "high", bin_no)
        .count()
        .groupBy("measure", "low", "high")
        .agg(
            map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
    )
    bin_index = col("bin_no")
    count = coalesce(try_element_at("counts", bin_index), lit(0))
    return bin_counts_df.withColumn(
        "bin_no", explode(sequence(lit(0), num_bins - 1))
    ).select(
        "measure",
        "bin_no",
        get_edge(bin_index).alias("lower_edge"),
        get_edge(bin_index + 1).alias("upper_edge"),
        count.alias("value_count"),
        (count / (width * col("total"))).alias("density"),
    )


def box_stats(
    df: DataFrame, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each group.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` times the IQR of the box.
    """
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = {"q1": LOWER_QUARTILE, "median": MEDIAN, "q3": UPPER_QUARTILE}
    df = df.filter(value.isNotNull()).select(*by, "value")
    quartiles_df = materialize(exact_quantiles(df, "value", quartiles, by))
    fence_offset = iqr_multiplier * (q3 - q1)
    is_inlier = value.between(
        q1 - fence_offset - _FENCE_TOLERANCE, q3 + fence_offset + _FENCE_TOLERANCE
    )
    return (
        join_group_stats(df, quartiles_df, by)
        .groupBy(*by, *quartiles)
        .agg(
            F.count("*").alias("value_count"),
            least(q1, F.min(when(is_inlier, value))).alias("whisker_low"),
            greatest(q3, F.max(when(is_inlier, value))).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
        .select(
            *by,
            "value_count",
            *quartiles,
            "whisker_low",
            "whisker_high",
            "outlier_count",
        )
    )


def kernel_density(
    df: DataFrame,
    by: Sequence[str],
    num_points: int,
    range_margin: float = 0.0,
    bandwidth_margin: float = 0.0,
) -> DataFrame:
    """Compute a Gaussian KDE per group on an evenly spaced grid, using Scott's rule for bandwidth.

    The grid extends past the minimum and maximum by ``range_margin`` times the value range plus
    ``bandwidth_margin`` times the bandwidth. Groups with fewer than two distinct values are omitted.
    Each distinct value is evaluated once and weighted by its frequency.
    """
    value = col("value")
    bandwidth = col("bandwidth")
    df = df.filter(value.isNotNull())
    scott_bandwidth = stddev_samp(value) * F.pow(F.count("*"), -0.2)
    margin = (
        range_margin * (F.max(value) - F.min(value))
        + bandwidth_margin * scott_bandwidth
    )
    kde_params_df = df.groupBy(*by).agg(
        when(F.min(value) < F.max(value), scott_bandwidth).alias("bandwidth"),
        (F.min(value) - margin).alias("first_x"),
        (F.max(value) + margin).alias("last_x"),
    )
    kde_params_df = materialize(kde_params_df.filter(bandwidth > 0))
    step = (col("last_x") - col("first_x")) / (num_points - 1)
    distance = (col("x") - value) / bandwidth
    kernel_mean = F.sum(col("count") * exp(-distance * distance / 2)) / F.sum("count")
    density = kernel_mean / (bandwidth * math.sqrt(2 * math.pi))
    return (
        join_group_stats(df.groupBy(*by, "value").count(), kde_params_df, by)
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", col("first_x") + col("point_no") * step)
        .groupBy(*by, "point_no", "x", "bandwidth")
        .agg(when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )
