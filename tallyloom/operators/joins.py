"""Joins that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from tallyloom.functions.arrays import integer_array
from tallyloom.operators.partitioning import fits_broadcast

HOT_KEY_ROWS = 200_000

# Any key outside the top 256 has under 1/256 of the rows, which adaptive query execution can split.
_MAX_HOT_KEYS = 256
_HOT_KEY_SAMPLE_ROWS = 200
_MIN_SALTS_PER_HOT_KEY = 8
_SALT = "_salt"
_GROUP = "_group"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts a lookup table under the session's broadcast threshold. Otherwise, keys with
    roughly ``hot_key_rows`` rows or more are salted: the number of salts scales with each key's row
    count, and only those keys' lookup rows are replicated. The result always matches an unsalted
    join. If ``df`` is expensive to compute, such as after another join, pass a cheaper DataFrame
    with the same keys as ``keys_of`` for hot key detection.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)

    key_hash = xxhash64(
        *[col(key).try_cast(df.schema[key].dataType) for key in join_keys]
    )
    salt_counts = _estimate_salt_counts(
        df if keys_of is None else keys_of, key_hash, hot_key_rows
    )
    if not salt_counts:
        return df.join(lookup_df, join_keys, how)

    salt_count_map = map_from_arrays(
        integer_array(salt_counts), integer_array(salt_counts.values())
    )
    num_salts = when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
    # Unlike a random salt, this is deterministic across task retries. Adding the
    # partition ID spreads even exact duplicates across salts.
    hash_cols = [
        f"`{f.name}`"
        for f in df.schema
        if isinstance(f.dataType, NumericType | StringType)
    ]
    salt_hash = F.hash(*join_keys, *hash_cols).cast("bigint") + spark_partition_id()
    salted_df = df.withColumn(_SALT, pmod(salt_hash, num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add group statistics to each row using a null-safe join on the grouping columns."""
    if not by:
        return df.withColumns(
            {name: stats_df.select(name).scalar() for name in stats_df.columns}
        )
    group_key = struct(*by)
    keyed_stats_df = stats_df.withColumn(_GROUP, group_key).drop(*by)
    return lookup_join(
        df.withColumn(_GROUP, group_key), keyed_stats_df, _GROUP, "inner"
    ).drop(_GROUP)


def find_childless_parents(
    parent_df: DataFrame, child_df: DataFrame, join_key: str
) -> DataFrame:
    """Return parent rows with no matching child, deduplicating child keys before the anti join."""
    return parent_df.join(child_df.select(join_key).distinct(), join_key, "left_anti")


def keep_top_groups(df: DataFrame, group_col: str, n: int) -> DataFrame:
    """Filter to the ``n`` most frequent non-null values of ``group_col``, breaking ties by value."""
    counts_df = df.filter(col(group_col).isNotNull()).groupBy(group_col).count()
    top_groups = counts_df.orderBy(desc("count"), group_col).limit(n).collect()
    return df.filter(col(group_col).isin([group[group_col] for group in top_groups]))


def _estimate_salt_counts(
    df: DataFrame, key_hash: Column, hot_key_rows: int
) -> dict[int, int]:
    """Estimate the salt count per hot key hash from a sample. A missed key only affects speed."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / hot_key_rows)
    sample_threshold = hot_key_rows * fraction
    counts_df = (
        df.select(key_hash.alias("value"))
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
    )
    hot_keys_df = counts_df.filter(col("count") >= sample_threshold).orderBy(
        desc("count")
    )
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {
        hot_key_hash: min(
            max_salts, math.ceil(_MIN_SALTS_PER_HOT_KEY * count / sample_threshold)
        )
        for hot_key_hash, count in hot_keys_df.limit(_MAX_HOT_KEYS).collect()
    }
