"""Row numbers, ranks and running totals without shuffling a table or group into one partition.

A window function sorts each group in a single task. These operators use range partitioning instead,
so a large group spans many partitions. Results are computed within each partition and offset by
the totals of the preceding partitions. The partitioned rows are materialized to shared storage
between these steps, so executor loss cannot change row numbers that were already assigned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyloom.functions.arrays import integer_array
from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.joins import join_group_stats
from tallyloom.workspace import materialize

Order = Sequence[Column | str]

_PARTITION = "_part"
_INDEX = "_index"
_BLOCK = "_block"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1
_SALTS_PER_GROUP = 256


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Order = (),
    by: Sequence[str] = (),
    start: int = 1,
    size: str | None = None,
) -> DataFrame:
    """Assign consecutive row numbers within each ``by`` group, beginning at ``start``.

    End ``order_by`` with a unique column to break ties and let equal values span partitions.
    Without ``order_by`` and ``by``, rows are numbered in their current order with no shuffle.
    ``size`` names an optional output column for the group's row count.
    """
    indexed_df = _with_offsets(_place(df, [*by, *order_by]), {"rows": lit(1)}, by)
    new_cols = [(col("_before_rows") + col(_INDEX) + start).alias(output_col)]
    if size:
        new_cols.append(col("_total_rows").alias(size))
    return indexed_df.select(*_quoted_columns(df), *new_cols)


def with_provisional_keys(df: DataFrame, output_col: str) -> DataFrame:
    """Add unique, non-consecutive keys without a shuffle. They are stable only once written."""
    return df.withColumn(output_col, monotonically_increasing_id())


def compact_keys(stored_df: DataFrame, key: str) -> DataFrame:
    """Renumber an entire table's provisional keys from 1 to n without a shuffle.

    For a table that is written anyway, this avoids the extra materialization in ``number_rows``.
    The input is read twice and must return the same keys both times, as a file scan does.
    """
    position_cols = {
        _PARTITION: shiftright(key, _INDEX_BITS),
        _INDEX: col(key).bitwiseAND(_INDEX_MASK),
    }
    indexed_df = _with_offsets(
        stored_df.withColumns(position_cols), {"rows": lit(1)}, by=()
    )
    return indexed_df.withColumn(key, col("_before_rows") + col(_INDEX) + 1).select(
        _quoted_columns(stored_df)
    )


def running_totals(
    df: DataFrame,
    sum_cols: Mapping[str, str],
    order_by: Order,
    by: Sequence[str] = (),
    needed: Callable[[Column, Column, Column], Column] | None = None,
) -> DataFrame:
    """Compute running sums of integer columns within each ``by`` group, including the current row.

    ``sum_cols`` maps each output column to the input column it sums. A second output column with a
    ``_total`` suffix holds the group total.

    ``needed`` is an optional predicate that prunes blocks (a group's rows within one partition)
    before the second shuffle. For the first entry in ``sum_cols``, it receives the running sum
    before and after the block and the group total, and returns whether to keep the block.
    """
    weights = {name: col(input_col) for name, input_col in sum_cols.items()}
    indexed_df = _with_offsets(_place(df, [*by, *order_by]), weights, by)
    if needed:
        first_col = next(iter(sum_cols))
        offset, block_sum, total = (
            col(f"_{prefix}_{first_col}") for prefix in ("before", "sum", "total")
        )
        indexed_df = indexed_df.filter(needed(offset, offset + block_sum, total))
    return indexed_df.select(*_quoted_columns(df), *_running_sums(weights, _INDEX))


def running_totals_descending(
    df: DataFrame, sum_cols: Mapping[str, str], score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``running_totals`` by descending ``score_col`` in one shuffle instead of two.

    Scores must be numeric, non-null and unique within each group. Rows are bucketed by score
    quantile, so partitioning needs no sort. The splits affect only load balancing, not the sums.
    """
    df = materialize(df)
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = df.approxQuantile(
        score_col, [i / num_buckets for i in range(num_buckets)], 0.1 / num_buckets
    )
    # Bucketizer needs at least one finite split, and an empty DataFrame has no quantiles.
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketizer = Bucketizer(
        splits=splits, inputCol=score_col, outputCol=_PARTITION, handleInvalid="keep"
    )
    position_cols = {
        _PARTITION: (len(splits) - col(_PARTITION)).cast("int"),
        _INDEX: lit(0),
    }
    weights = {name: col(input_col) for name, input_col in sum_cols.items()}
    bucketed_df = _with_offsets(
        bucketizer.transform(df).withColumns(position_cols), weights, by
    )
    return bucketed_df.select(
        *_quoted_columns(df), *_running_sums(weights, desc(score_col))
    )


def rank_descending(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Compute SQL ``RANK`` by descending score, nulls last. Ties share a rank, followed by a gap.

    Only distinct scores are sorted. Their ranks are then joined back to the rows.
    """
    df = materialize(df)
    score_counts_df = df.groupBy(score_col).agg(count("*").alias("_tied"))
    cumulative_df = running_totals(
        score_counts_df, {"_reached": "_tied"}, [desc_nulls_last(score_col)]
    )
    ranks_df = cumulative_df.select(
        score_col, (col("_reached") - col("_tied") + 1).alias(output_col)
    )
    return join_group_stats(df, ranks_df, [score_col])


def top_k(
    df: DataFrame, order_by: Order, k: int, position_col: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows with their 1-based position. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(position_col), "*")


def top_k_with_ties(df: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest non-null scores, plus any rows tied at the cutoff."""
    top_scores_df = df.select(score_col).orderBy(desc_nulls_last(score_col)).limit(k)
    return df.filter(col(score_col) >= top_scores_df.agg(F.min(score_col)).scalar())


def first_n_per_group(
    df: DataFrame, by: Sequence[str], key: str, n: int, position_col: str = "position"
) -> DataFrame:
    """Return the ``n`` rows with the smallest unique ``key`` in each group, numbered from 1.

    A first pass salts each group and keeps ``n`` rows per salt, so the final sort processes a
    bounded number of rows regardless of group size.
    """
    salt = pmod(xxhash64(key), lit(_SALTS_PER_GROUP))
    for partition_cols in ([*by, salt], by):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(key)
        )
        df = df.withColumn(position_col, row_number).filter(col(position_col) <= n)
    return df


def _place(df: DataFrame, order_by: Order) -> DataFrame:
    """Add each row's partition ID and 0-based index within it, materialized to keep them stable."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return materialize(
        df.withColumns({_PARTITION: spark_partition_id(), _INDEX: index})
    )


def _with_offsets(
    indexed_df: DataFrame, weights: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Add each weight's sum over the group's preceding partitions and over the entire group.

    A block is the part of a group within one partition, so joining on blocks avoids hot keys. In
    the result, each row's index is relative to the start of its block.
    """
    sum_exprs = [
        sum_or_zero(weight).alias(f"_sum_{name}") for name, weight in weights.items()
    ]
    blocks_df = indexed_df.groupBy(_PARTITION, *by).agg(
        F.min(_INDEX).alias("_start"), *sum_exprs
    )
    if not by:
        return indexed_df.withColumns(
            {_BLOCK: col(_PARTITION), **_constant_offsets(blocks_df, weights)}
        )

    group_window = Window.partitionBy(*by)
    block_key = struct(_PARTITION, *by).alias(_BLOCK)
    offsets = []
    for name in weights:
        block_sum = col(f"_sum_{name}")
        offsets.append(block_sum)
        offsets.append(
            (F.sum(block_sum).over(group_window.orderBy(_PARTITION)) - block_sum).alias(
                f"_before_{name}"
            )
        )
        offsets.append(F.sum(block_sum).over(group_window).alias(f"_total_{name}"))
    joined_df = indexed_df.select("*", block_key).join(
        blocks_df.select(block_key, "_start", *offsets), _BLOCK
    )
    return joined_df.withColumn(_INDEX, col(_INDEX) - col("_start"))


def _running_sums(
    weights: Mapping[str, Column], order_by: Column | str
) -> list[Column]:
    """Build each weight's running sum and group total from the ``_with_offsets`` columns."""
    block_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_exprs = []
    for name, weight in weights.items():
        block_running_sum = coalesce(F.sum(weight).over(block_window), lit(0))
        sum_exprs.append((col(f"_before_{name}") + block_running_sum).alias(name))
        sum_exprs.append(col(f"_total_{name}").alias(f"{name}_total"))
    return sum_exprs


def _constant_offsets(
    blocks_df: DataFrame, weights: Mapping[str, Column]
) -> dict[str, Column]:
    """Build literal offsets for ungrouped data, collecting one row per partition to avoid a join."""
    blocks_by_partition = {block[_PARTITION]: block for block in blocks_df.collect()}
    partition_ids = range(max(blocks_by_partition, default=0) + 1)
    partition_id = col(_PARTITION).cast("int")
    offsets = {}
    for name in weights:
        sums = [
            blocks_by_partition[i][f"_sum_{name}"] if i in blocks_by_partition else 0
            for i in partition_ids
        ]
        offsets[f"_sum_{name}"] = get(integer_array(sums), partition_id)
        offsets[f"_before_{name}"] = get(
            integer_array(accumulate(sums, initial=0)), partition_id
        )
        offsets[f"_total_{name}"] = lit(sum(sums)).cast("bigint")
    return offsets


def _quoted_columns(df: DataFrame) -> list[str]:
    return [f"`{column}`" for column in df.columns]
