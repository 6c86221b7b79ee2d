"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Groups are placed largest first, each in the shard whose remaining capacity has the highest dot
product with its load (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). The few heavy
groups are placed first. The remaining capacity is divided among lanes (hash buckets holding a
bounded number of light groups), which are then packed in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    xxhash64,
)

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.llm.columns import (
    nest_input_columns,
    null_to_empty,
    unnest_input_columns,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import number_rows
from tallyloom.workspace import materialize

_LOADS = ("bytes", "tokens", "rows")
# A heavy group fills at least 1/256 of a shard, so each load dimension gives at most 256 per shard.
_HEAVY_PER_SHARD = 256
_LANE_GROUPS_PER_SHARD = 1024
_MAX_LANE_GROUPS = 1 << 20
_PARTS_PER_SHARD = 16


def measure_documents(
    docs_df: DataFrame, token_count: Column | None = None
) -> DataFrame:
    """Add the columns that ``assign_shards`` needs. Identical texts share a ``group``.

    ``size`` is the text's UTF-8 byte length plus one for a separator. ``n_tokens`` is
    ``token_count``, which defaults to the word count.
    """
    text = null_to_empty("text")
    word_count = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return docs_df.withColumns(
        {
            "group": xxhash64(text),
            "size": octet_length(text).cast("bigint") + 1,
            "n_tokens": (word_count if token_count is None else token_count).cast(
                "bigint"
            ),
        }
    )


def assign_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row number by ``doc_id`` within the shard), both zero-based.

    Rows in the same ``group`` share a shard, and null is treated as a regular group. A group is
    split only if it exceeds the target bytes per shard. Bytes (``size``) are the primary
    constraint; tokens (``n_tokens``) and rows are balanced as far as the groups allow. A null load
    counts as 0. Ties go to the lowest shard, and the result is independent of input partitioning.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    docs_df = materialize(
        nest_input_columns(
            df,
            doc_id=col("doc_id"),
            group=xxhash64("group"),
            bytes=coalesce("size", lit(0)),
            tokens=coalesce("n_tokens", lit(0)),
        ).withColumn("rows", lit(1))
    )
    totals = np.maximum(docs_df.agg(*_load_aggregates()).first(), 1)
    docs_df = _split_oversized(
        docs_df, totals[0] / n_shards, n_shards * _PARTS_PER_SHARD
    )
    groups_df = materialize(docs_df.groupBy("group").agg(*_load_aggregates()))

    capacity = totals / n_shards
    max_load_ratio = greatest(
        *[col(load) / limit for load, limit in zip(_LOADS, capacity.tolist())]
    )
    is_heavy = max_load_ratio * _HEAVY_PER_SHARD >= 1
    free_capacity = np.ones((n_shards, len(_LOADS)))
    heavy_df = materialize(
        _pack_lanes(
            groups_df.filter(is_heavy), 1, free_capacity, capacity, fill_up=False
        )
    )
    for shard, *loads in heavy_df.groupBy("shard").agg(*_load_aggregates()).collect():
        free_capacity[shard] = np.maximum(1 - loads / capacity, 0)
    n_lanes = math.ceil(
        totals[-1] / min(n_shards * _LANE_GROUPS_PER_SHARD, _MAX_LANE_GROUPS)
    )
    light_df = _pack_lanes(
        groups_df.filter(~is_heavy), n_lanes, free_capacity, capacity, fill_up=True
    )

    assignments_df = materialize(
        heavy_df.unionByName(light_df).select("group", "shard")
    )
    sharded_df = lookup_join(docs_df, assignments_df, "group", "inner")
    numbered_df = number_rows(
        sharded_df, "slot", ["doc_id", "group"], by=["shard"], start=0
    )
    return unnest_input_columns(numbered_df, "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by ``shard``, with file names and rows in ``slot`` order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def place_by_dot_product(loads: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return the shard index for each load vector, given each shard's free capacity vector.

    Only shards that fit the load's first dimension are candidates. If none does, the load goes to
    the shard with the most free capacity in that dimension.
    """
    free_capacity = free_capacity.copy()
    assignments = np.empty(len(loads), np.int32)
    for item in np.argsort(-loads.sum(axis=1), kind="stable"):
        load = loads[item]
        scores = np.where(free_capacity[:, 0] >= load[0], free_capacity @ load, -np.inf)
        shard = scores.argmax()
        assignments[item] = (
            shard if scores[shard] > -np.inf else free_capacity[:, 0].argmax()
        )
        free_capacity[assignments[item]] -= load
    return assignments


def _load_aggregates() -> list[Column]:
    return [sum_or_zero(col(load)).alias(load) for load in _LOADS]


def _split_oversized(docs_df: DataFrame, shard_bytes: float, n_parts: int) -> DataFrame:
    """Salt each group larger than ``shard_bytes`` round-robin into up to ``n_parts`` subgroups.

    There are fewer oversized groups than shards, so they are safe to collect to the driver.
    """
    sizes_df = docs_df.groupBy("group").agg(*_load_aggregates())
    oversized_groups = sizes_df.filter(
        (col("bytes") > shard_bytes) & (col("rows") > 1)
    ).collect()
    if not oversized_groups:
        return docs_df
    is_oversized = col("group").isin([row["group"] for row in oversized_groups])
    numbered_df = number_rows(docs_df.filter(is_oversized), "turn", ["group", "doc_id"])
    salted_df = numbered_df.withColumn(
        "group", xxhash64("group", col("turn") % n_parts)
    )
    return docs_df.filter(~is_oversized).unionByName(salted_df.drop("turn"))


def _pack_lanes(
    groups_df: DataFrame,
    n_lanes: int,
    free_capacity: np.ndarray,
    capacity: np.ndarray,
    fill_up: bool,
) -> DataFrame:
    """Assign each group a shard. With ``fill_up``, free capacity is scaled to each lane's load."""
    shares = free_capacity / np.maximum(free_capacity.sum(axis=0), np.finfo(float).tiny)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        loads = np.column_stack([lane[load].to_numpy() for load in _LOADS]) / capacity
        assignments = place_by_dot_product(
            loads, shares * loads.sum(axis=0) if fill_up else free_capacity
        )
        return lane.append_column("shard", pa.array(assignments))

    bucketed_df = groups_df.withColumn("lane", pmod("group", lit(n_lanes)))
    schema = (
        "group bigint, bytes bigint, tokens bigint, rows bigint, lane bigint, shard int"
    )
    return bucketed_df.groupBy("lane").applyInArrow(pack_lane, schema)
