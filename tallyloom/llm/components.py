"""Iterative connected components over an edge list, with bounded work per task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import materialize

EDGES_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` is a materialized table with two node columns; any order and duplicates are allowed.
    Each iteration hash-partitions the edges into blocks and contracts each block to star graphs.
    Every node then takes its smallest lower neighbour as parent, shortcuts to its grandparent, and
    moves its other edges to its parent (Liu and Tarjan, 2019). Path lengths shrink by at least
    half each time, so few iterations are needed.
    """
    num_blocks = edges.count() // edges_per_block + 1
    while True:
        contracted = materialize(
            _contract_edges(edges.toDF("one", "other"), num_blocks)
        )
        high_nodes = contracted.select(
            col("high").alias("node"), "low", lit(False).alias("is_low")
        )
        low_nodes = contracted.select("low", lit(None), lit(True))
        not_converged = (F.min("low") < F.max("low")) | F.max("is_low")
        by_node = high_nodes.union(low_nodes).groupBy("node")
        nodes = by_node.agg(
            F.min("low").alias("root"), not_converged.alias("unsettled")
        )
        nodes = materialize(nodes.dropna(subset="root"))
        parents = nodes.drop("unsettled")
        if nodes.filter("unsettled").isEmpty():
            return parents

        joined = lookup_join(contracted, parents.toDF("high", "parent"), "high")
        joined = lookup_join(
            joined, parents.toDF("low", "low_parent"), "low", keys_of=contracted
        )
        src = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        edges = joined.select(src, coalesce("low_parent", "low")).distinct()


def _contract_edges(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Contract edges per block. Hashing both endpoints avoids skew from high-degree nodes."""
    bucketed = edges.withColumn(
        "block", pmod(xxhash64("one", "other"), lit(num_blocks))
    )
    return bucketed.groupBy("block").applyInArrow(
        _link_to_local_roots, "high bigint, low bigint"
    )


def _link_to_local_roots(block: pa.Table) -> pa.Table:
    """Link each node directly to the smallest node reachable from it within the block."""
    nodes, endpoints = np.unique([block["one"], block["other"]], return_inverse=True)
    roots = node_indices = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        roots, endpoint_roots = roots.copy(), roots[endpoints]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"high": nodes, "low": nodes[roots]}).filter(roots != node_indices)
