"""Size estimation helpers for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Below this size per core, a scan has fewer splits or Parquet row groups than there are cores.
_SCAN_BYTES_PER_CORE = 32 << 20
# Below this size, parsing text on a single core is faster than shuffling it first.
MIN_REPARTITION_TEXT_BYTES = 1 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_plan_bytes(plan) <= sql_conf.autoBroadcastJoinThreshold()


def input_bytes(rows: DataFrame) -> int:
    """Return the estimated total size of the DataFrame's input sources, in bytes."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaf_nodes.apply(i)) for i in range(leaf_nodes.size())
    )


def repartition_for_decoding(
    rows: DataFrame, key: str, min_bytes: int = 0
) -> DataFrame:
    """Repartition by ``key`` to parallelize expensive decoding across all cores.

    Spark sizes scan tasks by compressed bytes, which underestimates the decoding cost.
    Inputs smaller than ``min_bytes``, or already large enough to use all cores, are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        min_bytes <= input_bytes(rows) < num_cores * _SCAN_BYTES_PER_CORE
    )
    return rows.repartition(num_cores, key) if should_repartition else rows


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
