"""Streaming merge of create, update and delete requests into the population records table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.changes import get_max_key
from tallyloom.plans.population import edits
from tallyloom.plans.population.yearbooks import FIELDS, RECORDS_TABLE
from tallyloom.sources.versions import VersionedFolder
from tallyloom.streaming.ranges import IDS_PER_RANGE, RangePartitionedTable
from tallyloom.streaming.sinks import StreamTarget
from tallyloom.streaming.sources import deduplicate_stream
from tallyloom.workspace import run_steps


def read_current_records(target: StreamTarget) -> DataFrame:
    """Read the current records, each with its latest accepted edit in ``last_edit_id``."""
    return _table(target).read()


def start_record_edits(
    requests_df: DataFrame,
    records_df: DataFrame,
    target: StreamTarget,
    dedup_window: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Merge each batch of requests into a table initialized from ``records_df``.

    Each batch reads and rewrites only the affected id ranges. Requests are resolved against the
    table state and the highest id assigned before that batch, so a replay assigns the same ids.
    Rejected requests are written to ``refused_edits``.
    """
    table = _table(target)
    rejected_log = target.log(edits.REJECTED_EDITS_TABLE)
    table.start_with(
        records_df.withColumn("last_edit_id", lit(None).cast("bigint")), ids_per_range
    )
    # Version n stores the id high-water mark after batch n, which avoids a table scan.
    max_id_store = VersionedFolder(target.spark, f"{target.root}/last_ids")

    def get_max_id_before(batch_id: int) -> int:
        if batch_id == 0:
            return get_max_key(table.read(before=0), "id")
        return int(max_id_store.manifest(max_id_store.version(batch_id - 1)))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = edits.validate_requests(batch_df)
        max_id = get_max_id_before(batch_id)
        target_id = when(col("edit_kind") == "create", max_id + 1).otherwise(
            col("record_id")
        )
        ranges = table.ranges_of(
            batch_df.filter(col("is_valid") & (target_id <= max_id + 1)), target_id
        )
        affected_df = table.read(before=batch_id, ranges=ranges)
        outcomes_df = edits.resolve_request_outcomes(batch_df, affected_df, max_id)
        steps = {
            "refusals": lambda: rejected_log.write(
                edits.get_rejected_requests(outcomes_df), batch_id
            ),
            "records": lambda: table.rewrite(
                ranges, _apply_edits(affected_df, outcomes_df), batch_id
            ),
            "created": outcomes_df.filter(col("outcome") == "created").count,
        }
        max_id_store.note(
            str(max_id + run_steps(target.spark, steps)["created"]), batch_id
        )

    return target.start(
        deduplicate_stream(requests_df, "edit_id", dedup_window), merge_batch
    )


def _table(target: StreamTarget) -> RangePartitionedTable:
    return RangePartitionedTable(
        VersionedFolder(target.spark, f"{target.root}/{RECORDS_TABLE}"), "id"
    )


def _apply_edits(records_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    audit_cols = {
        "last_edit_id": col("edit_id"),
        "named_fields": array_append("named_fields", "last_edit_id"),
    }
    return edits.merge_requests(
        records_df, outcomes_df.withColumns(audit_cols), (*FIELDS, "last_edit_id")
    )
