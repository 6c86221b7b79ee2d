"""Merge a change log of create, update and delete requests into the records table.

The result is equivalent to applying the requests sequentially in ``edit_id`` order, but is computed
in parallel. IDs are never reused, so each record has a single lifetime: from its creation (or the
start of the log) to the first subsequent delete. A request applies if and only if it falls within
that lifetime.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    is_variant_null,
    lit,
    when,
)

from tallyloom.functions.documents import has_type, parse_json_object, typed_value
from tallyloom.operators.changes import patch_by_key
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import number_rows
from tallyloom.plans.population import history
from tallyloom.plans.population.history import JOURNAL_TABLE, HighWaterMarks
from tallyloom.plans.population.yearbooks import FIELDS, RECORDS_TABLE
from tallyloom.sources.stores import Store
from tallyloom.workspace import materialize, run_steps

logger = logging.getLogger(__name__)

REJECTED_EDITS_TABLE = "refused_edits"
OUTCOMES = ("created", "updated", "deleted", "invalid", "not_found")

_RAW_REQUEST_COLUMNS = ("edit_id", "sent_at", "edit_kind", "record_id", "body")
_REQUIRED_FIELDS = tuple(field for field in FIELDS if field != "footnotes")


def validate_requests(edits: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``is_valid``, ``named_fields`` and the parsed record fields.

    ``named_fields`` lists the record fields present in the body, which must be a JSON object whose
    record fields are strings or null. A create also requires every field except ``footnotes``; a
    delete requires no body. The result is materialized so bodies are parsed only once.
    """
    body = col("parsed")

    def is_string_or_null(field: str) -> Column:
        value = body[field]
        return value.isNull() | is_variant_null(value) | has_type(value, "string")

    has_valid_body = reduce(and_, map(is_string_or_null, FIELDS), body.isNotNull())
    has_required_fields = reduce(
        and_, (has_type(body[field], "string") for field in _REQUIRED_FIELDS)
    )
    kind = col("edit_kind")
    is_valid = (kind == "delete") | (
        has_valid_body
        & ((kind == "update") | ((kind == "create") & has_required_fields))
    )
    present_fields = array(*[when(body[field].isNotNull(), field) for field in FIELDS])
    parsed = edits.distinct().withColumn(
        "parsed", parse_json_object(col("body"), FIELDS)
    )
    requests = parsed.select(
        *edits.columns,
        coalesce(is_valid, lit(False)).alias("is_valid"),
        array_compact(present_fields).alias("named_fields"),
        *[typed_value(body[field], "string").alias(field) for field in FIELDS],
    )
    return materialize(requests)


def resolve_request_outcomes(
    requests: DataFrame, existing_ids: DataFrame, last_id: int
) -> DataFrame:
    """Add ``outcome`` and ``affected_id`` to each validated request.

    ``existing_ids`` holds the ``id`` of each record that exists before the first request, and
    ``last_id`` is the largest ID ever used. The result is materialized because callers reuse it.
    """
    edit_id = col("edit_id")
    kind = col("edit_kind")
    is_valid = col("is_valid")
    creates = number_rows(
        requests.filter(is_valid & (kind == "create")),
        "affected_id",
        ["edit_id"],
        start=last_id + 1,
    )
    updates_and_deletes = requests.filter(is_valid & (kind != "create"))

    created_ids = creates.select(
        col("affected_id").alias("record_id"), edit_id.alias("born")
    )
    is_after_create = coalesce(edit_id > col("born"), lit(True))
    deletes = updates_and_deletes.filter(kind == "delete").select(
        "record_id", "edit_id"
    )
    first_deletes = (
        lookup_join(deletes, created_ids, "record_id")
        .filter(is_after_create)
        .groupBy("record_id")
        .agg(F.min(edit_id).alias("died"))
    )
    initial_ids = existing_ids.select(col("id").alias("record_id"))
    all_ids = initial_ids.unionByName(created_ids, allowMissingColumns=True)
    lifetimes = all_ids.join(first_deletes, "record_id", "left").withColumn(
        "known", lit(True)
    )

    record_exists = (
        col("known") & is_after_create & coalesce(edit_id <= col("died"), lit(True))
    )
    applied_outcome = when(kind == "update", "updated").otherwise("deleted")
    resolved = lookup_join(updates_and_deletes, lifetimes, "record_id").select(
        *requests.columns,
        when(record_exists, applied_outcome).otherwise("not_found").alias("outcome"),
        when(record_exists, col("record_id")).alias("affected_id"),
    )
    invalid = requests.filter(~is_valid).withColumn("outcome", lit("invalid"))
    created = creates.withColumn("outcome", lit("created"))
    return materialize(
        resolved.unionByName(created).unionByName(invalid, allowMissingColumns=True)
    )


def merge_requests(
    records: DataFrame, resolved: DataFrame, fields: tuple[str, ...] = FIELDS
) -> DataFrame:
    """Apply the accepted creates, updates and deletes to ``records``, setting only ``fields``."""
    resolved = resolved.withColumnRenamed("affected_id", "id")
    created, updated, deleted = (
        resolved.filter(col("outcome") == outcome) for outcome in OUTCOMES[:3]
    )
    all_records = records.unionByName(created.select("id", *fields))
    return patch_by_key(all_records, updated, "id", fields, "edit_id").join(
        deleted, "id", "left_anti"
    )


def get_rejected_requests(resolved: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw columns and the rejection ``reason``."""
    rejected = resolved.filter(col("affected_id").isNull())
    return rejected.select(*_RAW_REQUEST_COLUMNS, col("outcome").alias("reason"))


def apply_edits(edits: DataFrame, target: Store) -> dict[str, int]:
    """Merge unprocessed requests into the records table and return the count per outcome.

    Each request and its outcome go to a write-ahead journal before the records are overwritten.
    This makes replays idempotent and lets the next call resume a failed run with the same IDs.
    """
    high_water_marks = history.get_high_water_marks(target, target.read(RECORDS_TABLE))
    if JOURNAL_TABLE in target.tables():
        pending = target.read(JOURNAL_TABLE).filter(
            col("run_no") > high_water_marks.merged_run
        )
        if not pending.isEmpty():
            _, high_water_marks = _merge_journal_run(
                validate_requests(pending), target, high_water_marks
            )
        edits = edits.distinct().join(
            target.read(JOURNAL_TABLE), "edit_id", "left_anti"
        )
        if edits.isEmpty():
            return dict.fromkeys(OUTCOMES, 0)

    resolved = resolve_request_outcomes(
        validate_requests(edits), target.read(RECORDS_TABLE), high_water_marks.last_id
    )
    run_no = lit(high_water_marks.merged_run + 1).alias("run_no")
    entries = resolved.select(*_RAW_REQUEST_COLUMNS, "outcome", "affected_id", run_no)
    target.create(JOURNAL_TABLE, entries.schema)
    target.append(JOURNAL_TABLE, entries)
    counts, _ = _merge_journal_run(resolved, target, high_water_marks)
    return counts


def _merge_journal_run(
    resolved: DataFrame, target: Store, high_water_marks: HighWaterMarks
) -> tuple[dict[str, int], HighWaterMarks]:
    """Idempotently merge one journal run into the records table."""
    outcome_stats = resolved.groupBy("outcome").agg(
        F.count("*"), F.min("affected_id"), F.max("affected_id")
    )
    steps = {
        "figures": outcome_stats.collect,
        "refusals": lambda: target.replace(
            REJECTED_EDITS_TABLE, get_rejected_requests(resolved)
        ),
    }
    counts = dict.fromkeys(OUTCOMES, 0)
    last_id = high_water_marks.last_id
    records = target.read(RECORDS_TABLE)
    for outcome, count, min_id, max_id in run_steps(target.spark, steps)["figures"]:
        counts[outcome] = count
        if max_id is not None:
            last_id = max(last_id, max_id)
        if outcome == "created":
            records = records.filter(~col("id").between(min_id, max_id))
    target.replace(RECORDS_TABLE, merge_requests(records, resolved))
    new_high_water_marks = HighWaterMarks(last_id, high_water_marks.merged_run + 1)
    history.store_high_water_marks(target, new_high_water_marks)
    logger.info("%s: requests by outcome: %s", RECORDS_TABLE, counts)
    return counts, new_high_water_marks
