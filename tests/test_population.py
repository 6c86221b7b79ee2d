"""Tests for yearbook repair, search and deletion, and for edits against a sequential replay."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest

from tallyloom.plans.population import edits, filters, history, yearbooks
from tallyloom.plans.population.filters import RecordFilter
from tallyloom.plans.population.yearbooks import FIELDS, RECORDS_TABLE
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import SCHEMAS, read_table
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def lines(spark, odd_dir):
    return read_table(spark, odd_dir, "population_lines")


@pytest.fixture
def loaded(lines, store):
    assert yearbooks.reload_records(lines, store) == 9
    return store


def test_repair_restores_header_and_quarantines_malformed_lines(lines, store):
    yearbooks.repair_files(lines, store, folder_per_file=True)
    (part_file,) = Path(store.root, yearbooks.REPAIRED_CSV_TABLE).glob(
        "*/file_name=a b.csv/part-*"
    )
    header, first_row, *_ = part_file.read_text().splitlines()
    column_headers = (
        'Region/Country/Area,"Population, density and surface area",Year,Series,Value'
    )
    assert header == f"row_index,{column_headers},Footnotes,Source"
    assert first_row.startswith('0,N01,"Isles, the",2018,')
    malformed_df = store.read(yearbooks.MALFORMED_LINES_TABLE).select(
        "file_name", "line_no"
    )
    assert sorted(collect_rows(malformed_df)) == [
        ("b.csv", line_no) for line_no in range(6, 11)
    ]


def test_repaired_files_form_one_table_with_row_index_first(spark, lines, store):
    yearbooks.repair_files(lines, store)
    repaired_df = spark.read.csv(
        store.folder(yearbooks.REPAIRED_CSV_TABLE).current(), header=True
    )
    assert repaired_df.columns[:3] == [
        "row_index",
        "Region/Country/Area",
        yearbooks.AREA_COLUMN_HEADER,
    ]
    assert (repaired_df.columns[-1], repaired_df.count()) == ("file_name", 9)


@pytest.mark.parametrize(("offset", "limit"), [(0, 0), (0, 1001), (-1, 10)])
def test_search_rejects_out_of_bounds_pagination(lines, offset, limit):
    with pytest.raises(ValueError, match="a page needs"):
        filters.search_records(
            yearbooks.parse_records(lines), RecordFilter(), offset, limit
        )


def test_deep_pagination_returns_requested_page(spark):
    offset = filters.SHALLOW_PAGINATION_LIMIT
    page_df = filters.search_records(
        spark.range(offset + 50), RecordFilter(), offset, 2
    )
    assert sorted(collect_rows(page_df)) == [
        (offset + 1, offset),
        (offset + 2, offset + 1),
    ]


def test_filter_treats_backslash_as_literal(spark):
    records_df = spark.createDataFrame(
        [(1, "a\\b"), (2, "ab")], "id int, series string"
    )
    assert [
        row.id
        for row in filters.search_records(
            records_df, RecordFilter(series="A\\")
        ).collect()
    ] == [1]


def test_unfiltered_delete_requires_delete_all_flag(loaded):
    with pytest.raises(filters.UnfilteredDeleteError):
        filters.delete_matching(loaded, RecordFilter(year=""))
    assert (
        filters.delete_matching(loaded, RecordFilter(year="2018"), delete_all=True) == 4
    )
    assert filters.delete_matching(loaded, RecordFilter(), delete_all=True) == 5
    assert loaded.read(RECORDS_TABLE).isEmpty()


def make_random_requests(count, seed):
    rng = random.Random(seed)
    for edit_id in range(count):
        operation = rng.choices(["create", "update", "delete"], [3, 10, 2])[0]
        body_fields = (
            FIELDS if operation == "create" else rng.sample(FIELDS, rng.randrange(4))
        )
        body = {
            field: rng.choices([f"v{edit_id}", None, 7], [40, 2, 1])[0]
            for field in body_fields
        }
        yield edit_id, None, operation, rng.choice([3, rng.randrange(90)]), json.dumps(
            body
        )


def replay(records, requests):
    """Apply requests sequentially and return the final records and each request's outcome."""
    table = {row[0]: dict(zip(FIELDS, row[1:])) for row in records}
    last_id, outcomes = max(table), {}
    for edit_id, _, operation, record_id, body_json in requests:
        body = json.loads(body_json)
        is_incomplete = any(
            body.get(field) is None for field in FIELDS if field != "footnotes"
        )
        if operation != "delete" and (
            7 in body.values() or (operation == "create" and is_incomplete)
        ):
            outcomes[edit_id] = "invalid"
        elif operation == "create":
            last_id += 1
            table[last_id], outcomes[edit_id] = body, "created"
        elif record_id not in table:
            outcomes[edit_id] = "not_found"
        elif operation == "update":
            table[record_id] |= body
            outcomes[edit_id] = "updated"
        else:
            del table[record_id]
            outcomes[edit_id] = "deleted"
    return [
        (key, *(row[field] for field in FIELDS)) for key, row in table.items()
    ], outcomes


@pytest.mark.parametrize("seed", [1, 2])
def test_merged_edits_match_sequential_replay(spark, loaded, as_if_large, seed):
    requests = list(make_random_requests(400, seed))
    expected, outcomes = replay(collect_rows(loaded.read(RECORDS_TABLE)), requests)
    requests_df = spark.createDataFrame(
        requests[::-1] + requests[::3], SCHEMAS["population_edits"]
    )
    assert edits.apply_edits(requests_df, loaded) == Counter(outcomes.values())
    assert_same_rows(collect_rows(loaded.read(RECORDS_TABLE)), expected)
    rejected = dict(
        collect_rows(
            loaded.read(edits.REJECTED_EDITS_TABLE).select("edit_id", "reason")
        )
    )
    assert rejected == {
        edit_id: outcome
        for edit_id, outcome in outcomes.items()
        if outcome in edits.OUTCOMES[3:]
    }


def make_request_log(spark, *requests):
    """Build a request log from (edit_id, operation, record_id) tuples, with every body field set."""
    body = json.dumps(dict.fromkeys(FIELDS, "new"))
    rows = [
        (edit_id, None, operation, record_id, body)
        for edit_id, operation, record_id in requests
    ]
    return spark.createDataFrame(rows, SCHEMAS["population_edits"])


def read_record_ids(store):
    return sorted(row.id for row in store.read(RECORDS_TABLE).collect())


def test_apply_edits_is_idempotent_and_does_not_reuse_ids(spark, loaded):
    *other_ids, last_id = read_record_ids(loaded)
    first_log_df = make_request_log(spark, (1, "delete", last_id), (2, "update", -5))
    edits.apply_edits(first_log_df, loaded)
    combined_log_df = first_log_df.union(make_request_log(spark, (3, "create", None)))
    assert +Counter(edits.apply_edits(combined_log_df, loaded)) == {"created": 1}
    assert not any(edits.apply_edits(combined_log_df, loaded).values())
    assert read_record_ids(loaded) == [*other_ids, last_id + 1]


def test_ids_deleted_by_filter_are_not_reused_until_reload(spark, lines, loaded):
    original_ids = read_record_ids(loaded)
    filters.delete_matching(loaded, RecordFilter(), delete_all=True)
    edits.apply_edits(make_request_log(spark, (1, "create", None)), loaded)
    assert read_record_ids(loaded) == [original_ids[-1] + 1]
    yearbooks.reload_records(lines, loaded)
    assert history.get_high_water_marks(loaded, loaded.read(RECORDS_TABLE)) == (
        original_ids[-1],
        0,
    )


@pytest.mark.parametrize("failing", [RECORDS_TABLE, history.HIGH_WATER_MARKS_TABLE])
def test_rerun_after_failed_merge_applies_edits_exactly_once(spark, loaded, failing):
    class FailingStore(FolderStore):
        def replace(self, name, df):
            if name == failing:
                raise OSError("made-up failure")
            return super().replace(name, df)

    *other_ids, last_id = read_record_ids(loaded)
    log_df = make_request_log(spark, (1, "delete", last_id), (2, "create", None))
    with pytest.raises(OSError, match="made-up failure"):
        edits.apply_edits(log_df, FailingStore(spark, loaded.root))
    edits.apply_edits(log_df, loaded)
    assert read_record_ids(loaded) == [*other_ids, last_id + 1]
