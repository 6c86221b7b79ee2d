"""Tests for set-based inserts, updates and deletes, and for integrity constraints."""

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.operators import changes
from tallyloom.operators.constraints import (
    ForeignKey,
    MaxLength,
    NotNull,
    OneOf,
    TableRules,
    Unique,
    find_violations,
    sort_tables_by_dependency,
    validate_rows,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        [(3, "a", "x"), (1, "a", "y"), (2, None, "z")], "id int, k string, v string"
    )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, table):
    batch_df = spark.createDataFrame([(None, 9)], "k string, id bigint")
    filled_df = changes.apply_defaults(batch_df, table.schema, {"k": "K", "v": "V"})
    assert collect_rows(filled_df) == [(9, None, "V")]
    with pytest.raises(ValueError, match="no column typo"):
        changes.apply_defaults(batch_df.withColumn("typo", lit(1)), table.schema)


def test_update_expressions_use_original_values(table):
    result = changes.update_where(
        table, col("k") == "a", {"k": col("v"), "v": col("k")}
    )
    assert_same_rows(
        collect_rows(result.table), [(3, "x", "a"), (1, "y", "a"), (2, None, "z")]
    )
    assert result.affected.count() == 2


def test_delete_first_picks_smallest_key_and_unmatched_update_is_noop(table):
    assert collect_rows(
        changes.delete_first(table, col("k") == "a", "id").affected
    ) == [(1, "a", "y")]
    result = changes.update_first(table, col("k") == "none", {"v": "new"}, "id")
    assert_same_rows(collect_rows(result.table), collect_rows(table))


def test_delete_where_keeps_rows_when_condition_is_null(table):
    assert collect_rows(changes.delete_where(table, col("k") == "a").table) == [
        (2, None, "z")
    ]


def test_insert_with_lookup_uses_first_parent_and_skips_unmatched_rows(spark, table):
    child_df = spark.createDataFrame([], "name string, parent int")
    batch_df = spark.createDataFrame(
        [("kept", "a"), ("skipped", "b")], "name string, parent string"
    )
    result = changes.insert_with_lookup(child_df, batch_df, table, "parent", "k", "id")
    assert collect_rows(result.table) == [("kept", 1)]


def test_patch_by_key_applies_latest_patch_per_field(spark, table):
    patches_df = spark.createDataFrame(
        [
            (1, 2, ["k"], None, "not named"),
            (1, 1, ["k", "v"], "first", "first"),
            (2, 3, [], None, None),
            (7, 4, ["k"], "unknown key", None),
        ],
        "id int, seq int, named_fields array<string>, k string, v string",
    )
    patched_df = changes.patch_by_key(table, patches_df, "id", ["k", "v"], "seq")
    assert_same_rows(
        collect_rows(patched_df), [(3, "a", "x"), (1, None, "first"), (2, None, "z")]
    )


@pytest.fixture
def accounts(spark):
    rows = [
        (1, "a", "on", 1),
        (2, "b", "", 9),
        (3, "b", None, None),
        (4, None, "on", 9),
        (5, "c", "on", 9),
    ]
    rules = TableRules(
        "id",
        (
            NotNull("login"),
            Unique("login"),
            OneOf("state", ("on", "off")),
            MaxLength("login", 1),
            ForeignKey("team", "teams", "team_id"),
        ),
    )
    tables = {
        "accounts": spark.createDataFrame(
            rows, "id int, login string, state string, team int"
        ),
        "teams": spark.createDataFrame([(1,), (1,), (None,)], "team_id int"),
    }
    return tables, rules


def test_all_violations_are_reported_and_nulls_only_violate_not_null(accounts):
    tables, rules = accounts
    violations_df = find_violations(tables, {"accounts": rules}).select(
        "row_id", "rule"
    )
    assert sorted(collect_rows(violations_df)) == [
        (2, "enum"),
        (2, "foreign_key"),
        (2, "unique"),
        (3, "unique"),
        (4, "foreign_key"),
        (4, "not_null"),
        (5, "foreign_key"),
    ]


def test_validate_rows_reports_first_rejection_reason(accounts):
    tables, rules = accounts
    reasons = [
        row.refusal
        for row in validate_rows(tables["accounts"], rules, tables)
        .orderBy("id")
        .collect()
    ]
    assert reasons == [None, "bad_value", "repeated_value", "bad_value", "no_parent"]


def test_dependency_sort_puts_parent_tables_first(accounts):
    rules = {"accounts": accounts[1], "teams": TableRules("team_id")}
    assert sort_tables_by_dependency(rules) == ["teams", "accounts"]
