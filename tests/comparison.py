"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for every input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def fetch_rows(data_dir, sql):
    """Run a DuckDB query and return its rows as tuples."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that column names, types and rows match the DuckDB query, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types))
        expected_rows = expected.fetchall()
    assert_same_rows(collect_rows(actual_df), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row):
    exact_values = [
        _to_comparable(value) for value in row if not isinstance(value, float)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _to_comparable(value):
    return str(value.astimezone(UTC)) if isinstance(value, datetime) else repr(value)
