"""Tests for table stores, delimited text formats, paginated JSON and media folders."""

import json
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.types import StructType

from tallyloom.sources import delimited
from tallyloom.sources.jdbc import JdbcStore
from tallyloom.sources.paged_json import make_page_fetcher, read_pages
from tallyloom.sources.spark_catalog import CatalogStore
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.versions import VersionedFolder
from tallyloom.workspace import (
    materialize,
    run_for_each,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.odd_tables import EDGE_CASE_STRINGS, LAST_MICROSECOND


@pytest.fixture(params=["folder", "catalog", "database"])
def any_store(request, spark, tmp_path):
    """Return a store for each backend. JDBC uses in-memory Derby embedded in the Spark JVM."""
    name = f"t{uuid.uuid4().hex}"
    if request.param == "folder":
        return FolderStore(spark, str(tmp_path / "odd [name] {here}"))
    if request.param == "catalog":
        return CatalogStore(spark, name, str(tmp_path / "namespace"), "it's a test")
    return JdbcStore(
        spark, f"jdbc:derby:memory:{name};create=true", "REPORTS", connections=3
    )


def test_stores_create_append_and_replace(spark, any_store):
    df = spark.createDataFrame(
        [(1, "a"), (2, None), (9, "é")], "id bigint, note string"
    )
    any_store.create("notes", df.schema)
    assert any_store.read("notes").count() == 0
    any_store.append("notes", df.select("note", "id"))
    any_store.create("notes", df.schema)
    assert_same_rows(collect_rows(any_store.read("notes")), collect_rows(df))

    any_store.replace("notes", any_store.read("notes").filter("id > 1"))
    any_store.append("notes", df.filter("id = 9"))
    assert_same_rows(
        collect_rows(any_store.read("notes")), [(2, None), (9, "é"), (9, "é")]
    )
    assert any_store.tables() == ["notes"]


def test_failed_replace_preserves_existing_rows(spark, any_store):
    any_store.replace("numbers", spark.range(3))
    failing_col = when(col("id") < 90, col("id")).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        any_store.replace("numbers", spark.range(100).select(failing_col.alias("id")))
    assert any_store.read("numbers").count() == 3
    assert any_store.replace("numbers", spark.range(5)).count() == 5


@pytest.mark.parametrize("any_store", ["database"], indirect=True)
def test_jdbc_reads_are_partitioned_by_key(spark, any_store):
    stored_df = any_store.replace("numbers", spark.range(90))
    assert stored_df.select(spark_partition_id()).distinct().count() == 3


@pytest.mark.parametrize("any_store", ["database"], indirect=True)
def test_rejected_jdbc_write_preserves_existing_rows(spark, any_store):
    any_store.replace("numbers", spark.range(3).select(col("id").cast("smallint")))
    with pytest.raises(Exception, match="SMALLINT"):
        any_store.replace("numbers", spark.range(32_760, 32_770))
    assert any_store.read("numbers").count() == 3 and any_store.tables() == ["numbers"]


@pytest.mark.parametrize("any_store", ["catalog"], indirect=True)
def test_added_columns_are_null_in_existing_rows(spark, any_store):
    any_store.replace("numbers", spark.range(1))
    any_store.add_columns("numbers", StructType.fromDDL("note string"))
    assert collect_rows(any_store.read("numbers")) == [(0, None)]


def test_partitioned_tables_preserve_layout(spark, store):
    df = spark.createDataFrame([(2024, "a"), (None, "b")], "year int, note string")
    assert (
        store.replace("notes", df.limit(0), partition_by=["year"]).columns == df.columns
    )
    store.append("notes", df)
    assert_same_rows(collect_rows(store.read("notes")), collect_rows(df))
    assert any("year=2024" in path for path in store.read("notes").inputFiles())


def test_replay_does_not_overwrite_committed_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    for attempt in ("first", "replay"):
        with folder.new_version(7, attempt):
            pass
    assert folder.manifest(folder.current()) == "first"


def test_version_lookup_skips_failed_attempt(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(OSError), folder.new_version(3) as failed_path:
        Path(failed_path).mkdir()
        raise OSError("made-up failure")
    assert folder.version(3) is None
    folder.note("second", 3)
    assert folder.manifest(folder.version(3)) == "second"


@pytest.mark.parametrize(
    ("text", "lost"),
    [
        (delimited.IMPORT_TEXT_FORMAT, "null"),
        (delimited.CSV_WITH_HEADER, ""),
        (delimited.WAREHOUSE_TEXT_FORMAT, None),
    ],
)
def test_text_format_round_trip(spark, tmp_path, text, lost):
    values = [*EDGE_CASE_STRINGS, "\r", "\x01", '"', "\\\\", "#", "x" * 100_000]
    df = spark.createDataFrame(
        [(v, LAST_MICROSECOND, v) for v in values], "a string, at timestamp, z string"
    )
    text.write(df, str(tmp_path / "text"))
    expected = [
        (None if v == lost else v, LAST_MICROSECOND, None if v == lost else v)
        for v in values
    ]
    assert_same_rows(
        collect_rows(text.read(spark, str(tmp_path / "text"), df.schema)), expected
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    long_file_lines = [f"line {n}" if n % 7 else "" for n in range(1, 400)]
    (tmp_path / "b+ é.csv").write_text("\n".join(long_file_lines) + "\n")
    (tmp_path / "a.csv").write_text("one\r\ntwo")
    expected = [("a.csv", 1, "one"), ("a.csv", 2, "two")]
    expected += [("b+ é.csv", n, line) for n, line in enumerate(long_file_lines, 1)]
    lines_df = delimited.read_numbered_lines(spark, str(tmp_path))
    assert sorted(collect_rows(lines_df)) == [
        (n, *line) for n, line in enumerate(expected, 1)
    ]


@pytest.fixture
def fetch_service(spark, tmp_path):
    for offset in (0, 3, 6):
        records = [{"id": n} for n in range(offset, min(offset + 3, 7))]
        (tmp_path / f"{offset}-3.json").write_text(
            json.dumps({"items": records, "total": 7})
        )
    fetch_page = make_page_fetcher(f"{tmp_path}/{{skip}}-{{limit}}.json")
    return lambda: read_pages(
        spark, fetch_page, StructType.fromDDL("id int, name string"), "items", 3
    )


def test_reads_all_pages(fetch_service):
    assert sorted(collect_rows(fetch_service())) == [
        (n // 3 * 3, n, None) for n in range(7)
    ]


# Simulated failures: truncated JSON, an error response, a missing record and a missing page.
@pytest.mark.parametrize(
    "damaged", ['{"items": [{"id"', '{"error": 1}', '{"items": [{}, {}]}', None]
)
def test_invalid_page_fails_job(fetch_service, tmp_path, damaged):
    page_path = tmp_path / "3-3.json"
    if damaged is None:
        page_path.unlink()
    else:
        page_path.write_text(damaged)
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|should hold 3 records|FileNotFound"
    ):
        fetch_service()


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark, store):
    def input_file_exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = run_for_each(
            spark, lambda size: materialize(spark.range(size)), [1, 2]
        )
        stored_df = store.replace("kept", scoped_dfs[2])
        assert all(map(input_file_exists, scoped_dfs.values()))
    assert not any(map(input_file_exists, scoped_dfs.values()))
    assert input_file_exists(outer_df) and stored_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
