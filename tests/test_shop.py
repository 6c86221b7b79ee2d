"""Tests for the operational behavior of shop jobs: reruns, failures, and file and database I/O."""

import uuid
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyloom.plans.shop import (
    analytics,
    intake,
    queries,
    sql,
    summaries,
    transfers,
    upkeep,
)
from tallyloom.plans.shop.rules import (
    ITEMS_TABLE,
    ORDERS_TABLE,
    PAYMENTS_TABLE,
    TABLE_CONSTRAINTS,
    TABLES,
)
from tallyloom.sources.delimited import IMPORT_TEXT_FORMAT, WAREHOUSE_TEXT_FORMAT
from tallyloom.sources.jdbc import JdbcStore
from tallyloom.sources.spark_catalog import CatalogStore
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import SCHEMAS, ParquetSource, get_table_schema
from tallyloom.sources.versions import VersionedFolder
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    collect_rows,
)

RUN_DATE = date(2025, 1, 1)
NOW = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture
def shop(spark, odd_dir):
    return ParquetSource(spark, odd_dir, TABLES)


@pytest.fixture
def warehouse(spark):
    return CatalogStore.scratch(spark, "shop", "Copies for a test")


def database(spark, namespace):
    """Create an empty in-memory Derby database in the Spark session's process.

    Predicate pushdown is disabled because Derby cannot compare its text columns.
    """
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcStore(
        spark, url, namespace, {"pushDownPredicate": "false"}, connections=2
    )


def test_metric_log_retains_every_run(spark, small_dir):
    log_rows = collect_rows(queries.shop_metric_log(spark, small_dir))
    first_run, second_run = (
        [row for row in log_rows if row[4] == datetime(2025, 1, day, tzinfo=UTC)]
        for day in (1, 2)
    )
    for run in (first_run, second_run):
        assert_same_rows(
            [row[1:4] for row in run], fetch_rows(small_dir, sql.HEADLINE_METRICS_SQL)
        )
    assert sorted(row[0] for row in log_rows) == list(range(1, len(log_rows) + 1))
    assert max(row[0] for row in first_run) < min(row[0] for row in second_run)


def test_daily_averages_round_half_away_from_zero(shop):
    avg_by_date = {
        row.sales_date: row.avg_order_value
        for row in summaries.aggregate_sales_by_day(shop.read(ORDERS_TABLE)).collect()
    }
    assert (avg_by_date[date(2024, 3, 9)], avg_by_date[date(2024, 3, 10)]) == (
        Decimal("0.02"),
        Decimal("-0.02"),
    )


def test_rerun_completes_failed_analytics_run(spark, shop, store, odd_dir):
    class FailingStore(FolderStore):
        def replace(self, name, df):
            if name == analytics.DAILY_SUMMARY_TABLE:
                raise OSError("made-up failure")
            return super().replace(name, df)

    with pytest.raises(OSError, match="made-up failure"):
        analytics.run_analytics(shop, FailingStore(spark, store.root), RUN_DATE)
    run = analytics.run_analytics(shop, store, RUN_DATE)
    assert_matches_sql(run.leaders, odd_dir, sql.SHOP_LEADERS_SQL)
    users_df = store.read(analytics.USER_SUMMARY_TABLE)
    assert run.rows_written[analytics.USER_SUMMARY_TABLE] == users_df.count() == 7
    assert (
        store.read(analytics.METRIC_LOG_TABLE).count()
        == run.rows_written[analytics.METRIC_LOG_TABLE]
    )


def test_analytics_and_imports_support_jdbc_stores(spark, shop, odd_dir, warehouse):
    source_db = database(spark, "SHOP")
    for table in TABLES:
        source_db.replace(table, shop.read(table))
    run = analytics.run_analytics(source_db, database(spark, "ANALYTICS"), RUN_DATE)
    assert_matches_sql(run.leaders, odd_dir, sql.SHOP_LEADERS_SQL)
    transfers.import_database(source_db, warehouse)
    assert_matches_sql(
        transfers.audit_warehouse(warehouse), odd_dir, sql.WAREHOUSE_AUDIT_SQL
    )


def test_import_replaces_previous_snapshot(spark, shop, store, tmp_path):
    transfers.import_tables(shop, [ORDERS_TABLE], str(tmp_path))
    store.replace(ORDERS_TABLE, shop.read(ORDERS_TABLE).filter("order_id = 5"))
    transfers.import_tables(store, [ORDERS_TABLE], str(tmp_path))
    current_path = VersionedFolder(spark, f"{tmp_path}/{ORDERS_TABLE}").current()
    assert collect_rows(spark.read.text(current_path)) == [("5,3,paid,null,null",)]
    assert (
        IMPORT_TEXT_FORMAT.read(spark, current_path, SCHEMAS[ORDERS_TABLE]).count() == 1
    )


def test_external_table_files_survive_drop_and_block_reimport(spark, shop, warehouse):
    transfers.import_database(shop, warehouse)
    assert (
        spark.catalog.getDatabase(warehouse.namespace).description
        == "Copies for a test"
    )
    spark.sql(f"DROP TABLE {warehouse.namespace}.{ORDERS_TABLE}")
    assert list(Path(warehouse.location, ORDERS_TABLE).glob("part-*"))
    with pytest.raises(FileExistsError):
        transfers.import_database(shop, warehouse)


def test_managed_tables_accept_batches_and_creation_is_idempotent(shop, warehouse):
    schemas = {ORDERS_TABLE: get_table_schema(ORDERS_TABLE)}
    orders_df = shop.read(ORDERS_TABLE)
    transfers.create_managed_tables(warehouse, schemas)
    intake.set_column_defaults(
        warehouse,
        {ORDERS_TABLE: intake.ColumnDefaults(constants={"order_status": "pending"})},
    )
    for batch_df in (
        orders_df.filter("order_id = 9"),
        orders_df.filter("order_id = 1").drop("order_status"),
    ):
        intake.insert_batch(warehouse, ORDERS_TABLE, batch_df, NOW)
    transfers.create_managed_tables(warehouse, schemas)
    assert not warehouse.is_external(ORDERS_TABLE)
    stored_df = warehouse.read(ORDERS_TABLE).select("order_id", "order_status")
    assert sorted(collect_rows(stored_df)) == [(1, "pending"), (9, None)]


def test_ingest_assigns_order_ids_and_timestamps_and_remaps_item_foreign_keys(
    spark, shop, warehouse
):
    transfers.create_managed_tables(
        warehouse, {table: get_table_schema(table) for table in TABLES}
    )
    intake.set_column_defaults(warehouse, intake.SHOP_DEFAULTS)
    warehouse.append(ORDERS_TABLE, shop.read(ORDERS_TABLE).filter("order_id = 5"))
    incoming_batches = {
        ORDERS_TABLE: spark.createDataFrame(
            [(20, 8), (10, 9)], [intake.ARRIVAL_COLUMN, "user_id"]
        ),
        ITEMS_TABLE: spark.createDataFrame(
            [(20, 77), (5, 78)], ["order_id", "product_id"]
        ),
    }
    ingest_results = intake.ingest_orders(warehouse, incoming_batches, NOW)
    orders_df = warehouse.read(ORDERS_TABLE).select("order_id", "user_id", "order_date")
    assert_same_rows(collect_rows(orders_df), [(5, 3, None), (6, 9, NOW), (7, 8, NOW)])
    assert collect_rows(warehouse.read(ITEMS_TABLE)) == [(1, 7, 77, None, None)]
    assert collect_rows(ingest_results[ITEMS_TABLE].refused) == [(5, 78)]


@pytest.mark.parametrize("to_database", [False, True])
def test_export_quarantines_rejected_rows_and_is_idempotent(
    spark, shop, store, tmp_path, to_database
):
    target = database(spark, "SHOP") if to_database else store
    for table in TABLES:
        WAREHOUSE_TEXT_FORMAT.write(shop.read(table), f"{tmp_path}/text/{table}")
        target.create(table, get_table_schema(table))
    first_run, second_run = (
        collect_rows(
            transfers.export_tables(f"{tmp_path}/text", target, TABLE_CONSTRAINTS)
        )
        for _ in range(2)
    )
    assert sorted(first_run) == sorted(second_run)
    assert {
        (ORDERS_TABLE, 10, "bad_value"),
        (ITEMS_TABLE, 7, "no_parent"),
        (ITEMS_TABLE, 8, "no_parent"),
    } <= set(first_run)
    for table in TABLES:
        outcomes = {
            row_id: outcome for name, row_id, outcome in first_run if name == table
        }
        rows_with_outcome = [
            (*row, outcomes[row[0]]) for row in collect_rows(shop.read(table))
        ]
        inserted = [row[:-1] for row in rows_with_outcome if row[-1] == "inserted"]
        assert_same_rows(collect_rows(target.read(table)), inserted)
        rejected = [row for row in rows_with_outcome if row[-1] != "inserted"]
        assert_same_rows(collect_rows(target.read(f"{table}_refused")), rejected)


def test_refresh_order_totals_is_idempotent(shop, store):
    refreshed_df = upkeep.refresh_order_totals(
        shop.read(ORDERS_TABLE), shop.read(ITEMS_TABLE), store
    )
    assert sorted(row.order_id for row in refreshed_df.filter("changed").collect()) == [
        1,
        2,
        6,
        10,
        12,
    ]
    assert (
        upkeep.refresh_order_totals(refreshed_df, shop.read(ITEMS_TABLE), store)
        .filter("changed")
        .count()
        == 0
    )


def test_backfill_payments_is_idempotent(shop, store):
    store.replace(PAYMENTS_TABLE, shop.read(PAYMENTS_TABLE))
    inserted_counts = [
        upkeep.backfill_payments(shop.read(ORDERS_TABLE), store)
        .filter("is_new")
        .count()
        for _ in range(2)
    ]
    assert inserted_counts == [4, 0]
