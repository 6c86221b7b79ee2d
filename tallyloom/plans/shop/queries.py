"""Entry points that run the shop jobs on a directory of input tables.

Stored results are written to the shared directory.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.constraints import NotNull, TableRules, Unique, find_violations
from tallyloom.plans.shop import analytics, summaries, transfers, upkeep
from tallyloom.plans.shop.rules import (
    ITEMS_TABLE,
    ORDERS_TABLE,
    PAYMENTS_TABLE,
    TABLE_CONSTRAINTS,
    TABLES,
)
from tallyloom.sources.delimited import IMPORT_TEXT_FORMAT
from tallyloom.sources.spark_catalog import CatalogStore
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import SCHEMAS, ParquetSource, read_table
from tallyloom.workspace import new_scratch_path

RUN_DATE = date(2025, 1, 1)


def shop_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job in a new namespace and return its three top-N reports."""
    target = CatalogStore.scratch(
        spark, "shop_analytics", "Summaries of the shop's orders"
    )
    return analytics.run_analytics(
        ParquetSource(spark, data_dir), target, RUN_DATE
    ).leaders


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of each user's order count, total spend and last order time."""
    orders = read_table(spark, data_dir, ORDERS_TABLE)
    return _rebuild_and_read(
        analytics.USER_SUMMARY_TABLE,
        summaries.aggregate_orders_by_user(orders, RUN_DATE),
    )


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of order count, revenue and mean order value per day."""
    orders = read_table(spark, data_dir, ORDERS_TABLE)
    return _rebuild_and_read(
        analytics.DAILY_SUMMARY_TABLE, summaries.aggregate_sales_by_day(orders)
    )


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ranking of all products by revenue."""
    orders, items = (
        read_table(spark, data_dir, name) for name in (ORDERS_TABLE, ITEMS_TABLE)
    )
    ranking = summaries.rank_products_by_revenue(orders, items, RUN_DATE)
    return _rebuild_and_read(analytics.PRODUCT_RANKING_TABLE, ranking)


def shop_headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value, payment status shares and mean order values without logging them."""
    orders, payments = (
        read_table(spark, data_dir, name) for name in (ORDERS_TABLE, PAYMENTS_TABLE)
    )
    return summaries.compute_headline_metrics(orders, payments)


def shop_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append metrics for two consecutive run dates and return the metric log."""
    orders, payments = (
        read_table(spark, data_dir, name) for name in (ORDERS_TABLE, PAYMENTS_TABLE)
    )
    target = FolderStore.scratch(spark, "shop")
    for run_date in (RUN_DATE, RUN_DATE + timedelta(days=1)):
        analytics.append_metrics(
            target, summaries.compute_headline_metrics(orders, payments), run_date
        )
    return target.read(analytics.METRIC_LOG_TABLE)


def shop_table_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tables as text, replace them with a second import and read the payments back."""
    source = ParquetSource(spark, data_dir)
    target_dir = new_scratch_path(spark, "shop_import")
    transfers.import_tables(source, TABLES, target_dir)
    table_paths = transfers.import_tables(source, TABLES, target_dir)
    return IMPORT_TEXT_FORMAT.read(
        spark, table_paths[PAYMENTS_TABLE], SCHEMAS[PAYMENTS_TABLE]
    )


def shop_external_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole shop database as external text tables, and audit every column."""
    warehouse = CatalogStore.scratch(
        spark, "shop_external", "Text copies of the shop's tables"
    )
    transfers.import_database(ParquetSource(spark, data_dir, TABLES), warehouse)
    return transfers.audit_warehouse(warehouse)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constraint violations in shop tables and null or duplicate app ids in game listings."""
    listing_rules = TableRules("listing_id", (NotNull("app_id"), Unique("app_id")))
    rules = {**TABLE_CONSTRAINTS, "game_listings": listing_rules}
    return find_violations(
        {name: read_table(spark, data_dir, name) for name in rules}, rules
    )


def order_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute order totals from their line items and return the refreshed orders."""
    orders, items = (
        read_table(spark, data_dir, name) for name in (ORDERS_TABLE, ITEMS_TABLE)
    )
    return upkeep.refresh_order_totals(
        orders, items, FolderStore.scratch(spark, "shop")
    )


def payments_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the payments table, backfill missing payments for settled orders and return the copy."""
    target = FolderStore.scratch(spark, "shop")
    target.replace(PAYMENTS_TABLE, read_table(spark, data_dir, PAYMENTS_TABLE))
    return upkeep.backfill_payments(read_table(spark, data_dir, ORDERS_TABLE), target)


def _rebuild_and_read(table: str, summary: DataFrame) -> DataFrame:
    target = FolderStore.scratch(summary.sparkSession, "shop")
    analytics.rebuild_summary_table(target, table, summary)
    return target.read(table)
