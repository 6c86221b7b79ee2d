"""Nightly job that rebuilds the summaries, appends to the metric log and builds top-N reports."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tallyloom.operators.changes import get_max_key
from tallyloom.operators.ordering import number_rows, top_k
from tallyloom.plans.shop import summaries
from tallyloom.plans.shop.rules import TABLES
from tallyloom.sources.stores import Source, Store
from tallyloom.sources.tables import read_with_schema
from tallyloom.workspace import run_for_each

logger = logging.getLogger(__name__)

USER_SUMMARY_TABLE = "user_order_summary"
DAILY_SUMMARY_TABLE = "daily_sales_summary"
PRODUCT_RANKING_TABLE = "product_sales_ranking"
METRIC_LOG_TABLE = "metric_log"

_METRIC_LOG_SCHEMA = """
    result_id bigint, query_name string, result_key string, metric_value decimal(18,4),
    generated_at timestamp"""


class AnalyticsRun(NamedTuple):
    """The row counts written per table and the top-N reports read from the summary tables."""

    rows_written: dict[str, int]
    leaders: DataFrame


def run_analytics(source: Source, target: Store, run_date: date) -> AnalyticsRun:
    """Rebuild the three summary tables and append one run to the metric log.

    The summaries are built concurrently. If one fails, it keeps its old rows and the job raises
    before any metrics are appended, so a retry completes the work without duplicating them.
    """
    orders, items, payments = (read_with_schema(source, name) for name in TABLES)
    builders = {
        USER_SUMMARY_TABLE: lambda: summaries.aggregate_orders_by_user(
            orders, run_date
        ),
        DAILY_SUMMARY_TABLE: lambda: summaries.aggregate_sales_by_day(orders),
        PRODUCT_RANKING_TABLE: lambda: summaries.rank_products_by_revenue(
            orders, items, run_date
        ),
    }

    # Creating the first table also creates the namespace. Do it up front to avoid a race condition.
    target.create(METRIC_LOG_TABLE, StructType.fromDDL(_METRIC_LOG_SCHEMA))
    rows_written = run_for_each(
        target.spark,
        lambda name: rebuild_summary_table(target, name, builders[name]()),
        builders,
    )
    metrics = summaries.compute_headline_metrics(orders, payments)
    rows_written[METRIC_LOG_TABLE] = append_metrics(target, metrics, run_date)
    return AnalyticsRun(rows_written, leaders(target))


def rebuild_summary_table(target: Store, table: str, summary: DataFrame) -> int:
    """Overwrite a summary table and return its new row count."""
    row_count = target.replace(table, summary).count()
    logger.info("%s: wrote %d rows", table, row_count)
    return row_count


def append_metrics(target: Store, metrics: DataFrame, run_date: date) -> int:
    """Append a run to the metric log with auto-increment ids and return the appended row count."""
    target.create(METRIC_LOG_TABLE, StructType.fromDDL(_METRIC_LOG_SCHEMA))
    next_id = get_max_key(target.read(METRIC_LOG_TABLE), "result_id") + 1
    timestamped_df = metrics.withColumn(
        "generated_at", lit(datetime.combine(run_date, time(), UTC))
    )
    entries = number_rows(timestamped_df, "result_id", start=next_id)
    target.append(METRIC_LOG_TABLE, entries)
    row_count = entries.count()
    logger.info("%s: appended %d rows from id %d", METRIC_LOG_TABLE, row_count, next_id)
    return row_count


def leaders(target: Store, limit: int = 10) -> DataFrame:
    """Return the top spenders, latest days and top products by revenue from the summary tables."""

    def build_report(
        name: str, table: str, subject_column: str, amount_column: str, sort_column: str
    ) -> DataFrame:
        return top_k(
            target.read(table), [desc(sort_column), subject_column], limit
        ).select(
            lit(name).alias("report"),
            "position",
            col(subject_column).cast("string").alias("subject"),
            col(amount_column).cast("decimal(22,2)").alias("amount"),
        )

    reports = [
        build_report(
            "top_users", USER_SUMMARY_TABLE, "user_id", "total_spent", "total_spent"
        ),
        build_report(
            "recent_days",
            DAILY_SUMMARY_TABLE,
            "sales_date",
            "total_revenue",
            "sales_date",
        ),
        build_report(
            "top_products",
            PRODUCT_RANKING_TABLE,
            "product_id",
            "total_revenue",
            "total_revenue",
        ),
    ]
    return reduce(DataFrame.unionByName, reports)
