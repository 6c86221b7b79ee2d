"""Streaming aggregation of orders into daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.shop.summaries import aggregate_sales_by_day
from tallyloom.streaming.sinks import KeyedTable, StreamTarget


def daily_sales(target: StreamTarget) -> KeyedTable:
    """Return the output table of order count, revenue and average order value per day."""
    return target.table("daily_sales", "sales_date")


def start_daily_sales(orders_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start a query that upserts the daily aggregates affected by each batch of orders.

    State is only one row per day, so no watermark is used and late orders are always counted.
    """
    return target.start(
        aggregate_sales_by_day(orders_df), daily_sales(target).upsert, "update"
    )
