"""The shop's summary tables and headline metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyloom.functions.dates import utc_date
from tallyloom.functions.numbers import exact_ratio
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import number_rows
from tallyloom.plans.shop.rules import (
    filter_settled_orders,
    filter_non_cancelled_orders,
)


def items_total() -> Column:
    """Return an aggregate expression for the exact sum of item quantity times unit price."""
    return F.sum(col("quantity") * col("unit_price")).cast("decimal(22,2)")


def aggregate_orders_by_user(orders: DataFrame, run_date: date) -> DataFrame:
    """Compute the count, total spend and latest timestamp of each user's non-cancelled orders."""
    return (
        filter_non_cancelled_orders(orders)
        .groupBy("user_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_spent"),
            F.max("order_date").alias("last_order_at"),
            lit(run_date).alias("snapshot_date"),
        )
    )


def aggregate_sales_by_day(orders: DataFrame) -> DataFrame:
    """Compute settled order count, revenue and mean order value per UTC day. Supports streaming."""
    return (
        filter_settled_orders(orders)
        .groupBy(utc_date(col("order_date")).alias("sales_date"))
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            _exact_mean("total_amount", 2)
            .cast("decimal(12,2)")
            .alias("avg_order_value"),
        )
    )


def rank_products_by_revenue(
    orders: DataFrame, items: DataFrame, run_date: date
) -> DataFrame:
    """Rank all products sold in settled orders by descending revenue."""
    line_items = items.select("order_id", "product_id", "quantity", "unit_price")
    settled_items = lookup_join(
        line_items,
        filter_settled_orders(orders).select("order_id"),
        "order_id",
        "left_semi",
    )
    product_totals = settled_items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_sold"), items_total().alias("total_revenue")
    )
    ranked_df = number_rows(
        product_totals, "rank_position", [desc("total_revenue"), "product_id"]
    )
    return ranked_df.withColumn("snapshot_date", lit(run_date))


def compute_mean_lifetime_value(orders: DataFrame) -> DataFrame:
    """Compute the mean total spend per user on non-cancelled orders."""
    user_spend = (
        filter_non_cancelled_orders(orders)
        .groupBy("user_id")
        .agg(F.sum("total_amount").alias("spent"))
    )
    return user_spend.agg(
        *_build_metric_columns(
            "customer_ltv_avg", lit("average"), _exact_mean("spent", 4)
        )
    )


def compute_payment_status_shares(payments: DataFrame) -> DataFrame:
    """Compute the percentage of payments in each status."""
    percentage = exact_ratio(col("count") * 100, payments.agg(count("*")).scalar(), 4)
    counts = payments.groupBy("payment_status").count()
    return counts.select(
        *_build_metric_columns(
            "payment_success_rate", col("payment_status"), percentage
        )
    )


def compute_mean_order_value_by_status(orders: DataFrame) -> DataFrame:
    """Compute the mean order value per status, including cancelled orders."""
    means = orders.groupBy("order_status").agg(
        _exact_mean("total_amount", 4).alias("mean")
    )
    return means.select(
        *_build_metric_columns("avg_order_value", col("order_status"), col("mean"))
    )


def compute_headline_metrics(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union the three metrics into rows of ``query_name``, ``result_key`` and ``metric_value``."""
    return (
        compute_mean_lifetime_value(orders)
        .unionByName(compute_payment_status_shares(payments))
        .unionByName(compute_mean_order_value_by_status(orders))
    )


def _exact_mean(column: str, scale: int) -> Column:
    return exact_ratio(F.sum(column), count(column), scale)


def _build_metric_columns(name: str, key: Column, value: Column) -> list[Column]:
    return [
        lit(name).alias("query_name"),
        key.alias("result_key"),
        value.cast("decimal(18,4)").alias("metric_value"),
    ]
