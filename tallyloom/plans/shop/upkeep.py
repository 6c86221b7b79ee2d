"""Maintenance jobs that reconcile the shop's orders, items and payments tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.operators.changes import (
    apply_defaults,
    get_max_key,
    update_from_aggregate,
)
from tallyloom.operators.joins import find_childless_parents
from tallyloom.operators.ordering import number_rows
from tallyloom.plans.shop.rules import (
    ORDERS_TABLE,
    PAYMENTS_TABLE,
    filter_settled_orders,
)
from tallyloom.plans.shop.summaries import items_total
from tallyloom.sources.stores import Store

logger = logging.getLogger(__name__)


def refresh_order_totals(
    orders: DataFrame, items: DataFrame, target: Store
) -> DataFrame:
    """Recompute each order's total from its items, then write and return the orders table.

    An order without items keeps its total. Adds ``previous_total`` and ``changed`` audit columns.
    """
    total = col("total_amount")
    previous_total = col("previous_total")
    baseline_df = orders.withColumn("previous_total", total)
    refreshed_df = update_from_aggregate(
        baseline_df, items, "order_id", "total_amount", items_total()
    )
    stored_df = target.replace(
        ORDERS_TABLE,
        refreshed_df.withColumn("changed", ~total.eqNullSafe(previous_total)),
    )
    logger.info(
        "%s: changed %d totals", ORDERS_TABLE, stored_df.filter("changed").count()
    )
    return stored_df


def backfill_payments(orders: DataFrame, target: Store) -> DataFrame:
    """Append a successful payment for each settled order that has no payment of any status.

    New IDs follow the current maximum ``payment_id``, in ``order_id`` order. Returns the full
    updated table, with ``is_new`` flagging the appended rows.
    """
    payments = target.read(PAYMENTS_TABLE)
    max_payment_id = get_max_key(payments, "payment_id")
    unpaid_orders = find_childless_parents(
        filter_settled_orders(orders), payments, "order_id"
    ).select("order_id", col("order_date").alias("paid_at"))
    numbered_df = number_rows(
        unpaid_orders, "payment_id", ["order_id"], start=max_payment_id + 1
    )
    new_payments = apply_defaults(
        numbered_df, payments.schema, {"payment_status": "success"}
    )
    target.append(PAYMENTS_TABLE, new_payments)
    return target.read(PAYMENTS_TABLE).withColumn(
        "is_new", col("payment_id") > max_payment_id
    )
