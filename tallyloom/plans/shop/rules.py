"""Table names, constraints and order status filters for the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.operators.constraints import (
    ForeignKey,
    MaxLength,
    NotNull,
    OneOf,
    TableRules,
)

ORDERS_TABLE = "shop_orders"
ITEMS_TABLE = "shop_order_items"
PAYMENTS_TABLE = "shop_payments"
TABLES = (ORDERS_TABLE, ITEMS_TABLE, PAYMENTS_TABLE)

# Allowed values for the two status columns in the order database.
ORDER_STATUSES = ("pending", "paid", "shipped", "cancelled")
PAYMENT_STATUSES = ("success", "failed", "pending")

_ORDER_FK_CONSTRAINTS = (
    NotNull("order_id"),
    ForeignKey("order_id", ORDERS_TABLE, "order_id"),
)

TABLE_CONSTRAINTS = {
    ORDERS_TABLE: TableRules(
        "order_id", (NotNull("user_id"), OneOf("order_status", ORDER_STATUSES))
    ),
    ITEMS_TABLE: TableRules(
        "order_item_id",
        (
            *_ORDER_FK_CONSTRAINTS,
            NotNull("product_id"),
            NotNull("quantity"),
            NotNull("unit_price"),
        ),
    ),
    PAYMENTS_TABLE: TableRules(
        "payment_id",
        (
            *_ORDER_FK_CONSTRAINTS,
            OneOf("payment_status", PAYMENT_STATUSES),
            MaxLength("payment_method", 50),
        ),
    ),
}


def filter_non_cancelled_orders(orders: DataFrame) -> DataFrame:
    """Return non-cancelled orders, including pending ones. Null statuses are excluded."""
    return orders.filter(col("order_status") != "cancelled")


def filter_settled_orders(orders: DataFrame) -> DataFrame:
    """Return paid or shipped orders, which count toward revenue."""
    return orders.filter(col("order_status").isin("paid", "shipped"))
