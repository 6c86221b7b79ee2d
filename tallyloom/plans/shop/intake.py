"""Insert rows into tables with auto-increment ids and column defaults."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.operators.changes import apply_defaults, get_max_key
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import number_rows
from tallyloom.plans.shop.rules import ITEMS_TABLE, ORDERS_TABLE, PAYMENTS_TABLE
from tallyloom.sources.spark_catalog import CatalogStore
from tallyloom.workspace import materialize, run_for_each

logger = logging.getLogger(__name__)

# Optional column that orders and identifies incoming rows. It is not stored.
ARRIVAL_COLUMN = "arrival_no"

_DEFAULTS_TABLE_PROPERTY = "tallyloom.defaults"


@dataclass(frozen=True)
class ColumnDefaults:
    """Defaults for omitted columns: an auto-increment id, the insert timestamp or a constant."""

    automatic_id: str | None = None
    insert_times: Sequence[str] = ()
    constants: Mapping[str, str | int | float | bool] = field(default_factory=dict)


SHOP_DEFAULTS = {
    ORDERS_TABLE: ColumnDefaults("order_id", insert_times=["order_date"]),
    ITEMS_TABLE: ColumnDefaults("order_item_id"),
    PAYMENTS_TABLE: ColumnDefaults("payment_id"),
}


class IngestResult(NamedTuple):
    """The rows inserted into a table, with their generated ids, and the rejected rows."""

    inserted: DataFrame
    refused: DataFrame


def set_column_defaults(
    warehouse: CatalogStore, defaults: Mapping[str, ColumnDefaults]
) -> None:
    """Save column defaults as table properties so that later inserts apply them."""
    for table, table_defaults in defaults.items():
        warehouse.set_property(
            table, _DEFAULTS_TABLE_PROPERTY, json.dumps(asdict(table_defaults))
        )


def insert_batch(
    warehouse: CatalogStore, table: str, df: DataFrame, now: datetime
) -> DataFrame:
    """Append a batch and return its rows with generated ids and column defaults applied.

    Generated ids are consecutive after the maximum stored id, ordered by ``arrival_no`` if present.
    Omitted columns without a default are stored as null. Explicit nulls are preserved.
    """
    existing_df = warehouse.read(table)
    defaults = ColumnDefaults(
        **json.loads(warehouse.properties(table).get(_DEFAULTS_TABLE_PROPERTY, "{}"))
    )
    if (id_column := defaults.automatic_id) and id_column not in df.columns:
        order_by = [ARRIVAL_COLUMN] if ARRIVAL_COLUMN in df.columns else []
        df = number_rows(
            df,
            id_column,
            order_by,
            start=max(get_max_key(existing_df, id_column), 0) + 1,
        )
    default_values = {**defaults.constants, **dict.fromkeys(defaults.insert_times, now)}
    df = df.withColumns(
        {
            name: lit(value)
            for name, value in default_values.items()
            if name not in df.columns
        }
    )
    warehouse.append(table, apply_defaults(df.drop(ARRIVAL_COLUMN), existing_df.schema))
    return df


def ingest_orders(
    warehouse: CatalogStore, batches: Mapping[str, DataFrame], now: datetime
) -> dict[str, IngestResult]:
    """Insert new orders, then insert their items and payments with the generated order ids.

    In incoming items and payments, ``order_id`` references the parent order's ``arrival_no``. Rows
    with no matching order in the batch are rejected.
    """
    orders = insert_batch(warehouse, ORDERS_TABLE, batches[ORDERS_TABLE], now)
    id_mapping = orders.select(
        col(ARRIVAL_COLUMN).alias("order_id"), col("order_id").alias("new_id")
    )

    def ingest_table(table: str) -> IngestResult:
        if table == ORDERS_TABLE:
            result = IngestResult(orders, orders.limit(0))
        else:
            joined_df = materialize(lookup_join(batches[table], id_mapping, "order_id"))
            matched_df = joined_df.dropna(subset="new_id").withColumn(
                "order_id", col("new_id")
            )
            inserted_df = insert_batch(warehouse, table, matched_df.drop("new_id"), now)
            result = IngestResult(
                inserted_df, joined_df.filter(col("new_id").isNull()).drop("new_id")
            )
        logger.info(
            "%s: inserted %d rows, refused %d", table, *(df.count() for df in result)
        )
        return result

    return run_for_each(warehouse.spark, ingest_table, batches)
