"""Schema migration that adds and backfills date columns on an existing ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from tallyloom.plans.films.warehouse import with_rating_dates
from tallyloom.sources.spark_catalog import CatalogStore
from tallyloom.workspace import materialize

_DATE_COLUMNS = {"rating_date": "date", "rating_month": "int", "rating_year": "int"}


def add_rating_dates(store: CatalogStore, table: str) -> DataFrame:
    """Add date, month and year columns to a table's schema and backfill them from ``rated_at``.

    Adding columns is metadata-only. The backfill writes new files and points the table at them,
    so a failure leaves the existing rows intact. Each step is skipped if already applied.
    Returns the row count and rating sum per day after each ``stage``.
    """
    existing = {name.lower() for name in store.read(table).columns}
    missing = [
        f"{name} {dtype}"
        for name, dtype in _DATE_COLUMNS.items()
        if name not in existing
    ]
    if missing:
        store.add_columns(table, StructType.fromDDL(", ".join(missing)))
    pre_backfill_totals = _materialize_rating_totals(store.read(table), "added")

    dates = struct(*_DATE_COLUMNS)
    backfilled = with_rating_dates(store.read(table).withColumn("_old_dates", dates))
    if not backfilled.filter(dates != col("_old_dates")).isEmpty():
        store.replace(table, backfilled.drop("_old_dates"))
    return pre_backfill_totals.union(
        _materialize_rating_totals(store.read(table), "filled")
    )


def _materialize_rating_totals(ratings: DataFrame, stage: str) -> DataFrame:
    by_date = ratings.groupBy(lit(stage).alias("stage"), *_DATE_COLUMNS)
    return materialize(
        by_date.agg(count("*").alias("row_count"), F.sum("rating").alias("rating_sum"))
    )
