"""Binning of values into labelled, right-closed intervals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode, when


@dataclass(frozen=True)
class Bands:
    """Labelled bins, where band ``i`` covers the interval ``(floors[i], floors[i + 1]]``.

    The last band has no upper bound. Values at or below the first lower bound are in no band, and
    equal lower bounds produce an empty band.
    """

    floors: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.floors) != len(self.labels) or list(self.floors) != sorted(
            self.floors
        ):
            raise ValueError("bands need one floor per label, in rising order")

    def order(self, value: Column) -> Column:
        """Return the 1-based index of the value's band, or null if no band matches."""
        band_index = lit(None).cast("int")
        for index, lower_bound in enumerate(self.floors, start=1):
            band_index = when(value > lower_bound, index).otherwise(band_index)
        return band_index

    def label(self, value: Column) -> Column:
        """Return the label of the value's band, or null if no band matches."""
        return get(lit(list(self.labels)), self.order(value) - 1)

    def table(self, spark: SparkSession, label_col: str, order_col: str) -> DataFrame:
        """Return one row per band, for reports that must include empty bands."""
        bands = spark.range(0, 1, 1, 1).select(posexplode(lit(list(self.labels))))
        return bands.select(
            col("col").alias(label_col), (col("pos") + 1).alias(order_col)
        )
