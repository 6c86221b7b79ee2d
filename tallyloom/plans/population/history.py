"""Edit journal and high-water marks that prevent id reuse and keep edit requests idempotent."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tallyloom.sources.stores import Store

JOURNAL_TABLE = "edit_journal"
HIGH_WATER_MARKS_TABLE = "population_marks"


class HighWaterMarks(NamedTuple):
    """The maximum id ever stored and the last journal run merged into the records."""

    last_id: int
    merged_run: int


def get_high_water_marks(target: Store, records: DataFrame) -> HighWaterMarks:
    """Return the stored high-water marks, advancing ``last_id`` if ``records`` has a higher id."""
    stored_marks = (
        target.read(HIGH_WATER_MARKS_TABLE).first()
        if HIGH_WATER_MARKS_TABLE in target.tables()
        else None
    )
    last_id, merged_run = stored_marks or (None, 0)
    max_id = records.agg(greatest(F.max("id"), lit(last_id))).first()[0]
    return HighWaterMarks(max_id or 0, merged_run)


def store_high_water_marks(target: Store, marks: HighWaterMarks) -> None:
    """Overwrite the stored high-water marks."""
    columns = [
        lit(value).cast("bigint").alias(name) for name, value in marks._asdict().items()
    ]
    target.replace(
        HIGH_WATER_MARKS_TABLE, target.spark.range(0, 1, 1, 1).select(columns)
    )


def reset_edit_history(target: Store) -> None:
    """Truncate the edit journal and high-water marks, which are stale after a full reload."""
    for table in {JOURNAL_TABLE, HIGH_WATER_MARKS_TABLE}.intersection(target.tables()):
        target.replace(table, target.read(table).limit(0))
