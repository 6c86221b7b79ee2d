"""Look up records by ID, and search or delete them by region, series and year."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.operators.changes import delete_where
from tallyloom.operators.ordering import number_rows, top_k
from tallyloom.plans.population import history
from tallyloom.plans.population.yearbooks import FIELDS, RECORDS_TABLE
from tallyloom.sources.stores import Store

logger = logging.getLogger(__name__)

MAX_PAGE_SIZE = 1000
# Pages up to this position use a top-k query; deeper pages need a distributed sort.
SHALLOW_PAGINATION_LIMIT = 2 * MAX_PAGE_SIZE


class UnfilteredDeleteError(ValueError):
    """Raised when a delete has no filter and ``delete_all`` is not set."""


@dataclass(frozen=True)
class RecordFilter:
    """Filter conditions combined with AND; ``None`` and empty values are ignored.

    ``region`` and ``series`` are case-insensitive substring matches that support the SQL LIKE
    wildcards ``%`` and ``_``. ``year`` must match exactly.
    """

    region: str | None = None
    series: str | None = None
    year: str | None = None

    def is_empty(self) -> bool:
        """Return whether the filter has no conditions and so matches every record."""
        return not (self.region or self.series or self.year)

    def condition(self) -> Column:
        """Build the filter predicate. A condition on a null field evaluates to null."""
        patterns = {"region_country_area": self.region, "series": self.series}
        predicates = [
            col(field).ilike("%" + pattern.replace("\\", "\\\\") + "%")
            for field, pattern in patterns.items()
            if pattern
        ]
        return reduce(
            and_, predicates, col("year") == self.year if self.year else lit(True)
        )


def search_records(
    records: DataFrame, record_filter: RecordFilter, offset: int = 0, limit: int = 100
) -> DataFrame:
    """Return a page of matching records, each with its ``position`` among all matches by ID."""
    if not 1 <= limit <= MAX_PAGE_SIZE or offset < 0:
        raise ValueError(
            f"a page needs a limit from 1 to {MAX_PAGE_SIZE} and an offset from 0"
        )
    matches = records.filter(record_filter.condition())
    page_end = offset + limit
    if page_end <= SHALLOW_PAGINATION_LIMIT:
        numbered = top_k(matches, ["id"], page_end)
    else:
        numbered = number_rows(matches, "position", ["id"])
    position = col("position").cast("bigint")
    return numbered.filter(position.between(offset + 1, page_end)).select(
        position, *records.columns
    )


def lookup_records(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per distinct requested ``id``, with a ``found`` flag and its record if any."""
    existing = records.withColumn("found", lit(True))
    joined = ids.select("id").distinct().join(existing, "id", "left")
    return joined.fillna(False, "found").select("id", "found", *FIELDS)


def delete_matching(
    target: Store, record_filter: RecordFilter, delete_all: bool = False
) -> int:
    """Delete the stored records that match the filter and return the number deleted.

    An empty filter would delete every record, so it is rejected unless ``delete_all`` is set.
    """
    if record_filter.is_empty() and not delete_all:
        raise UnfilteredDeleteError("give at least one filter, or set delete_all")
    change = delete_where(target.read(RECORDS_TABLE), record_filter.condition())
    deleted_count = change.affected.count()
    if deleted_count:
        history.store_high_water_marks(
            target, history.get_high_water_marks(target, target.read(RECORDS_TABLE))
        )
        target.replace(RECORDS_TABLE, change.table)
    logger.info(
        "%s: deleted %d records matching %s",
        RECORDS_TABLE,
        deleted_count,
        record_filter,
    )
    return deleted_count
