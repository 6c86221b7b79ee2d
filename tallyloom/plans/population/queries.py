"""Entry points that run the population jobs on a directory of input tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.operators.changes import get_max_key
from tallyloom.plans.population import edits, filters, yearbooks
from tallyloom.plans.population.filters import RecordFilter
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize

logger = logging.getLogger(__name__)

# Saved searches: filter, offset and limit.
SEARCHES = {
    "by_series": (RecordFilter(series="aged%(_)", year="2018"), 0, 100),
    "by_region": (RecordFilter(region="n_1", series="RESIDENTS"), 5, 1000),
    "everything": (RecordFilter(region="", series="", year=""), 200, 100),
}
# Delete requests in execution order: filter and ``delete_all``.
DELETIONS = (
    (RecordFilter(series="SHARE%(_)", year="2008"), False),
    (RecordFilter(), False),
    (RecordFilter(region="n0"), True),
)


def population_csv_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the yearbook files as standard CSV and return their indexed rows."""
    return yearbooks.repair_files(
        _read_population_lines(spark, data_dir),
        FolderStore.scratch(spark, "population"),
    )


def population_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an initial load with a full reload and return the stored records."""
    target = _create_loaded_store(spark, data_dir)
    yearbooks.reload_records(_read_population_lines(spark, data_dir), target)
    return target.read(yearbooks.RECORDS_TABLE)


def population_repaired_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the files, load the repaired CSV and return the stored records."""
    target = FolderStore.scratch(spark, "population")
    yearbooks.repair_files(_read_population_lines(spark, data_dir), target)
    yearbooks.reload_from_repaired_csv(
        target.folder(yearbooks.REPAIRED_CSV_TABLE).current(), target
    )
    return target.read(yearbooks.RECORDS_TABLE)


def population_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edit requests into the stored records and return the result."""
    target = _create_loaded_store(spark, data_dir)
    edits.apply_edits(read_table(spark, data_dir, "population_edits"), target)
    return target.read(yearbooks.RECORDS_TABLE)


def population_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each edit request was applied, was invalid or targeted a missing record."""
    record_ids = materialize(
        yearbooks.parse_records(_read_population_lines(spark, data_dir)).select("id")
    )
    requests = edits.validate_requests(read_table(spark, data_dir, "population_edits"))
    outcomes = edits.resolve_request_outcomes(
        requests, record_ids, get_max_key(record_ids, "id")
    )
    return outcomes.select("edit_id", "outcome", "affected_id")


def population_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of results for each saved search."""
    records = materialize(
        yearbooks.parse_records(_read_population_lines(spark, data_dir))
    )
    pages = [
        filters.search_records(records, *search_args).select(
            lit(name).alias("search_name"), "*"
        )
        for name, search_args in SEARCHES.items()
    ]
    return reduce(DataFrame.unionByName, pages)


def population_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the loaded record, if any, for each id referenced by an edit request."""
    requests = read_table(spark, data_dir, "population_edits")
    requested_ids = requests.select(col("record_id").alias("id")).dropna()
    return filters.lookup_records(
        yearbooks.parse_records(_read_population_lines(spark, data_dir)), requested_ids
    )


def population_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delete requests, rejecting the unfiltered one, and return the remaining records."""
    target = _create_loaded_store(spark, data_dir)
    for record_filter, delete_all in DELETIONS:
        try:
            filters.delete_matching(target, record_filter, delete_all)
        except filters.UnfilteredDeleteError as exc:
            logger.info("delete request refused: %s", exc)
    return target.read(yearbooks.RECORDS_TABLE)


def _read_population_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "population_lines")


def _create_loaded_store(spark: SparkSession, data_dir: str) -> FolderStore:
    target = FolderStore.scratch(spark, "population")
    yearbooks.reload_records(_read_population_lines(spark, data_dir), target)
    return target
