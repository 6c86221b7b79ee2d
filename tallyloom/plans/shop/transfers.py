"""Full-table transfers between a database, delimited text files and the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallyloom.operators.constraints import (
    TableRules,
    sort_tables_by_dependency,
    validate_rows,
)
from tallyloom.operators.statistics import profile_columns
from tallyloom.sources import filesystem
from tallyloom.sources.delimited import (
    IMPORT_TEXT_FORMAT,
    WAREHOUSE_TEXT_FORMAT,
    TextFormat,
)
from tallyloom.sources.spark_catalog import CatalogStore
from tallyloom.sources.stores import Source, Store
from tallyloom.sources.versions import VersionedFolder
from tallyloom.workspace import materialize, run_for_each

logger = logging.getLogger(__name__)


def import_tables(
    source: Source,
    tables: Sequence[str],
    target_dir: str,
    text_format: TextFormat = IMPORT_TEXT_FORMAT,
) -> dict[str, str]:
    """Copy the given tables to text files under ``target_dir`` and return each table's new path.

    Each copy becomes the current version of ``<target_dir>/<table>`` only after it has been
    fully written.
    """

    def import_table(table: str) -> str:
        folder = VersionedFolder(source.spark, f"{target_dir}/{table}")
        return text_format.publish(source.read(table), folder)

    return run_for_each(source.spark, import_table, tables)


def import_database(
    source: Source,
    warehouse: CatalogStore,
    text_format: TextFormat = IMPORT_TEXT_FORMAT,
) -> None:
    """Copy every table to text files in the warehouse and register each as an external table.

    Raises ``FileExistsError`` before copying anything if a target directory already exists.
    """
    spark = source.spark
    table_paths = {table: f"{warehouse.location}/{table}" for table in source.tables()}
    existing_paths = [
        path for path in table_paths.values() if filesystem.exists(spark, path)
    ]
    if existing_paths:
        raise FileExistsError(f"already imported: {', '.join(existing_paths)}")

    def import_table(table: str) -> None:
        df = source.read(table)
        text_format.write(df, table_paths[table])
        warehouse.create_external(table, df.schema, table_paths[table], text_format)

    warehouse.create_namespace()
    run_for_each(spark, import_table, table_paths)
    _verify_tables_exist(warehouse, list(table_paths))


def audit_warehouse(warehouse: CatalogStore) -> DataFrame:
    """Return row, null and distinct counts for every column, reading tables through the catalog."""
    profiles = [
        profile_columns(warehouse.read(table), distinct=True).select(
            lit(table).alias("table_name"),
            "column_name",
            "position",
            lit(warehouse.is_external(table)).alias("is_external"),
            "row_count",
            "null_count",
            "distinct_count",
        )
        for table in warehouse.tables()
    ]
    return reduce(DataFrame.unionByName, profiles)


def create_managed_tables(
    warehouse: CatalogStore, schemas: Mapping[str, StructType]
) -> None:
    """Create the namespace and empty managed tables, leaving existing ones unchanged."""
    for table, schema in schemas.items():
        warehouse.create(table, schema)
    _verify_tables_exist(warehouse, list(schemas))


def export_tables(
    warehouse_dir: str,
    target: Store,
    rules: Mapping[str, TableRules],
    text_format: TextFormat = WAREHOUSE_TEXT_FORMAT,
) -> DataFrame:
    """Load ``<warehouse_dir>/<table>`` into the existing tables of ``target``, parents first.

    Invalid rows are quarantined in ``<table>_refused`` with a rejection reason instead of failing
    the load. Keys already in the target are skipped, so the job is safe to rerun.
    Returns the ``outcome`` of every row: ``inserted`` or its rejection reason.
    """
    loaded_tables: dict[str, DataFrame] = {}
    outcomes = []
    for table in sort_tables_by_dependency(rules):
        primary_key = rules[table].key
        existing_df = target.read(table)
        incoming_df = text_format.read(
            target.spark, f"{warehouse_dir}/{table}", existing_df.schema
        )
        existing_keys = existing_df.select(primary_key, lit(True).alias("_held"))
        # Materialize validation results before writing, or a retried task would see the new rows.
        validated_df = materialize(
            validate_rows(incoming_df, rules[table], loaded_tables).join(
                existing_keys, primary_key, "left"
            )
        )
        is_valid = col("refusal").isNull()
        new_rows = validated_df.filter(is_valid & col("_held").isNull())
        target.append(table, new_rows.select(existing_df.columns))
        target.replace(f"{table}_refused", validated_df.filter(~is_valid).drop("_held"))
        loaded_tables[table] = target.read(table)
        outcomes.append(
            validated_df.select(
                lit(table).alias("table_name"),
                col(primary_key).alias("row_id"),
                coalesce("refusal", lit("inserted")).alias("outcome"),
            )
        )
    return reduce(DataFrame.unionByName, outcomes)


def _verify_tables_exist(
    warehouse: CatalogStore, expected_tables: Sequence[str]
) -> None:
    namespace_exists = warehouse.namespace.lower() in warehouse.namespaces()
    existing_tables = warehouse.tables() if namespace_exists else []
    missing_tables = [
        table for table in expected_tables if table.lower() not in existing_tables
    ]
    if missing_tables:
        raise RuntimeError(
            f"{warehouse.namespace} does not list {', '.join(missing_tables)}"
        )
    logger.info("%s holds %s", warehouse.namespace, ", ".join(existing_tables))
