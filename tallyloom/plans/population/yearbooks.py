"""Parse the lines of yearbook CSV files into records.

Every file has a title on its first line and the column header on its second.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from tallyloom.functions.text import parse_csv_record, is_csv_record
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.partitioning import (
    MIN_REPARTITION_TEXT_BYTES,
    repartition_for_decoding,
)
from tallyloom.operators.reshape import with_column_evaluated_once
from tallyloom.plans.population import history
from tallyloom.sources.delimited import CSV_WITH_HEADER
from tallyloom.sources.stores import FolderStore, Store
from tallyloom.workspace import materialize

logger = logging.getLogger(__name__)

RECORDS_TABLE = "population"
MALFORMED_LINES_TABLE = "malformed_lines"
REPAIRED_CSV_TABLE = "repaired_csv"

# Record fields, in source column order.
FIELDS = (
    "region_country_area",
    "population_density_surface_area",
    "year",
    "series",
    "value",
    "footnotes",
    "source",
)
# Header for the second column, which is unnamed in the source files.
AREA_COLUMN_HEADER = "Population, density and surface area"

_HEADER_LINE = 2


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed data lines into records keyed by line id. Null footnotes become ''."""
    return _as_records(
        _parse_csv_fields(_select_data_lines(lines).filter("well_formed")), "line_id"
    )


def reload_records(lines: DataFrame, target: Store) -> int:
    """Overwrite the stored records with those parsed from ``lines`` and return the row count."""
    return _replace_records(parse_records(lines), target)


def reload_from_repaired_csv(csv_path: str, target: Store) -> int:
    """Overwrite the stored records from the ``repair_files`` CSV and return the row count.

    Records are assigned ids 1 to n, ordered by file name and row index. The row index is dropped.
    """
    schema = ", ".join(
        ["row_index bigint", *(f"{name} string" for name in (*FIELDS, "file_name"))]
    )
    repaired_df = CSV_WITH_HEADER.read(target.spark, csv_path, schema)
    numbered_df = number_rows(repaired_df, "id", ["file_name", "row_index"])
    return _replace_records(_as_records(numbered_df, "id"), target)


def repair_files(
    lines: DataFrame, target: FolderStore, folder_per_file: bool = False
) -> DataFrame:
    """Rewrite the files as standard CSV with a 0-based row index and return their rows.

    The output is one table with ``file_name`` as its last column. With ``folder_per_file`` it is
    partitioned by ``file_name`` instead, which suits a few files but not millions. Lines without
    exactly seven well-formed fields are quarantined with their file name and line number.
    """
    validated_df = materialize(_select_data_lines(lines).drop("line_id"))
    indexed_df = number_rows(
        validated_df.filter("well_formed"), "row_index", ["line_no"], ["file_name"], 0
    )
    repaired_df = _parse_csv_fields(
        indexed_df.sortWithinPartitions("file_name", "row_index")
    )
    aliased_columns = [
        col(field).alias(header)
        for field, header in zip(FIELDS, infer_column_headers(lines))
    ]
    CSV_WITH_HEADER.publish(
        repaired_df.select("row_index", *aliased_columns, "file_name"),
        target.folder(REPAIRED_CSV_TABLE),
        partition_by=["file_name"] if folder_per_file else [],
    )
    target.replace(
        MALFORMED_LINES_TABLE,
        validated_df.filter(~col("well_formed")).drop("well_formed"),
    )
    return _parse_csv_fields(indexed_df).select("file_name", "row_index", *FIELDS)


def infer_column_headers(lines: DataFrame) -> list[str]:
    """Infer column headers from the most common header line, naming the blank second column.

    Missing or duplicate headers fall back to the field name.
    """
    header_lines = lines.filter((col("line_no") == _HEADER_LINE) & _is_well_formed())
    most_common_df = (
        header_lines.groupBy("line_text")
        .count()
        .orderBy(desc("count"), "line_text")
        .limit(1)
    )
    header_row = most_common_df.select(
        parse_csv_record(col("line_text"), FIELDS)
    ).first()
    headers = list(header_row[0]) if header_row else list(FIELDS)
    headers[1] = AREA_COLUMN_HEADER
    lowercase_headers = [
        (header or "").lower() for header in ("row_index", *headers, "file_name")
    ]
    return [
        header if header and lowercase_headers.count(header.lower()) == 1 else field
        for header, field in zip(headers, FIELDS)
    ]


def _as_records(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(col(id_column).alias("id"), *FIELDS).fillna("", "footnotes")


def _replace_records(records: DataFrame, target: Store) -> int:
    row_count = target.replace(RECORDS_TABLE, records).count()
    history.reset_edit_history(target)
    logger.info("%s: loaded %d records", RECORDS_TABLE, row_count)
    return row_count


def _is_well_formed() -> Column:
    return is_csv_record(col("line_text"), len(FIELDS))


def _select_data_lines(lines: DataFrame) -> DataFrame:
    data_lines = repartition_for_decoding(
        lines.filter(col("line_no") > _HEADER_LINE),
        "line_id",
        MIN_REPARTITION_TEXT_BYTES,
    )
    return with_column_evaluated_once(data_lines, "well_formed", _is_well_formed())


def _parse_csv_fields(lines: DataFrame) -> DataFrame:
    parsed_df = lines.withColumn("record", parse_csv_record(col("line_text"), FIELDS))
    return parsed_df.select("*", "record.*")
