"""Parse JSON documents into typed tables, tolerating missing fields and type mismatches."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from tallyloom.functions.documents import parse_json_object, typed_value
from tallyloom.operators.partitioning import (
    MIN_REPARTITION_TEXT_BYTES,
    repartition_for_decoding,
)
from tallyloom.operators.reshape import with_column_evaluated_once
from tallyloom.sources.stores import Source, Store, replace_tables
from tallyloom.workspace import materialize

MALFORMED_DOCUMENTS_TABLE = "broken_documents"

# The top-level fields of each collection, with their types.
COLLECTION_FIELDS = {
    "departments": {"name": "string"},
    "employees": {
        "name": "string",
        "age": "bigint",
        "salary": "bigint",
        "department_id": "string",
    },
    "projects": {"title": "string", "employee_id": "string"},
}


class CompanyTables(NamedTuple):
    """The three collections as tables, each keyed by ``doc_id``."""

    departments: DataFrame
    employees: DataFrame
    projects: DataFrame

    @classmethod
    def parse(cls, documents: DataFrame) -> CompanyTables:
        """Parse an export into tables. Malformed documents are kept as rows with null fields."""
        return cls(**_split_by_collection(_parse_documents(documents)))

    @classmethod
    def read(cls, source: Source) -> CompanyTables:
        """Read the collection tables written by ``load_documents``."""
        return cls(*map(source.read, cls._fields))

    def stacked(self) -> DataFrame:
        """Union all collections into one DataFrame, filling missing columns with null."""
        tagged_tables = [
            table.select(
                "doc_id", lit(name).alias("collection_name"), *COLLECTION_FIELDS[name]
            )
            for name, table in self._asdict().items()
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_tables
        )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a JSON Lines database export from ``<export_dir>/<collection>.json``.

    Object IDs of the form ``{"$oid": "..."}`` are converted to plain strings.
    """
    body = regexp_replace("value", r'\{\s*"\$oid"\s*:\s*("[0-9a-f]{24}")\s*\}', "$1")
    # A truncated document is invalid JSON, but a regex can still extract its leading ID.
    leading_id = regexp_extract("body", r'^\s*\{\s*"_id"\s*:\s*"([^"]+)"', 1)
    doc_id = coalesce(nullif(leading_id, lit("")), get_json_object("body", "$._id"))
    collections = [
        spark.read.text(f"{export_dir}/{name}.json")
        .select(body.alias("body"))
        .select(doc_id.alias("doc_id"), lit(name).alias("collection_name"), "body")
        for name in COLLECTION_FIELDS
    ]
    return reduce(DataFrame.unionByName, collections)


def load_documents(documents: DataFrame, target: Store) -> DataFrame:
    """Overwrite the stored collections with an export and return all parsed documents.

    Malformed documents are also written to a separate table with their raw text.
    """
    parsed = _parse_documents(documents)
    malformed = parsed.filter(~col("is_valid")).select(
        "doc_id", "collection_name", "body"
    )
    replace_tables(
        target, {**_split_by_collection(parsed), MALFORMED_DOCUMENTS_TABLE: malformed}
    )
    return parsed.drop("body")


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Parse documents into typed columns, keeping the raw ``body`` only for malformed ones.

    Parsing is far more expensive than any downstream step, so the result is materialized.
    """
    field_types = {
        name: dtype
        for fields in COLLECTION_FIELDS.values()
        for name, dtype in fields.items()
    }
    collection = col("collection_name")
    parsed = col("parsed")

    def extract_field(field: str) -> Column:
        collections_with_field = [
            name for name, fields in COLLECTION_FIELDS.items() if field in fields
        ]
        return when(
            collection.isin(collections_with_field),
            typed_value(parsed[field], field_types[field]),
        )

    supported_docs = documents.filter(collection.isin(*COLLECTION_FIELDS))
    repartitioned = repartition_for_decoding(
        supported_docs, "doc_id", MIN_REPARTITION_TEXT_BYTES
    )
    typed_docs = with_column_evaluated_once(
        repartitioned, "parsed", parse_json_object(col("body"), field_types)
    ).select(
        "doc_id",
        collection,
        parsed.isNotNull().alias("is_valid"),
        *[extract_field(field).alias(field) for field in field_types],
        when(parsed.isNull(), col("body")).alias("body"),
    )
    return materialize(typed_docs)


def _split_by_collection(parsed: DataFrame) -> dict[str, DataFrame]:
    return {
        name: parsed.filter(col("collection_name") == name).select("doc_id", *fields)
        for name, fields in COLLECTION_FIELDS.items()
    }
