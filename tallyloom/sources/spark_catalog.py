"""Managed and external tables in one namespace of the Spark catalog."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.operators.reshape import conform_to_schema
from tallyloom.sources import filesystem
from tallyloom.sources.delimited import TextFormat
from tallyloom.sources.versions import VersionedFolder
from tallyloom.workspace import new_scratch_path


@dataclass(frozen=True)
class CatalogStore:
    """A store backed by a catalog ``namespace``, queryable by any SQL user of that catalog."""

    spark: SparkSession
    namespace: str
    location: str
    comment: str = ""

    @classmethod
    def scratch(
        cls, spark: SparkSession, prefix: str, comment: str = ""
    ) -> CatalogStore:
        """Return a store with a unique namespace, located in the shared scratch directory."""
        namespace = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, namespace, new_scratch_path(spark, prefix), comment)

    def create_namespace(self) -> None:
        """Create the namespace with its comment and location if it does not exist."""
        location = filesystem.qualify_path(self.spark, self.location)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)} "
            f"COMMENT {_quote_string_literal(self.comment)} LOCATION {_quote_string_literal(location)}"
        )

    def namespaces(self) -> list[str]:
        """List all namespaces in the catalog."""
        return sorted(
            row.namespace for row in self.spark.sql("SHOW NAMESPACES").collect()
        )

    def tables(self) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.namespace)}"
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def is_external(self, name: str) -> bool:
        """Return whether the table is external, meaning that dropping it keeps its data files."""
        return self.spark.catalog.getTable(self._table(name)).tableType == "EXTERNAL"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._table(name))

    def create(self, name: str, schema: StructType) -> None:
        self._declare(name, schema, "USING parquet")

    def create_external(
        self, name: str, schema: StructType, path: str, text_format: TextFormat
    ) -> None:
        """Create an external table over existing delimited files if the table does not exist."""
        options = ", ".join(
            f"{_quote_string_literal(key)} {_quote_string_literal(value)}"
            for key, value in text_format.options.items()
        )
        location = _quote_string_literal(filesystem.qualify_path(self.spark, path))
        self._declare(
            name, schema, f"USING csv OPTIONS ({options}) LOCATION {location}"
        )

    def add_columns(self, name: str, columns: StructType) -> None:
        """Add columns to a table. The new columns are null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self._table(name)} ADD COLUMNS ({columns.toDDL()})"
        )

    def set_property(self, name: str, key: str, value: str) -> None:
        """Set a table property."""
        property_sql = f"{_quote_string_literal(key)} = {_quote_string_literal(value)}"
        self.spark.sql(
            f"ALTER TABLE {self._table(name)} SET TBLPROPERTIES ({property_sql})"
        )

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._table(name)}").collect())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version, then update the table location. A failure keeps the old data."""
        self.create(name, df.schema)
        with VersionedFolder(
            self.spark, f"{self.location}/{name}.versions"
        ).new_version() as path:
            conform_to_schema(df, self.read(name).schema).write.parquet(path)
        location = _quote_string_literal(filesystem.qualify_path(self.spark, path))
        self.spark.sql(f"ALTER TABLE {self._table(name)} SET LOCATION {location}")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        conform_to_schema(df, self.read(name).schema).write.insertInto(
            self._table(name)
        )

    def _declare(self, name: str, schema: StructType, storage_clause: str) -> None:
        self.create_namespace()
        columns_ddl = schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table(name)} ({columns_ddl}) {storage_clause}"
        )

    def _table(self, name: str) -> str:
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
