"""Parallel reads and writes of relational database tables over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tallyloom.sources.stores import create_empty_df

logger = logging.getLogger(__name__)

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class JdbcStore:
    """A store backed by one database schema. ``namespace`` must match the database's casing.

    ``options`` (user, password, fetch size, etc.) are passed to Spark's JDBC source.
    ``connections`` limits concurrent tasks per table. Reads use that many range partitions on
    the table's ``split_by`` column, which defaults to its first column if that is an integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        namespace: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
        split_by: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._namespace = namespace
        self._options = {
            "url": url,
            "fetchsize": "10000",
            "batchsize": "10000",
            **(options or {}),
        }
        self._connections = connections
        self._split_by = dict(split_by or {})
        # Spark's JDBC catalog handles dialect-specific table listing and schema creation.
        catalog = f"database_{uuid.uuid4().hex}"
        spark.conf.set(f"spark.sql.catalog.{catalog}", _CATALOG_CLASS)
        for option, value in self._options.items():
            spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)
        self._in_catalog = f"{catalog}.`{namespace}`"

    def tables(self) -> list[str]:
        return sorted(self._spellings())

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self._table_options(name))
        return reader.options(**self._key_ranges(name)).load()

    def create(self, name: str, schema: StructType) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._in_catalog}")
        self._writer(name, create_empty_df(self.spark, schema)).mode("ignore").save()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's rows, preserving its keys, indexes and grants.

        Loads ``df`` into a staging table, then runs DELETE and INSERT in one transaction. Any
        write failure, including a constraint violation, leaves the existing rows intact.
        """
        self.create(name, df.schema)
        staging_name = f"staging_{uuid.uuid4().hex[:20]}"
        target_table, staging_table = (
            self._table_options(table)["dbtable"] for table in (name, staging_name)
        )
        column_name_map = {
            column.lower(): column for column in self._catalog_table(name).columns
        }
        columns = [column_name_map.get(column.lower(), column) for column in df.columns]
        columns_sql = ", ".join(map(self._dialect().quoteIdentifier, columns))
        self.create(staging_name, df.schema)
        try:
            self.append(staging_name, df)
            insert_sql = f"INSERT INTO {target_table} ({columns_sql}) SELECT * FROM {staging_table}"
            self._in_one_transaction(name, f"DELETE FROM {target_table}", insert_sql)
        finally:
            self._in_one_transaction(staging_name, f"DROP TABLE {staging_table}")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(name, df).mode("append").save()

    def _spellings(self) -> dict[str, str]:
        """Map normalized table names to their stored names, which some databases uppercase."""
        tables = self.spark.sql(f"SHOW TABLES IN {self._in_catalog}").collect()
        stored_names = [table.tableName for table in tables]
        return {name.lower() if name.isupper() else name: name for name in stored_names}

    def _catalog_table(self, name: str) -> DataFrame:
        return self.spark.table(
            f"{self._in_catalog}.`{self._spellings().get(name, name)}`"
        )

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _in_one_transaction(self, table: str, *statements: str) -> None:
        """Execute SQL statements in one transaction, using Spark's JDBC connection factory."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._table_options(table))
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        connection = self._dialect().createConnectionFactory(jdbc_options).apply(-1)
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _key_ranges(self, name: str) -> dict[str, object]:
        df = self._catalog_table(name)
        first_field = df.schema[0]
        default_col = (
            first_field.name if isinstance(first_field.dataType, IntegralType) else None
        )
        partition_col = self._split_by.get(name, default_col)
        if partition_col is None:
            logger.warning(
                "%s is read by a single task; name a column in split_by", name
            )
        lower_bound, upper_bound = (
            df.agg(F.min(partition_col), F.max(partition_col)).first()
            if partition_col
            else (None, None)
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": partition_col,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self._connections,
        }

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(**self._table_options(name))
        return writer.option("numPartitions", self._connections)

    def _table_options(self, name: str) -> dict[str, str]:
        return {**self._options, "dbtable": f"{self._namespace}.{name}"}
