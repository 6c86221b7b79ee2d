"""Storage interfaces for reading and writing tables.

Jobs are written against ``Source`` and ``Store``, so the same job runs on plain directories
(``FolderStore``), the Spark catalog (``CatalogStore``) or a database (``JdbcStore``).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyloom.operators.reshape import conform_to_schema
from tallyloom.sources import filesystem
from tallyloom.sources.versions import VersionedFolder
from tallyloom.workspace import run_for_each, new_scratch_path


class Source(Protocol):
    """A readable collection of named tables."""

    spark: SparkSession

    def tables(self) -> list[str]:
        """Return all table names in sorted order."""

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""


class Store(Source, Protocol):
    """A readable and writable collection of named tables."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table and its namespace if they do not exist."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an existing table."""


@dataclass(frozen=True)
class FolderStore:
    """A store of Parquet tables in versioned subdirectories of ``root``.

    A table can be overwritten by a DataFrame that reads from it, and a failed overwrite leaves
    the existing data intact.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> FolderStore:
        """Return a new, empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned folder for a table or other output, e.g. a text export or model."""
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def tables(self) -> list[str]:
        paths = filesystem.glob_paths(self.spark, self.root, "*")
        return [
            name for path in paths if self._is_table(name := path.rpartition("/")[2])
        ]

    def read(self, name: str) -> DataFrame:
        folder = self.folder(name)
        path = folder.current()
        return self._scan(
            path, StructType.fromJson(json.loads(folder.manifest(path))["schema"])
        )

    def create(self, name: str, schema: StructType) -> None:
        if not self.folder(name).versions():
            self.folder(name).note(_layout(schema, ()))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        with self.draft(name, df, partition_by) as stored_df:
            return stored_df

    @contextmanager
    def draft(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Stage ``df`` as a new table version and yield it. Commit only if the block succeeds."""
        with self.folder(name).new_version(
            manifest=_layout(df.schema, partition_by)
        ) as path:
            df.write.partitionBy(*partition_by).parquet(path)
            yield self._scan(path, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        folder = self.folder(name)
        path = folder.current()
        manifest = json.loads(folder.manifest(path))
        conformed_df = conform_to_schema(df, StructType.fromJson(manifest["schema"]))
        conformed_df.write.partitionBy(*manifest["partition_by"]).mode(
            "append"
        ).parquet(path)

    def _is_table(self, name: str) -> bool:
        folder = self.folder(name)
        return bool(folder.versions()) and '"schema"' in folder.manifest(
            folder.current()
        )

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(filesystem.literal_path(path))
        return df.select([f"`{name}`" for name in schema.names])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Spark's optimizer recognizes as empty at planning time."""
    null_cols = [lit(None).alias(name) for name in schema.names]
    return conform_to_schema(spark.range(1).limit(0).select(null_cols), schema)


def replace_tables(
    store: Store, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently and return the stored DataFrames by name.

    A DataFrame whose construction triggers Spark jobs can be passed as a callable.
    """

    def replace_table(name: str) -> DataFrame:
        df_or_factory = tables[name]
        return store.replace(
            name,
            df_or_factory if isinstance(df_or_factory, DataFrame) else df_or_factory(),
        )

    return run_for_each(store.spark, replace_table, tables)


def _layout(schema: StructType, partition_by: Sequence[str]) -> str:
    return json.dumps(
        {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
    )
