"""Id-range partitioning for large streaming tables, so each batch rewrites few rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem
from tallyloom.sources.stores import create_empty_df
from tallyloom.sources.versions import VersionedFolder

IDS_PER_RANGE = 100_000

_RANGE_COLUMN = "id_range"


class RangePartitionedTable:
    """A table range-partitioned on an integer ``key``.

    A batch reads and rewrites only the ranges it specifies. Version ``n`` is the table state before
    batch ``n``, and its manifest maps each range to a directory. The first version fixes the range
    width. Directories written by this instance are deleted once neither the current nor the
    previous version references them.
    """

    def __init__(self, folder: VersionedFolder, key: str) -> None:
        self._folder, self._key = folder, key
        self._written: set[str] = set()

    def start_with(self, df: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> None:
        """Write ``df`` as version 0, unless the table is already initialized."""
        if not self._folder.version(0):
            manifest = {
                "schema": df.schema.jsonValue(),
                "width": ids_per_range,
                "ranges": {},
            }
            self._write(df, manifest, 0)

    def ranges_of(self, df: DataFrame, id_col: Column) -> set[str]:
        """Return the distinct range ids for the non-null values of ``id_col``."""
        rows = (
            df.select(_get_range_id(id_col, self._layout(0)["width"]))
            .distinct()
            .collect()
        )
        return {str(range_id) for (range_id,) in rows if range_id is not None}

    def read(
        self, before: int | None = None, ranges: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current table, or its state at the start of batch ``before``.

        If ``ranges`` is given, only those partitions are read.
        """
        spark = self._folder.spark
        manifest = self._layout(before)
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            filesystem.literal_path(f"{self._folder.path}/{subdir}")
            for range_id, subdir in manifest["ranges"].items()
            if ranges is None or range_id in ranges
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def rewrite(self, ranges: Collection[str], df: DataFrame, batch_id: int) -> None:
        """Overwrite ``ranges`` with ``df``, adding partitions for any new ranges it contains."""
        if self._folder.version(batch_id + 1):
            return
        manifest = self._layout(batch_id)
        unchanged_ranges = {
            range_id: subdir
            for range_id, subdir in manifest["ranges"].items()
            if range_id not in ranges
        }
        new_subdirs = self._write(
            df, {**manifest, "ranges": unchanged_ranges}, batch_id + 1
        )
        for subdir in self._written - {*new_subdirs, *manifest["ranges"].values()}:
            filesystem.remove_temp_dir(
                self._folder.spark, f"{self._folder.path}/{subdir}"
            )
            self._written.remove(subdir)

    def _write(self, df: DataFrame, manifest: dict, version: int) -> list[str]:
        attempt_dir = f"data/{version}-{uuid.uuid4().hex[:8]}"
        output_dir = f"{self._folder.path}/{attempt_dir}"
        output_df = df.withColumn(
            _RANGE_COLUMN, _get_range_id(col(self._key), manifest["width"])
        )
        output_df.repartition(_RANGE_COLUMN).write.partitionBy(_RANGE_COLUMN).parquet(
            output_dir
        )
        partition_dirs = filesystem.glob_paths(
            self._folder.spark, output_dir, f"{_RANGE_COLUMN}=*"
        )
        range_ids = (path.rpartition("=")[2] for path in partition_dirs)
        written_ranges = {
            range_id: f"{attempt_dir}/{_RANGE_COLUMN}={range_id}"
            for range_id in range_ids
        }
        self._folder.note(
            json.dumps({**manifest, "ranges": manifest["ranges"] | written_ranges}),
            version,
        )
        self._written.update(written_ranges.values())
        return list(written_ranges.values())

    def _layout(self, version: int | None) -> dict:
        version_path = (
            self._folder.current() if version is None else self._folder.version(version)
        )
        return json.loads(self._folder.manifest(version_path))


def _get_range_id(id_col: Column, width: int) -> Column:
    return floor(id_col / width)
