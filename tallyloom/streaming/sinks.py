"""Idempotent sinks that commit each micro-batch exactly once, even if Spark replays it."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem
from tallyloom.sources.filesystem import literal_path
from tallyloom.sources.stores import create_empty_df
from tallyloom.sources.versions import VersionedFolder
from tallyloom.workspace import materialize, scratch_scope

BATCHES_PER_SNAPSHOT = 32

# RocksDB keeps state on disk instead of the heap, and uploads only each batch's changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one committed Parquet directory per micro-batch."""

    folder: VersionedFolder

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write a batch and return its output path."""
        with self.folder.new_version(batch_id, df.schema.json()) as path:
            df.write.parquet(path)
        return path

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read all committed batches, or only those at ``paths``."""
        paths = (
            paths or list(self.folder.versions().values()) or [self.folder.current()]
        )
        schema = StructType.fromJson(json.loads(self.folder.manifest(paths[-1])))
        return self.folder.spark.read.schema(schema).parquet(*map(literal_path, paths))


@dataclass(frozen=True)
class DatePartitionedLog:
    """An append-only table partitioned by a date ``column``, with a subdirectory per batch."""

    spark: SparkSession
    root: str
    column: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch one date partition at a time. Assumes the batch spans very few dates."""
        if not self._schemas.version(0):
            self._schemas.note(df.schema.json(), 0)
        for (day,) in df.select(self.column).distinct().collect():
            folder = VersionedFolder(self.spark, f"{self.root}/{self.column}={day}")
            BatchLog(folder).write(
                df.filter(col(self.column) == day).drop(self.column), batch_id
            )

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read committed batches from ``first`` to ``last`` inclusive.

        Partitions outside the date range are pruned without listing their contents.
        """
        schema = StructType.fromJson(
            json.loads(self._schemas.manifest(self._schemas.current()))
        )
        paths = [
            literal_path(path)
            for partition_dir in filesystem.glob_paths(
                self.spark, self.root, f"{self.column}=*"
            )
            if first <= date.fromisoformat(partition_dir.rpartition("=")[2]) <= last
            for path in VersionedFolder(self.spark, partition_dir).versions().values()
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )

    @property
    def _schemas(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/_schema")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, where each batch writes only changed rows.

    Reads apply the changes to the latest snapshot. Periodic compaction into a new snapshot bounds
    the number of changes to merge. Snapshot ``n`` is the table state before batch ``n``. Data
    written by this instance is deleted once it is older than the second most recent snapshot.
    """

    snapshots: BatchLog
    changes: BatchLog
    key: str
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT
    _written: deque[tuple[int, str]] = field(default_factory=deque, init=False)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows with unique keys. Must be called for every batch, including empty ones."""
        self._written.append((batch_id, self.changes.write(df, batch_id)))
        if (version := batch_id + 1) % self.batches_per_snapshot == 0:
            self._written.append(
                (version, self.snapshots.write(self.read(before=version), version))
            )
            while self._written[0][0] < version - self.batches_per_snapshot:
                filesystem.remove_temp_dir(
                    self.changes.folder.spark, self._written.popleft()[1]
                )

    def with_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union ``df`` with the stored rows for its keys as of the start of the batch."""
        if batch_id == 0:
            return df
        # Materialize the keys, or the join with each stored batch would recompute ``df``.
        stored_df = self.read(
            before=batch_id, keys=materialize(df.select(self.key).distinct())
        )
        return df.unionByName(stored_df, allowMissingColumns=True)

    def read(
        self, before: float = float("inf"), keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state at the start of batch ``before``.

        If ``keys`` is given, each scan is filtered to those keys before merging.
        """

        def scan(log: BatchLog, path: str) -> DataFrame:
            df = log.read([path])
            return df if keys is None else df.join(keys, self.key, "left_semi")

        snapshot_paths = self.snapshots.folder.versions()
        base_version = max(
            (version for version in snapshot_paths if version <= before), default=0
        )
        base_df = (
            scan(self.snapshots, snapshot_paths[base_version])
            if base_version in snapshot_paths
            else None
        )
        change_dfs = [
            scan(self.changes, path)
            .select(struct("*"), lit(batch_id))
            .toDF("row", "batch")
            for batch_id, path in self._batches(base_version, before)
        ]
        if not change_dfs:
            if base_df is None:
                raise FileNotFoundError(
                    f"nothing has been written to {self.changes.folder.path}"
                )
            return base_df
        by_key = reduce(DataFrame.union, change_dfs).groupBy(
            col("row")[self.key].alias("changed")
        )
        latest_df = by_key.agg(max_by("row", "batch").alias("row"))
        if base_df is None:
            return latest_df.select("row.*")
        unchanged_df = base_df.join(
            latest_df, base_df[self.key].eqNullSafe(latest_df["changed"]), "left_anti"
        )
        return unchanged_df.unionByName(latest_df.select("row.*"))

    def _batches(self, first_batch_id: int, before: float) -> Iterator[tuple[int, str]]:
        batch_id = first_batch_id
        while batch_id < before and (path := self.changes.folder.version(batch_id)):
            yield batch_id, path
            batch_id += 1


@dataclass(frozen=True)
class StreamTarget:
    """The root directory for a streaming job's checkpoint and outputs.

    With a trigger ``interval`` such as ``"10 seconds"``, the job runs until stopped. Without one,
    it processes the available files in micro-batches and terminates.

    ``state_partitions`` sets the number of state store partitions and defaults to one per core.
    Spark fixes this number on the first run, so set it explicitly if the cluster will grow.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    state_partitions: int | None = None

    def log(self, name: str) -> BatchLog:
        """Return an append-only sink."""
        return BatchLog(VersionedFolder(self.spark, f"{self.root}/{name}"))

    def table(self, name: str, key: str) -> KeyedTable:
        """Return an upsert sink with one current row per key."""
        return KeyedTable(
            self.log(f"{name}/snapshots"), self.log(f"{name}/changes"), key
        )

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch and its id to ``process_batch``.

        Intermediate tables are deleted after each batch so they do not accumulate.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        writer = df.writeStream.outputMode(mode).foreachBatch(process_with_cleanup)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        num_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        settings = {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": num_partitions}
        # A streaming query copies the session config at startup, so a temporary override is enough.
        with _override_spark_conf(df.sparkSession, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.root}/checkpoint"
            )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
