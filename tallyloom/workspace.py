"""Shared scratch storage and concurrent step execution for multi-pass jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

_written_in_scope: ContextVar[list[str]] = ContextVar("written_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tallyloom/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads the result.

    Unlike a cache, the files survive executor loss, and Spark plans joins from their actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**write_options).partitionBy(*partition_by).parquet(path)
    _written_in_scope.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(filesystem.literal_path(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch data that ``materialize`` wrote inside the block.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    scratch_paths: list[str] = []
    token = _written_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for path in scratch_paths:
            filesystem.remove_temp_dir(spark, path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query inside the block completes.

    Otherwise they remain until the next garbage collection and accumulate on disk across passes.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_steps(
    spark: SparkSession, steps: Mapping[Item, Callable[[], Result]]
) -> dict[Item, Result]:
    """Run independent Spark steps concurrently. A failure is raised only after all have ended."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(copy_context().run, with_session(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def run_for_each(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run the same Spark step concurrently for every item."""
    return run_steps(spark, {item: partial(step, item) for item in items})
