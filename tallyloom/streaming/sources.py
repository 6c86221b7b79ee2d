"""Streaming Parquet sources and deduplication for the input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import SCHEMAS

ARRIVED_AT = "arrived_at"


def read_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 100
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the table's declared schema.

    ``files_per_batch`` limits the size of each micro-batch regardless of the backlog.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def deduplicate_stream(
    stream_df: DataFrame,
    key: str,
    dedup_window: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate a stream on ``key``, applying ``preprocess`` before the shuffle.

    By default, keys stay in state indefinitely, so duplicates are dropped however late they arrive.
    Only the keys are stored. If the producer never redelivers after some ``dedup_window``, such as
    ``"2 days"``, setting it adds a watermark on file arrival time so Spark can evict older keys.
    """
    if dedup_window is None:
        return deduplicate_within_partitions(preprocess(stream_df), key).dropDuplicates(
            [key]
        )
    timestamped_df = stream_df.withColumn(
        ARRIVED_AT, stream_df["_metadata.file_modification_time"]
    )
    watermarked_df = deduplicate_within_partitions(
        preprocess(timestamped_df), key
    ).withWatermark(ARRIVED_AT, dedup_window)
    return watermarked_df.dropDuplicatesWithinWatermark([key]).drop(ARRIVED_AT)


def deduplicate_within_partitions(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` within each Arrow batch, without state or a shuffle.

    Stateful deduplication has no map-side combine, so a producer stuck in a retry loop would
    otherwise send all its duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
