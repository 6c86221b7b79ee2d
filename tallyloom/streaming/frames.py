"""Per-frame processing of a camera stream: routing, scoring and archiving.

These jobs store each image once, so image bytes are shuffled once to deduplicate on ``frame_id``.
That shuffle also spreads a busy camera's frames evenly across scoring tasks, avoiding skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.dates import utc_date
from tallyloom.functions.text import extract_data_url_payload
from tallyloom.media.batches import map_decoded
from tallyloom.media.decoding import ImageDecoder, decode_rgb, png_size
from tallyloom.media.faces import FaceFinder
from tallyloom.media.models import ImageModel, load_image_model
from tallyloom.plans.media.frames import with_detections, decode_payloads
from tallyloom.sources.versions import VersionedFolder
from tallyloom.streaming.sinks import DatePartitionedLog, StreamTarget
from tallyloom.streaming.sources import deduplicate_stream
from tallyloom.workspace import run_for_each

GOOD_FRAMES = "good_frames"
ERROR_EVENTS = "error_events"
RESULTS = "results"

# Called before each micro-batch to get the model and its version. Either may be None.
ModelSource = Callable[[], tuple[ImageModel | None, int | None]]


def make_static_model_source(model: ImageModel | None) -> ModelSource:
    """Create a model source that always returns ``model`` (possibly ``None``) with no version."""
    return lambda: (model, None)


class LatestModelLoader:
    """Model source that caches a folder's latest committed model and reloads on a new version."""

    def __init__(self, folder: VersionedFolder) -> None:
        self._folder = folder
        self._model: ImageModel | None = None
        self._version: int | None = None

    def __call__(self) -> tuple[ImageModel | None, int | None]:
        versions = self._folder.versions()
        if versions and max(versions) != self._version:
            self._model = load_image_model(self._folder.spark, versions[max(versions)])
            self._version = max(versions)
        return self._model, self._version


def get_archive_log(target: StreamTarget) -> DatePartitionedLog:
    """Return the archive of scored frames and their images, partitioned by processing date."""
    return DatePartitionedLog(target.spark, f"{target.root}/archive", "processing_date")


def inspect_frames(frames: DataFrame, decode: ImageDecoder = decode_rgb) -> DataFrame:
    """Add ``image``, ``width`` and ``height``, plus an error ``reason`` where decoding fails."""

    def get_decoded_size(image: bytes | None) -> tuple[int, int] | None:
        pixels = decode(image)
        return None if pixels is None else pixels.shape[1::-1]

    # The built-in reader can validate a file without reconstructing its pixels.
    get_size = png_size if decode is decode_rgb else get_decoded_size
    size_schema = "width int, height int"
    sized_df = map_decoded(
        _decode_payloads(frames),
        "image",
        get_size,
        tuple,
        size_schema,
        keep_inputs=True,
    )
    return _with_error_reason(sized_df, col("width").isNull())


def start_routing(
    frames: DataFrame,
    target: StreamTarget,
    dedup_window: str | None = None,
    decode: ImageDecoder = decode_rgb,
) -> StreamingQuery:
    """Route readable frames to ``good_frames`` and log unreadable ones to ``error_events``."""

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with _persist_batch(batch) as inspected_df:
            route_frames(inspected_df, target, batch_id)

    inspect = partial(inspect_frames, decode=decode)
    return target.start(
        deduplicate_stream(frames, "frame_id", dedup_window, inspect), route_batch
    )


def route_frames(frames: DataFrame, target: StreamTarget, batch_id: int) -> None:
    """Split a batch on ``reason`` and write good frames and error events to separate logs."""
    is_readable = col("reason").isNull()
    target.log(GOOD_FRAMES).write(frames.filter(is_readable).drop("reason"), batch_id)
    errors_df = frames.filter(~is_readable).drop("image", "width", "height")
    target.log(ERROR_EVENTS).write(errors_df, batch_id)


def start_scoring(
    frames: DataFrame,
    finder: FaceFinder,
    model_source: ModelSource,
    target: StreamTarget,
    dedup_window: str | None = None,
    extra_writers: Sequence[Callable[[DataFrame, int], None]] = (),
) -> StreamingQuery:
    """Start a query that detects and classifies the faces in every frame.

    Writes one event per frame to ``results``, with status ``error`` and a ``reason`` if the finder
    cannot decode it. Readable frames are archived with their images and detections. While no model
    is available, frames pass through without detections. Each scored batch is also passed to
    ``extra_writers``.
    """

    def write_results(scored_df: DataFrame, batch_id: int) -> None:
        target.log(RESULTS).write(scored_df.drop("image"), batch_id)

    def write_archive(scored_df: DataFrame, batch_id: int) -> None:
        readable_df = scored_df.filter(col("status") == "ok").drop("status", "reason")
        archive_df = readable_df.withColumn(
            "processing_date", utc_date(col("processed_at"))
        )
        get_archive_log(target).write(archive_df, batch_id)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        model, version = model_source()
        images_df = batch.withColumn("model_version", lit(version).cast("int"))
        detections_df = with_detections(images_df, finder, model, keep_image=True)
        with _persist_batch(
            _with_error_reason(detections_df, col("status") == "error")
        ) as scored_df:
            write_results(scored_df, batch_id)
            writers = (write_archive, *extra_writers)
            run_for_each(
                target.spark, lambda writer: writer(scored_df, batch_id), writers
            )

    images_df = deduplicate_stream(frames, "frame_id", dedup_window, _decode_payloads)
    return target.start(
        images_df.withColumn("processed_at", current_timestamp()), score_batch
    )


def _decode_payloads(frames: DataFrame) -> DataFrame:
    is_empty = coalesce(extract_data_url_payload(col("payload")), lit("")) == ""
    return decode_payloads(frames.withColumn("is_empty", is_empty))


def _with_error_reason(frames: DataFrame, is_unreadable: Column) -> DataFrame:
    reason = when(col("is_empty"), "empty").when(col("image").isNull(), "bad_base64")
    flagged_df = frames.withColumn(
        "reason", when(is_unreadable, reason.otherwise("bad_image"))
    )
    return flagged_df.drop("is_empty")


@contextmanager
def _persist_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for multiple writes, preserving lineage so lost blocks can be recomputed."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
