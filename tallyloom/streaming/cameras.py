"""Per-camera stateful streaming: frame rate limiting, running counts and latest snapshots."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    lit,
    max_by,
    size,
    startswith,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.text import to_data_url
from tallyloom.media.decoding import ImageDecoder, decode_rgb
from tallyloom.media.faces import FaceFinder, with_face_boxes
from tallyloom.plans.media.datasets import MASK_CLASSES
from tallyloom.streaming.frames import (
    ModelSource,
    inspect_frames,
    route_frames,
    start_scoring,
)
from tallyloom.streaming.sinks import BatchLog, KeyedTable, StreamTarget
from tallyloom.streaming.sources import deduplicate_stream
from tallyloom.workspace import materialize

MIN_FRAME_GAP = timedelta(milliseconds=40)
# Leading magic bytes for each image format.
SIGNATURES = {"png": b"\x89PNG", "jpeg": b"\xff\xd8\xff"}

_SNAPSHOT_COLUMNS = ("frame_id", "captured_at", "image")


def kept_frames(target: StreamTarget) -> BatchLog:
    """Return the output log of ``start_throttle``."""
    return target.log("kept_frames")


def frame_counts(target: StreamTarget) -> KeyedTable:
    """Return the output table of ``start_frame_counts``."""
    return target.table("frame_counts", "camera_id")


def snapshots(target: StreamTarget) -> KeyedTable:
    """Return the output table of ``start_snapshots``."""
    return target.table("snapshots", "camera_id")


def read_display_snapshots(target: StreamTarget) -> DataFrame:
    """Read the current snapshots, encoding each image as a data URL for web display."""
    image = col("image")
    jpeg_url = when(
        image.startswith(lit(SIGNATURES["jpeg"])), to_data_url(image, "image/jpeg")
    )
    data_url = jpeg_url.otherwise(to_data_url(image, "image/png"))
    return snapshots(target).read().withColumn("image", data_url)


def start_camera_job(
    frames: DataFrame,
    finder: FaceFinder,
    model_source: ModelSource,
    target: StreamTarget,
    dedup_window: str | None = None,
    formats: Mapping[str, bytes] = SIGNATURES,
) -> StreamingQuery:
    """Start a query that decodes and scores each frame once and updates all camera outputs.

    In addition to the results and archive, it writes good frames, error events, and per-camera
    snapshots and counts (frames, readable frames in each of ``formats``, and faces). The finder's
    decoder determines which frames are readable for every output.
    """
    counts_table = frame_counts(target)
    snapshot_table = snapshots(target)
    is_readable = col("reason").isNull()
    unmasked_faces = F.filter(
        "detections", lambda face: face["label"] == MASK_CLASSES[1]
    )
    metrics = {
        "processed": is_readable,
        **{
            name: is_readable & startswith("image", lit(magic))
            for name, magic in formats.items()
        },
        "error": ~is_readable,
        "face": col("face_count"),
        "unmasked": size(unmasked_faces),
    }

    def route_batch(scored_df: DataFrame, batch_id: int) -> None:
        output_df = scored_df.select(
            "frame_id", "camera_id", "captured_at", "image", "reason"
        )
        route_frames(output_df, target, batch_id)

    def upsert_counts(scored_df: DataFrame, batch_id: int) -> None:
        count_cols = [
            expr.cast("bigint").alias(f"{name}_count") for name, expr in metrics.items()
        ]
        combined_df = counts_table.with_stored(
            scored_df.select("camera_id", *count_cols), batch_id
        )
        sum_cols = [F.sum(name).alias(name) for name in combined_df.columns[1:]]
        counts_table.upsert(combined_df.groupBy("camera_id").agg(*sum_cols), batch_id)

    def upsert_snapshots(scored_df: DataFrame, batch_id: int) -> None:
        readable_df = scored_df.where(is_readable).select(
            "camera_id", *_SNAPSHOT_COLUMNS, "face_count"
        )
        snapshot_table.upsert(
            _get_latest_frames(snapshot_table.with_stored(readable_df, batch_id)),
            batch_id,
        )

    return start_scoring(
        frames,
        finder,
        model_source,
        target,
        dedup_window,
        (route_batch, upsert_counts, upsert_snapshots),
    )


def start_throttle(
    frames: DataFrame, target: StreamTarget, min_gap: timedelta = MIN_FRAME_GAP
) -> StreamingQuery:
    """Rate-limit each camera to frames captured at least ``min_gap`` after its last kept frame.

    Frames are processed in ``frame_id`` order. Late and duplicate frames never satisfy the gap, so
    the only state needed is one timestamp per camera. Throttling is sequential within a camera:
    stale frames are dropped before the shuffle, Spark sorts the remaining ids and timestamps, and
    each task scans them one Arrow batch at a time.
    """
    gap_us = min_gap // timedelta(microseconds=1)
    if gap_us <= 0:
        raise ValueError("the gap between frames must be positive")
    state_table = target.table("last_kept", "camera_id")

    def throttle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A camera's state row has a null frame id, so it sorts before that camera's frames.
        partitioned_df = state_table.with_stored(batch_df, batch_id).repartition(
            "camera_id"
        )
        throttled_df = partitioned_df.sortWithinPartitions(
            "camera_id", "frame_id"
        ).mapInArrow(
            partial(keep_spaced, gap=gap_us),
            "camera_id bigint, frame_id bigint, micros bigint, gap_us bigint",
        )
        kept_df = materialize(throttled_df)
        state_table.upsert(
            kept_df.groupBy("camera_id").agg(F.max("micros").alias("micros")), batch_id
        )
        captured_at = timestamp_micros("micros").alias("captured_at")
        kept_frames(target).write(
            kept_df.select("frame_id", "camera_id", captured_at, "gap_us"), batch_id
        )

    timestamps_df = frames.select(
        "camera_id", "frame_id", unix_micros("captured_at").alias("micros")
    )
    candidates_df = timestamps_df.dropna(subset="micros").mapInPandas(
        _drop_stale_frames, timestamps_df.schema
    )
    return target.start(candidates_df, throttle_batch)


def keep_spaced(chunks: Iterator[pa.RecordBatch], gap: int) -> Iterator[pa.RecordBatch]:
    """Throttle sorted Arrow batches of camera id, frame id and timestamp.

    Only the current camera and its last kept timestamp are carried between batches.
    """
    current_camera_id, last_kept_us = None, None
    for chunk in chunks:
        indices, gaps = [], []
        for index, (camera_id, frame_id, micros) in enumerate(
            zip(*chunk.to_pydict().values())
        ):
            if camera_id != current_camera_id:
                current_camera_id, last_kept_us = camera_id, None
            if last_kept_us is None or micros - last_kept_us >= gap:
                if frame_id is not None:
                    indices.append(index)
                    gaps.append(None if last_kept_us is None else micros - last_kept_us)
                last_kept_us = micros
        throttled_chunk = chunk.take(pa.array(indices, pa.int64()))
        yield throttled_chunk.append_column("gap_us", pa.array(gaps, pa.int64()))


def start_frame_counts(
    frames: DataFrame,
    target: StreamTarget,
    dedup_window: str | None = None,
    decode: ImageDecoder = decode_rgb,
) -> StreamingQuery:
    """Count readable and unreadable frames per camera without shuffling image data."""

    def flag_readable(raw_df: DataFrame) -> DataFrame:
        flagged_df = inspect_frames(raw_df, decode).withColumn(
            "readable", col("reason").isNull()
        )
        return flagged_df.drop("captured_at", "image", "width", "height", "reason")

    by_camera = deduplicate_stream(
        frames, "frame_id", dedup_window, flag_readable
    ).groupBy("camera_id")
    counts_df = by_camera.agg(
        count_if("readable").alias("processed_count"),
        count_if(~col("readable")).alias("error_count"),
    )
    return target.start(counts_df, frame_counts(target).upsert, "update")


def start_snapshots(
    frames: DataFrame, finder: FaceFinder, target: StreamTarget
) -> StreamingQuery:
    """Upsert each camera's latest readable frame, including its image and face count.

    Face detection runs only on the frames selected as the latest.
    """
    readable_df = inspect_frames(frames, finder.decode).where(col("reason").isNull())
    snapshot_table = snapshots(target)

    def upsert_snapshots(latest_df: DataFrame, batch_id: int) -> None:
        faces_df = with_face_boxes(latest_df, finder, keep_image=True)
        snapshots_df = faces_df.withColumn("face_count", array_size("faces")).drop(
            "faces"
        )
        snapshot_table.upsert(snapshots_df, batch_id)

    return target.start(
        _get_latest_frames(readable_df.select("camera_id", *_SNAPSHOT_COLUMNS)),
        upsert_snapshots,
        "update",
    )


def _get_latest_frames(frames: DataFrame) -> DataFrame:
    """Return the latest frame for each camera.

    ``max_by`` is unaffected by duplicates and arrival order, and partial aggregation means each
    task shuffles one frame per camera.
    """
    latest = max_by(struct(*frames.columns[1:]), struct("captured_at", "frame_id"))
    return (
        frames.groupBy("camera_id")
        .agg(latest.alias("newest"))
        .select("camera_id", "newest.*")
    )


def _drop_stale_frames(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each chunk, drop frames captured no later than a preceding frame from the same camera.

    These frames can never pass the throttle.
    """
    for chunk in chunks:
        sorted_pdf = chunk.sort_values("frame_id").drop_duplicates(
            ["camera_id", "micros"]
        )
        yield sorted_pdf[
            sorted_pdf["micros"] == sorted_pdf.groupby("camera_id")["micros"].cummax()
        ]
