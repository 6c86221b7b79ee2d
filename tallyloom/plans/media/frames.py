"""Decode camera frame payloads, then detect, crop and classify faces."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    transform,
    try_divide,
    when,
)

from tallyloom.functions.text import (
    extract_data_url_payload,
    format_percent_caption,
    strict_unbase64,
)
from tallyloom.media.faces import (
    FaceFinder,
    with_face_boxes,
    with_face_crops,
    with_face_scores,
)
from tallyloom.media.models import ImageModel
from tallyloom.ml.metrics import predict_class
from tallyloom.operators.partitioning import repartition_for_decoding
from tallyloom.plans.media.datasets import MASK_CLASSES
from tallyloom.sources.stores import Store

logger = logging.getLogger(__name__)


def decode_payloads(frames: DataFrame) -> DataFrame:
    """Replace ``payload`` with the decoded ``image`` bytes, or null if it is not valid base64."""
    image = strict_unbase64(extract_data_url_payload(col("payload")))
    return frames.withColumn("image", image).drop("payload")


def extract_frame_images(frames: DataFrame) -> DataFrame:
    """Return the ``frame_id`` and ``image`` of every frame, including redelivered duplicates.

    Duplicates are rare, so downstream jobs deduplicate their results to avoid shuffling images.
    """
    return decode_payloads(
        repartition_for_decoding(frames.select("frame_id", "payload"), "frame_id")
    )


def with_detections(
    images: DataFrame,
    finder: FaceFinder,
    model: ImageModel | None,
    keep_image: bool = False,
) -> DataFrame:
    """Add ``status``, ``face_count`` and labelled ``detections``. Supports streaming DataFrames."""

    def to_detection(face: Column) -> Column:
        label, confidence = predict_class(face["probability"], MASK_CLASSES)
        rounded = F.round(confidence, 4).alias("confidence")
        return struct(label.alias("label"), rounded, face["box"].alias("box"))

    faces = coalesce("faces", array())
    result_columns = {
        "status": when(col("faces").isNull(), "error").otherwise("ok"),
        "face_count": array_size(faces),
        "detections": transform(faces, to_detection),
    }
    return (
        with_face_scores(images, finder, model, keep_image)
        .withColumns(result_columns)
        .drop("faces")
    )


def score_frames(
    images: DataFrame, finder: FaceFinder, model: ImageModel | None, target: Store
) -> DataFrame:
    """Store each frame's face count and detections, and return one captioned row per face."""
    if model is None:
        raise ValueError("stored pictures cannot be scored without a model")
    scored = target.replace(
        "scored_pictures", _deduplicate_frames(with_detections(images, finder, model))
    )
    logger.info(
        "%d pictures were unreadable", scored.filter(col("status") == "error").count()
    )
    display_label = when(col("label") == MASK_CLASSES[0], "MASK").otherwise("NO MASK")
    caption = format_percent_caption(display_label, col("confidence"))
    return _explode_faces(scored, "detections").withColumn("caption", caption)


def crop_faces(images: DataFrame, finder: FaceFinder, target: Store) -> DataFrame:
    """Store and return one row per face with its bounding box, cropped pixels and their hash."""
    crops = _explode_faces(
        _deduplicate_frames(with_face_crops(images, finder)), "faces"
    )
    return target.replace(
        "face_crops", crops.withColumn("crop_sha256", sha2("crop", 256))
    )


def detect_faces(images: DataFrame, finder: FaceFinder) -> DataFrame:
    """Return one row per detected face with its bounding box."""
    return _explode_faces(_deduplicate_frames(with_face_boxes(images, finder)), "faces")


def evaluate_detector(
    images: DataFrame, ground_truth: DataFrame, finder: FaceFinder, min_iou: float = 0.5
) -> DataFrame:
    """Evaluate a detector on the readable frames that have manually annotated ``faces``.

    Returns per-frame counts of distinct, complete ground-truth boxes and of detections, and how
    many of each matched. Boxes match if their intersection over union is at least ``min_iou``.
    """

    def compute_iou(box_a: Column, box_b: Column) -> Column:
        def overlap_length(axis: str, size: str) -> Column:
            end = least(box_a[axis] + box_a[size], box_b[axis] + box_b[size])
            return greatest(end - greatest(box_a[axis], box_b[axis]), lit(0))

        intersection = overlap_length("x", "w") * overlap_length("y", "h")
        return try_divide(
            intersection,
            box_a["w"] * box_a["h"] + box_b["w"] * box_b["h"] - intersection,
        )

    def count_matches(boxes_column: str, candidates_column: str) -> Column:
        def has_match(box: Column) -> Column:
            return exists(
                candidates_column,
                lambda candidate: compute_iou(box, candidate) >= min_iou,
            )

        return F.size(F.filter(boxes_column, has_match))

    boxes = col("faces").cast(
        "array<struct<x: double, y: double, w: double, h: double>>"
    )
    complete_boxes = F.filter(
        boxes, lambda box: (box["x"] + box["y"] + box["w"] + box["h"]).isNotNull()
    )
    annotated = ground_truth.select(
        "frame_id", array_distinct(complete_boxes).alias("marked")
    )
    detected = with_face_boxes(images, finder).select(
        "frame_id", col("faces.box").alias("found")
    )
    return (
        _deduplicate_frames(detected)
        .join(annotated, "frame_id")
        .dropna()
        .select(
            "frame_id",
            F.size("marked").alias("marked_count"),
            count_matches("marked", "found").alias("recalled_count"),
            F.size("found").alias("detected_count"),
            count_matches("found", "marked").alias("confirmed_count"),
        )
    )


def _deduplicate_frames(results: DataFrame) -> DataFrame:
    return results.dropDuplicates(["frame_id"])


def _explode_faces(frames: DataFrame, faces_column: str) -> DataFrame:
    exploded = frames.select(
        "frame_id", posexplode(faces_column).alias("place", "face")
    )
    face_no = (col("place") + 1).alias("face_no")
    return exploded.select("frame_id", face_no, "face.box.*", "face.*").drop("box")
