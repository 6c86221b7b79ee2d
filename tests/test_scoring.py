"""Tests for scoring uploads and stored frames with saved and caller-supplied models."""

import hashlib
import math

import numpy as np
import pytest

from tallyloom.media.decoding import decode_rgb
from tallyloom.media.faces import FaceFinder
from tallyloom.media.model_store import load_latest_network
from tallyloom.plans.media import frames, queries, uploads
from tallyloom.plans.media.baselines import BASELINE_PET_MODEL, BASELINE_FACE_DETECTOR
from tallyloom.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.comparison import assert_same_rows, fetch_rows, collect_rows
from tests.media_samples import png, make_face_image


@pytest.fixture(params=["odd_dir", "small_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_distinct_frames(data_dir):
    return fetch_rows(data_dir, "SELECT DISTINCT frame_id, payload FROM camera_frames")


def test_uploads_are_validated_and_scored(spark, data_dir):
    def score_upload(content_type, content):
        if content_type not in ("image/jpeg", "image/jpg", "image/png", "image/webp"):
            return "unsupported_type", None, None, None, None
        if decode_rgb(content) is None:
            return "undecodable", None, None, None, None
        tensor = brute_force.resize_bilinear(decode_rgb(content), 128) / 255
        dog_prob = 1 / (1 + math.exp(-5 * (tensor[..., 1] - tensor[..., 2]).mean()))
        return (
            "ok",
            "dog" if dog_prob > 0.5 else "cat",
            round(max(dog_prob, 1 - dog_prob), 4),
            round(1 - dog_prob, 4),
            round(dog_prob, 4),
        )

    uploads_sql = "SELECT file_id, content_type, file_bytes FROM media_files WHERE dataset = 'uploads'"
    expected = [
        (file_id, *score_upload(*upload))
        for file_id, *upload in fetch_rows(data_dir, uploads_sql)
    ]
    assert_same_rows(
        collect_rows(queries.pet_upload_scoring(spark, data_dir)), expected
    )


def test_results_are_independent_of_batch_size_and_written_as_json(
    spark, odd_dir, store
):
    media_df = read_table(spark, odd_dir, "media_files")
    model_dir = BASELINE_PET_MODEL.publish(store.folder("model"))
    unbatched_rows, batched_rows = (
        sorted(
            collect_rows(uploads.score_uploads(media_df, model_dir, store, batch_size))
        )
        for batch_size in (1, 16)
    )
    assert unbatched_rows == batched_rows
    results_df = spark.read.json(store.folder(uploads.RESULTS_JSON_TABLE).current())
    grayscale_row = results_df.where("filename = '2.png'").first()
    assert (
        grayscale_row.label,
        grayscale_row.confidence,
        grayscale_row.probabilities.asDict(),
    ) == (
        "cat",
        0.5,
        {"cat": 0.5, "dog": 0.5},
    )


def test_scoring_without_model_raises(spark, odd_dir, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        uploads.score_uploads(
            read_table(spark, odd_dir, "media_files"), str(tmp_path), store
        )
    images_df = frames.extract_frame_images(read_table(spark, odd_dir, "camera_frames"))
    with pytest.raises(ValueError, match="without a model"):
        frames.score_frames(images_df, BASELINE_FACE_DETECTOR, None, store)


def test_faces_in_stored_frames_are_classified(spark, data_dir):
    expected = [
        (
            frame_id,
            face_no,
            *box,
            label,
            confidence,
            f"{'MASK' if label == 'with_mask' else 'NO MASK'} {confidence:.0%}",
        )
        for frame_id, payload in fetch_distinct_frames(data_dir)
        for face_no, (label, confidence, box) in enumerate(
            brute_force.detections(payload) or [], 1
        )
    ]
    assert_same_rows(
        collect_rows(queries.mask_image_scoring(spark, data_dir)), expected
    )


def test_faces_in_stored_frames_are_cropped(spark, data_dir):
    images = {
        frame_id: decode_rgb(brute_force.decode_frame_payload(payload))
        for frame_id, payload in fetch_distinct_frames(data_dir)
    }
    expected = [
        (
            frame_id,
            face_no,
            *box,
            hashlib.sha256(crop.copy()).hexdigest(),
            float((crop @ [0.299, 0.587, 0.114]).mean()),
        )
        for frame_id, pixels in images.items()
        if pixels is not None
        for face_no, (box, crop) in enumerate(brute_force.faces(pixels), 1)
    ]
    assert_same_rows(collect_rows(queries.face_crops(spark, data_dir)), expected)


def test_saved_detector_meets_recall_and_precision_thresholds(spark, small_dir):
    audit = queries.face_detector_audit(spark, small_dir).toPandas()
    assert audit.frame_id.is_unique and audit.marked_count.sum() > 50
    assert audit.recalled_count.sum() >= 0.7 * audit.marked_count.sum()
    assert audit.confirmed_count.sum() >= 0.7 * audit.detected_count.sum()


def test_bounding_boxes_match_latest_saved_detector(spark, data_dir):
    detector = brute_force.load_latest_model(data_dir, "face_detector")
    expected = []
    for frame_id, payload in fetch_distinct_frames(data_dir):
        pixels = decode_rgb(brute_force.decode_frame_payload(payload))
        detections = (
            []
            if pixels is None
            else brute_force.detect_faces(detector, pixels, padding=0)
        )
        expected += [
            (frame_id, face_no, *box) for face_no, (box, _) in enumerate(detections, 1)
        ]
    assert_same_rows(
        collect_rows(queries.trained_face_detection(spark, data_dir)), expected
    )


def test_annotations_match_by_overlap_and_missing_detector_raises(spark, tiny_dir):
    images_df = spark.createDataFrame(
        [(1, png(make_face_image())), (2, None)] * 2, "frame_id int, image binary"
    )
    boxes = [(0, 0, 10, 20), (0, 0, 10, 20), (50, 50, 10, 21), (None, 0, 5, 5), None]
    annotations_df = spark.createDataFrame(
        [(1, boxes), (2, boxes)], SCHEMAS["frame_marks"]
    )
    detector = FaceFinder(
        lambda _: [(0, 0, 10, 10), (50, 50, 10, 10), (-30, 0, 10, 10)], 1, 0
    )
    assert collect_rows(
        frames.evaluate_detector(images_df, annotations_df, detector)
    ) == [(1, 2, 1, 2, 1)]
    with pytest.raises(LookupError, match="no saved model"):
        load_latest_network(
            read_table(spark, tiny_dir, "saved_models"), "hand_detector"
        )
