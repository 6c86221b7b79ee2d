"""Media jobs that read a directory of input tables and store results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.media.faces import Detector, FaceFinder, network_detector
from tallyloom.media.images import with_descriptors
from tallyloom.media.model_store import load_latest_layered_model, load_latest_network
from tallyloom.plans.media import datasets, digits, frames, masks, speech, uploads
from tallyloom.plans.media.baselines import (
    BASELINE_MASK_MODEL,
    BASELINE_PET_MODEL,
    BASELINE_FACE_DETECTOR,
)
from tallyloom.plans.media.transfer import train_mask_transfer_model
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible shuffle and stratified split of the labelled files."""
    return datasets.split_datasets(_read_media_files(spark, data_dir))


def digit_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert digit images to flat, scaled pixel vectors with one-hot labels."""
    return digits.build_digit_vectors(_read_media_files(spark, data_dir))


def color_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the colour histogram of each readable pet image and upload."""
    return _compute_pet_descriptor(_read_media_files(spark, data_dir), "histogram")


def hog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of oriented gradients (HOG) for each readable pet image and upload."""
    return _compute_pet_descriptor(_read_media_files(spark, data_dir), "hog")


def audio_mfcc_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 128 time-averaged MFCCs from each readable speech clip."""
    return speech.extract_mfcc_features(_read_media_files(spark, data_dir))


def digit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a dense network on the training folder and classify every labelled digit."""
    return digits.classify_digits(
        _read_media_files(spark, data_dir), FolderStore.scratch(spark, "digits")
    )


def speech_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on the training split and classify every labelled clip."""
    return speech.classify_sentiment(
        _read_media_files(spark, data_dir), FolderStore.scratch(spark, "speech")
    )


def pet_upload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploads and score them with a saved copy of the colour baseline model."""
    target = FolderStore.scratch(spark, "uploads")
    model_dir = BASELINE_PET_MODEL.publish(target.folder("pet_model"))
    return uploads.score_uploads(_read_media_files(spark, data_dir), model_dir, target)


def mask_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a mask model with balanced class weights and classify every labelled face."""
    return masks.train_mask_model(
        _read_media_files(spark, data_dir), FolderStore.scratch(spark, "masks")
    )


def mask_transfer_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest saved image network on masks and classify every labelled face."""
    model_tables = (
        read_table(spark, data_dir, name) for name in ("saved_models", "model_layers")
    )
    network = load_latest_layered_model(*model_tables, "image_trunk")
    return train_mask_transfer_model(
        _read_media_files(spark, data_dir), network, FolderStore.scratch(spark, "masks")
    )


def trained_face_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounding boxes for faces of at least 50x50 pixels, using the latest saved detector."""
    finder = FaceFinder(_load_latest_detector(spark, data_dir), padding_pct=0)
    return frames.detect_faces(_read_frame_images(spark, data_dir), finder)


def face_detector_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest saved detector against the ground truth of each annotated frame."""
    finder = FaceFinder(
        _load_latest_detector(spark, data_dir), min_size=1, padding_pct=0
    )
    ground_truth = read_table(spark, data_dir, "frame_marks")
    return frames.evaluate_detector(
        _read_frame_images(spark, data_dir), ground_truth, finder
    )


def mask_image_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and classify faces in the stored frames with the colour baseline models."""
    target = FolderStore.scratch(spark, "frames")
    return frames.score_frames(
        _read_frame_images(spark, data_dir),
        BASELINE_FACE_DETECTOR,
        BASELINE_MASK_MODEL,
        target,
    )


def face_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a crop of each face and return its bounding box, pixel hash and mean brightness."""
    target = FolderStore.scratch(spark, "frames")
    crops = frames.crop_faces(
        _read_frame_images(spark, data_dir), BASELINE_FACE_DETECTOR, target
    )
    return crops.select(
        "frame_id", "face_no", "x", "y", "w", "h", "crop_sha256", "mean_gray"
    )


def _read_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "media_files")


def _compute_pet_descriptor(media: DataFrame, descriptor: str) -> DataFrame:
    files = datasets.select_dataset_files(media, ["pets", "uploads"])
    return with_descriptors(files, [descriptor]).dropna(subset=descriptor)


def _load_latest_detector(spark: SparkSession, data_dir: str) -> Detector:
    saved_models = read_table(spark, data_dir, "saved_models")
    return network_detector(load_latest_network(saved_models, "face_detector"))


def _read_frame_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.extract_frame_images(read_table(spark, data_dir, "camera_frames"))
