"""Validate uploaded images and score them with a saved cat/dog classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    substring_index,
    when,
)

from tallyloom.media.decoding import ImageDecoder, decode_rgb
from tallyloom.media.models import SCORING_BATCH, load_image_model, with_scores
from tallyloom.ml.metrics import predict_class
from tallyloom.plans.media.datasets import PET_CLASSES, select_dataset_files
from tallyloom.sources.stores import FolderStore

RESULTS_TABLE = "upload_results"
RESULTS_JSON_TABLE = "upload_results_json"

# The content types that an upload may declare.
ACCEPTED_MIME_TYPES = ("image/jpeg", "image/jpg", "image/png", "image/webp")


def score_uploads(
    media: DataFrame,
    model_dir: str,
    target: FolderStore,
    batch_size: int = SCORING_BATCH,
    decode: ImageDecoder = decode_rgb,
) -> DataFrame:
    """Assign each upload a status and, if ``ok``, a label; store the results as a table and JSON.

    A missing model raises an error. Invalid files are instead reported with the status
    ``unsupported_type`` or ``undecodable``.
    """
    model = load_image_model(target.spark, model_dir)
    is_supported = coalesce(col("content_type").isin(*ACCEPTED_MIME_TYPES), lit(False))
    validated = media.withColumn("file_bytes", when(is_supported, col("file_bytes")))
    files = select_dataset_files(validated, ["uploads"], "file_path", "content_type")

    p_dog = col("probability")
    label, confidence = predict_class(p_dog, PET_CLASSES)
    status = when(~is_supported, "unsupported_type").when(p_dog.isNull(), "undecodable")
    scored = with_scores(files, model, batch_size, decode).select(
        "file_id",
        substring_index("file_path", "/", -1).alias("filename"),
        status.otherwise("ok").alias("status"),
        label.alias("label"),
        F.round(confidence, 4).alias("confidence"),
        F.round(1 - p_dog, 4).alias("p_cat"),
        F.round(p_dog, 4).alias("p_dog"),
    )
    results = target.replace(RESULTS_TABLE, scored)

    probability_by_class = map_from_arrays(
        lit(list(PET_CLASSES)), array("p_cat", "p_dog")
    )
    probabilities = when(col("status") == "ok", probability_by_class).alias(
        "probabilities"
    )
    with target.folder(RESULTS_JSON_TABLE).new_version() as path:
        results.select(
            "filename", "status", "label", "confidence", probabilities
        ).write.json(path)
    return results.drop("filename")
