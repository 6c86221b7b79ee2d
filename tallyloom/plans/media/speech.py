"""Speech sentiment classification from mel-frequency cepstral coefficients (MFCCs)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.functions.arrays import argmax, class_name
from tallyloom.media.audio import with_mfcc
from tallyloom.ml import selection
from tallyloom.ml.classifiers import (
    MAX_ITERATIONS,
    ConstantModel,
    has_two_classes,
    with_probabilities,
)
from tallyloom.ml.sampling import SEED, class_balance, in_split, stratified_split
from tallyloom.plans.media.datasets import (
    SENTIMENT_CLASSES,
    select_dataset_files,
    select_labelled_files,
)
from tallyloom.sources.stores import FolderStore
from tallyloom.workspace import materialize

MODEL_NAME = "sentiment_model"


def extract_mfcc_features(media: DataFrame) -> DataFrame:
    """Extract time-averaged MFCCs from each readable clip."""
    return with_mfcc(select_dataset_files(media, ["speech"])).dropna(subset="mfcc")


def classify_sentiment(
    media: DataFrame, target: FolderStore, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Train, save and evaluate a sentiment model, and classify every labelled clip with it."""
    decoded = with_mfcc(
        select_labelled_files(media, "speech", SENTIMENT_CLASSES)
    ).dropna(subset="mfcc")
    features = materialize(decoded.withColumnRenamed("mfcc", "vector"))
    clips = materialize(features.join(_assign_splits(features), "file_id"))
    balance = target.replace("class_balance", class_balance(clips, "actual"))
    selection.report_rows("classes", balance)

    training = in_split(clips, "train")
    if has_two_classes(training):
        best_model = selection.fit_best_logistic(
            clips, "file_id", len(SENTIMENT_CLASSES), max_iterations
        )
        selection.store_training_loss(best_model, target)
        with target.folder(MODEL_NAME).new_version() as path:
            best_model.save(path)
        model = PipelineModel.load(path)
    else:
        model = ConstantModel.fit(training, len(SENTIMENT_CLASSES))

    scored = with_probabilities(
        model, selection.with_raw_features(clips), len(SENTIMENT_CLASSES)
    )
    predicted = class_name(argmax(col("probabilities")), SENTIMENT_CLASSES).alias(
        "predicted"
    )
    classified = scored.select(
        "file_id", "split", "actual", predicted, "probabilities", "label"
    )
    predictions = target.replace("predictions", classified)
    selection.store_evaluation(predictions, "test", target)
    return predictions.drop("label")


def _assign_splits(clips: DataFrame) -> DataFrame:
    """Hold out a stratified 20% as ``test``, then an unstratified 20% of the rest as ``valid``."""
    labels = clips.select("file_id", "label")
    test_split = stratified_split(
        labels, "file_id", ["label"], {"test": 20, "other": 80}
    )
    remaining_ids = in_split(test_split, "other").select("file_id")
    train_valid_split = stratified_split(
        remaining_ids, "file_id", [], {"train": 80, "valid": 20}, SEED + 1
    )
    return in_split(test_split, "test").drop("label").unionByName(train_valid_split)
