"""Handwritten digit classification with a dense network on pixel vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyloom.functions.arrays import argmax, class_index, one_hot
from tallyloom.media.images import with_gray_pixels
from tallyloom.ml.classifiers import (
    MAX_ITERATIONS,
    ConstantModel,
    fit_dense_network,
    with_probabilities,
)
from tallyloom.ml.sampling import holdout_split, in_split
from tallyloom.ml.selection import store_evaluation
from tallyloom.ml.training import loss_history, training_set
from tallyloom.plans.media.datasets import (
    DIGIT_CLASSES,
    select_dataset_files,
    select_labelled_files,
)
from tallyloom.sources.stores import Store
from tallyloom.workspace import materialize

IMAGE_SIZE = 28
TEST_FOLDER = "digits/test/"
VALIDATION_PERCENT = 10


def build_digit_vectors(media: DataFrame) -> DataFrame:
    """Flatten each readable image to pixels in [0, 1], with its digit and one-hot label, if any."""
    images = with_gray_pixels(
        select_dataset_files(media, ["digits"], "label"), IMAGE_SIZE
    ).dropna(subset="pixels")
    digit = class_index(col("label"), DIGIT_CLASSES)
    encoded = one_hot(digit, len(DIGIT_CLASSES))
    return images.select(
        "file_id", digit.alias("digit"), "pixels", encoded.alias("one_hot")
    )


def classify_digits(
    media: DataFrame,
    target: Store,
    hidden_layers: Sequence[int] = (128, 64),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a dense network, classify all labelled digits, and store the loss history and metrics.

    Files in the test folder are held out from training, as is the last 10% of the rest by ID.
    """
    files = select_labelled_files(media, "digits", DIGIT_CLASSES, "file_path")
    images = materialize(with_gray_pixels(files, IMAGE_SIZE).dropna(subset="pixels"))
    features = array_to_vector("pixels").alias("features")
    samples = images.select(
        "file_id", _assign_split(images).alias("split"), "label", features
    )
    training = training_set(
        in_split(samples, "train"), "file_id", cost_per_value=hidden_layers[0]
    )
    if training.count:
        layer_sizes = [IMAGE_SIZE * IMAGE_SIZE, *hidden_layers, len(DIGIT_CLASSES)]
        model = fit_dense_network(training, layer_sizes, max_iterations)
        losses = model.summary().objectiveHistory
        target.replace("training_loss", loss_history(target.spark, losses))
    else:
        model = ConstantModel.fit(training.rows, len(DIGIT_CLASSES))
    scored = with_probabilities(model, samples, len(DIGIT_CLASSES)).drop("features")
    label_columns = {"actual": col("label"), "predicted": argmax(col("probabilities"))}
    predictions = target.replace("predictions", scored.withColumns(label_columns))
    store_evaluation(predictions, "test", target)
    return predictions.select("file_id", "split", *label_columns, "probabilities")


def _assign_split(images: DataFrame) -> Column:
    """Build the split column from the maximum training ID, so only IDs are sorted, not images."""
    is_test = col("file_path").startswith(TEST_FOLDER)
    splits = holdout_split(
        images.filter(~is_test).select("file_id"), ["file_id"], VALIDATION_PERCENT
    )
    max_train_id = in_split(splits, "train").agg(F.max("file_id")).first()[0]
    is_train = col("file_id") <= max_train_id
    return when(is_test, "test").when(is_train, "train").otherwise("valid")
