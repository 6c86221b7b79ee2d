"""Transfer learning: train a mask classifier on top of a pretrained network."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyloom.media.models import DenseLayer, LayeredImageModel, forward
from tallyloom.ml import selection
from tallyloom.ml.classifiers import (
    MAX_ITERATIONS,
    dense_layers,
    fit_dense_network,
    has_two_classes,
)
from tallyloom.ml.metrics import cross_entropy
from tallyloom.ml.sampling import in_split
from tallyloom.ml.training import training_set
from tallyloom.ml.vectors import map_vectors
from tallyloom.plans.media import masks
from tallyloom.plans.media.datasets import MASK_CLASSES
from tallyloom.sources.stores import FolderStore
from tallyloom.workspace import materialize

logger = logging.getLogger(__name__)

_OVERSAMPLE_BATCH_SIZE = 256


def train_mask_transfer_model(
    media: DataFrame,
    network: LayeredImageModel,
    target: FolderStore,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a new head on the frozen network, then fine-tune the head and top layers together.

    The backbone stays frozen and runs once per image. Both stages are saved, as ``frozen_model``
    and ``fine_tuned_model``. The one with the lower validation loss, reported in the ``stage``
    column, classifies every labelled face and is published as the next mask model version.
    """
    faces = masks.build_weighted_face_features(media, network.trunk, target)
    training = in_split(faces, "train")
    if not has_two_classes(training):
        predictions = masks.store_predictions(
            masks.with_single_class_prediction(faces), target
        )
        return predictions.withColumn("stage", lit("frozen"))

    frozen = [*network.layers, _fit_head(faces, network.layers, max_iterations)]
    stages = {
        "frozen": frozen,
        "fine_tuned": _fine_tune(training, frozen, max_iterations),
    }
    for stage, layers in stages.items():
        LayeredImageModel(network.trunk, layers).publish(
            target.folder(f"{stage}_model")
        )
    probabilities = {
        stage: _forward_pass(layers)[0] for stage, layers in stages.items()
    }
    scored = materialize(faces.withColumns(probabilities).drop("vector"))
    best_stage = _select_best_stage(in_split(scored, "valid"), list(stages))
    LayeredImageModel(network.trunk, stages[best_stage]).publish(
        target.folder(masks.MODEL_NAME)
    )
    predictions = masks.store_predictions(
        scored.withColumnRenamed(best_stage, "p_without_mask"), target
    )
    return predictions.withColumn("stage", lit(best_stage))


def _fit_head(
    faces: DataFrame, top_layers: Sequence[DenseLayer], max_iterations: int
) -> DenseLayer:
    """Fit logistic regression on the frozen layers' outputs and return it as a one-unit layer."""
    outputs = materialize(faces.withColumn("vector", _forward_pass(top_layers)))
    head = selection.fit_best_logistic(
        outputs, "file_id", len(MASK_CLASSES), max_iterations
    )
    weights, bias = selection.raw_coefficients(head)
    return weights[:, None], np.array([bias])


def _fine_tune(
    training: DataFrame, layers: Sequence[DenseLayer], max_iterations: int
) -> list[DenseLayer]:
    """Fine-tune the top layers and head, starting from their current weights.

    MLlib's network ends in a two-unit softmax, so the one-unit head is expanded for training and
    recovered as the difference between the two units.
    """
    *top_layers, head = layers
    softmax = [np.insert(param, 0, 0.0, axis=-1) for param in head]
    initial_weights = np.concatenate(
        [param.ravel() for layer in (*top_layers, softmax) for param in layer]
    )
    layer_sizes = [*(len(weights) for weights, _ in layers), len(MASK_CLASSES)]
    samples = training_set(
        _with_features(_oversample_by_weight(training)),
        "copy_id",
        cost_per_value=layer_sizes[1],
    )
    *top_layers, (weights, biases) = dense_layers(
        fit_dense_network(samples, layer_sizes, max_iterations, initial_weights)
    )
    return [*top_layers, (np.diff(weights), np.diff(biases))]


def _forward_pass(layers: Sequence[DenseLayer]) -> Column:
    return map_vectors("vector", partial(forward, layers))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("vector"))


def _oversample_by_weight(training: DataFrame) -> DataFrame:
    """Oversample rows in proportion to their weight, as MLlib's network has no sample weights.

    Each row's copies are split into batches and repartitioned before being exploded, so a very
    rare class does not cause task skew.
    """
    min_weight = training.agg(F.min("weight")).first()[0]
    rounding_offset = pmod(xxhash64("file_id"), lit(1000)) / 1000
    copy_count = floor(col("weight") / min_weight + rounding_offset)
    batch_start = explode(sequence(lit(1), copy_count, lit(_OVERSAMPLE_BATCH_SIZE)))
    batches = training.withColumn("first", batch_start).repartition("file_id", "first")
    batch_end = least(col("first") + _OVERSAMPLE_BATCH_SIZE - 1, copy_count)
    oversampled = batches.withColumn("copy", explode(sequence("first", batch_end)))
    return oversampled.withColumn("copy_id", struct("file_id", "copy"))


def _select_best_stage(validation: DataFrame, stages: list[str]) -> str:
    is_unmasked = col("label") == 1
    true_class_probs = [
        when(is_unmasked, col(stage)).otherwise(1 - col(stage)) for stage in stages
    ]
    losses = dict(
        zip(stages, validation.agg(*map(cross_entropy, true_class_probs)).first())
    )
    logger.info("validation loss by stage: %s", losses)
    return min(stages, key=lambda stage: losses[stage] or 0.0)
