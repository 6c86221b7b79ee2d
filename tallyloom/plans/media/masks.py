"""Train and evaluate the face mask classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from tallyloom.media.images import with_embeddings
from tallyloom.media.models import (
    FixedFeatures,
    LinearImageModel,
    Trunk,
    load_image_model,
)
from tallyloom.ml import metrics, selection
from tallyloom.ml.classifiers import MAX_ITERATIONS, ConstantModel, has_two_classes
from tallyloom.ml.sampling import class_balance, in_split, stratified_split
from tallyloom.ml.vectors import map_vectors
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.media.datasets import (
    MASK_CLASSES,
    SPLIT_PERCENTAGES,
    select_labelled_files,
)
from tallyloom.sources.stores import FolderStore, Store
from tallyloom.workspace import materialize, run_steps

MODEL_NAME = "mask_model"
FEATURE_EXTRACTOR = FixedFeatures("shape_and_color")


def train_mask_model(
    media: DataFrame, target: FolderStore, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Train, publish and evaluate the mask model, and classify every labelled face with it.

    The model is published as a new version in the store's ``mask_model`` folder, where batch
    scoring and a running camera stream can load it.
    """
    faces = build_weighted_face_features(media, FEATURE_EXTRACTOR, target)
    training = in_split(faces, "train")
    if not has_two_classes(training):
        return store_predictions(with_single_class_prediction(faces), target)
    best_model = selection.fit_best_logistic(
        faces, "file_id", len(MASK_CLASSES), max_iterations
    )
    selection.store_training_loss(best_model, target)
    weights, bias = selection.raw_coefficients(best_model)
    path = LinearImageModel(FEATURE_EXTRACTOR.name, weights.tolist(), bias).publish(
        target.folder(MODEL_NAME)
    )
    model = load_image_model(target.spark, path)
    probability = map_vectors(
        "vector", lambda batch: model.from_features(batch)[:, None]
    )[0]
    return store_predictions(faces.withColumn("p_without_mask", probability), target)


def build_weighted_face_features(
    media: DataFrame, backbone: Trunk, target: Store
) -> DataFrame:
    """Return each readable, labelled face with its features, split and class weight.

    The class counts and weights of the training split are stored as ``class_balance``.
    """
    embeddings = with_embeddings(
        select_labelled_files(media, "masks", MASK_CLASSES), backbone
    )
    faces = materialize(embeddings.dropna(subset="vector"))
    labels = faces.select("file_id", "actual")
    splits = stratified_split(labels, "file_id", ["actual"], SPLIT_PERCENTAGES["masks"])
    balance = target.replace(
        "class_balance", class_balance(in_split(splits, "train"), "actual")
    )
    selection.report_rows("training classes", balance)
    weighted = lookup_join(splits, balance.select("actual", "weight"), "actual").drop(
        "actual"
    )
    return materialize(faces.join(weighted, "file_id"))


def with_single_class_prediction(faces: DataFrame) -> DataFrame:
    """Add a constant ``p_without_mask`` that predicts the only class in the training split."""
    model = ConstantModel.fit(in_split(faces, "train"), len(MASK_CLASSES))
    return faces.withColumn("p_without_mask", lit(model.probabilities[1]))


def store_predictions(scored: DataFrame, target: Store) -> DataFrame:
    """Classify each face from ``p_without_mask``, and store the predictions and their metrics."""
    probability = col("p_without_mask")
    predicted, confidence = metrics.predict_class(probability, MASK_CLASSES)
    classified = scored.select(
        "file_id",
        "split",
        "actual",
        predicted.alias("predicted"),
        probability,
        confidence.alias("confidence"),
        "label",
    )
    predictions = target.replace("predictions", classified)
    evaluation_df = predictions.withColumn(
        "probabilities", array(1 - probability, probability)
    )
    scores = in_split(predictions, "valid").select(
        (col("label") == 1).alias("positive"), probability.alias("score")
    )
    steps = {
        "classes": lambda: selection.store_evaluation(evaluation_df, "valid", target),
        "area": lambda: target.replace("validation_auc", metrics.roc_auc(scores)),
    }
    selection.report_rows("validation", run_steps(target.spark, steps)["area"])
    return predictions.drop("label")
