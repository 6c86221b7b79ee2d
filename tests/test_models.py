"""Tests for media classifiers: held-out accuracy, class weights, and tiny or empty inputs."""

import numpy as np
import pytest
from tallyloom.plans.media import datasets, digits, masks, queries, speech
from tallyloom.sources.tables import read_table


@pytest.fixture(scope="module")
def media(spark, medium_dir):
    return read_table(spark, medium_dir, "media_files")


def accuracy(predictions, split):
    split_predictions = predictions[predictions.split == split]
    return (split_predictions.actual == split_predictions.predicted).mean()


def assert_predictions_match_argmax(predictions, classes):
    probabilities = np.stack(predictions.probabilities)
    assert probabilities.min() >= 0 and np.allclose(
        probabilities.sum(axis=1), 1, atol=1e-6
    )
    assert predictions.predicted.tolist() == [
        classes[index] for index in probabilities.argmax(axis=1)
    ]


def test_digit_classifier_generalizes_to_test_split(media, store):
    predictions = digits.classify_digits(media, store).toPandas()
    assert accuracy(predictions, "test") >= 0.8
    assert_predictions_match_argmax(predictions, range(10))
    train_ids, valid_ids = (
        predictions.file_id[predictions.split == split] for split in ("train", "valid")
    )
    assert (
        train_ids.max() < valid_ids.min()
        and len(train_ids) == (len(train_ids) + len(valid_ids)) * 9 // 10
    )
    losses = [
        row.loss for row in store.read("training_loss").orderBy("iteration").collect()
    ]
    assert losses[-1] < losses[0] / 2
    reported_metrics = store.read("split_scores").where("split = 'test'").first()
    assert reported_metrics.accuracy == pytest.approx(accuracy(predictions, "test"))


def test_sentiment_classifier_generalizes_to_test_split(media, store):
    predictions = speech.classify_sentiment(media, store).toPandas()
    assert accuracy(predictions, "test") >= 0.7
    assert_predictions_match_argmax(predictions, datasets.SENTIMENT_CLASSES)
    for _, clips in predictions.groupby("actual"):
        assert abs((clips.split == "test").sum() - len(clips) / 5) < 1
    assert (
        abs(
            (predictions.split == "valid").sum()
            - (predictions.split != "test").sum() / 5
        )
        < 1
    )
    assert (
        store.read("confusion_matrix").count(),
        store.read("class_report").count(),
    ) == (9, 5)


def test_training_weights_balance_mask_classes(media, store):
    weighted_df = masks.build_weighted_face_features(
        media, masks.FEATURE_EXTRACTOR, store
    )
    train_faces = weighted_df.where("split = 'train'").toPandas()
    assert train_faces.groupby("actual").weight.sum().tolist() == pytest.approx(
        [len(train_faces) / 2] * 2
    )


@pytest.mark.parametrize(
    ("query", "odd_rows"),
    [
        (queries.digit_classifier, 2),
        (queries.speech_sentiment_classifier, 2),
        (queries.mask_classifier, 2),
        (queries.mask_transfer_learning, 2),
    ],
)
def test_classifiers_handle_tiny_and_empty_datasets(
    spark, odd_dir, empty_dir, query, odd_rows
):
    assert len(query(spark, odd_dir).dropna(subset="predicted").collect()) == odd_rows
    assert query(spark, empty_dir).collect() == []
