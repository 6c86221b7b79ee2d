"""Tests for evaluation metrics against hand-computed values and pairwise comparisons."""

import math
import random

import pytest

from tallyloom.ml import metrics
from tests.comparison import assert_same_rows, collect_rows

SCORES_SCHEMA = "positive boolean, score double"


@pytest.fixture
def cases(spark):
    """Label pairs where class c appears only as a prediction and class b is never predicted."""
    pairs = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a"), (None, "a"), ("b", None)]
    return spark.createDataFrame(pairs, "actual string, predicted string")


def test_confusion_matrix_includes_zero_count_cells(cases):
    counts = {"a": (2, 0, 1), "b": (1, 0, 0), "c": (0, 0, 0)}
    expected = [
        (actual, predicted, count, 100 * count / sum(row) if any(row) else None)
        for actual, row in counts.items()
        for predicted, count in zip("abc", row)
    ]
    assert_same_rows(collect_rows(metrics.confusion_matrix(cases)), expected)


def test_classification_report_returns_zero_on_zero_division(cases):
    scores = {
        "a": (2 / 3, 3),
        "b": (0.0, 1),
        "c": (0.0, 0),
        "macro": (2 / 9, 4),
        "weighted": (0.5, 4),
    }
    expected = [
        (name, score, score, score, support, 0.5)
        for name, (score, support) in scores.items()
    ]
    assert_same_rows(collect_rows(metrics.classification_report(cases)), expected)
    assert metrics.classification_report(cases.limit(0)).isEmpty()


def test_tied_scores_share_one_roc_point(spark):
    scores_df = spark.createDataFrame(
        [(True, 1.0), (True, 0.5), (False, 0.5), (False, 0.0)], SCORES_SCHEMA
    )
    assert sorted(collect_rows(metrics.roc_curve(scores_df))) == [
        (0, None, 0, 0, 0, 0),
        (1, 1.0, 1, 0, 0.5, 0),
        (2, 0.5, 2, 1, 1, 0.5),
        (3, 0.0, 2, 2, 1, 1),
    ]
    log_loss = -(math.log(0.5) + math.log(1 - 1e-7)) / 2
    assert_same_rows(
        collect_rows(metrics.score_metrics(scores_df)),
        [(4, 0.75, 0.5, log_loss, math.sqrt(0.125), 0.875)],
    )


def test_empty_input_returns_zero_counts_and_null_metrics(spark):
    scores_df = spark.createDataFrame([], SCORES_SCHEMA)
    assert collect_rows(metrics.roc_curve(scores_df)) == [(0, None, 0, 0, None, None)]
    assert collect_rows(metrics.score_metrics(scores_df)) == [
        (0, None, None, None, None, None)
    ]


def test_roc_auc_per_model_matches_pairwise_auc(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice("ab"), rng.random() < 0.3, rng.randrange(40) / 40)
        for _ in range(400)
    ]

    def compute_pairwise_auc(model):
        positives, negatives = (
            [s for m, p, s in rows if m == model and p == label]
            for label in (True, False)
        )
        return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
            len(positives) * len(negatives)
        )

    scores_df = spark.createDataFrame(
        [*rows, ("one class", True, 0.5)], f"model string, {SCORES_SCHEMA}"
    )
    expected = [
        ("a", compute_pairwise_auc("a")),
        ("b", compute_pairwise_auc("b")),
        ("one class", None),
    ]
    assert_same_rows(collect_rows(metrics.roc_auc(scores_df, ["model"])), expected)
    assert metrics.roc_curve(scores_df, ["model"]).filter("point_no = 0").count() == 3
