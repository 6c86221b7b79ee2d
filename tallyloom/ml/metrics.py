"""Exact evaluation metrics for predictions, optionally grouped by ``by`` (for example, per model).

Class predictions have the columns ``actual`` and ``predicted``. Binary classification scores have a
boolean ``positive`` and a ``score`` in [0, 1]. Rows are pre-aggregated to counts per class pair or
per score before any sort or join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from tallyloom.functions.numbers import clip, indicator, sum_or_zero
from tallyloom.operators.grids import grid_cells
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import running_totals_descending
from tallyloom.workspace import materialize

THRESHOLD = 0.5
_MIN_PROBABILITY = 1e-7
_RUNNING_COUNTS = {
    "point_no": "step",
    "true_positives": "positives",
    "false_positives": "negatives",
}


def predict_class(probability: Column, classes: Sequence[str]) -> tuple[Column, Column]:
    """Return the predicted class and its probability, choosing ``classes[1]`` only above 0.5."""
    is_positive = probability > THRESHOLD
    is_negative = probability <= THRESHOLD
    label = when(is_positive, classes[1]).when(is_negative, classes[0])
    return label, when(is_positive, probability).otherwise(1 - probability)


def accuracy(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the fraction of correct predictions."""
    return avg((actual == predicted).cast("double"))


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the root mean squared error."""
    error = predicted - actual.cast("double")
    return sqrt(avg(error * error))


def cross_entropy(probability_of_actual: Column) -> Column:
    """Aggregate function: return the mean log loss, clipping probabilities away from 0 and 1."""
    return avg(_log_loss(probability_of_actual))


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return ``case_count`` and ``row_pct`` for every pair of classes seen in either column."""
    confusion_counts_df = _confusion_counts(predictions_df)
    classes_df = _class_counts(confusion_counts_df)
    grid_df = grid_cells(
        classes_df.select(col("class").alias("actual"), "support"),
        classes_df.select(col("class").alias("predicted")),
    )
    count = coalesce("count", lit(0))
    return lookup_join(grid_df, confusion_counts_df, ["actual", "predicted"]).select(
        "actual",
        "predicted",
        count.alias("case_count"),
        try_divide(count * 100, "support").alias("row_pct"),
    )


def classification_report(predictions_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro/weighted averages, and accuracy.

    Precision, recall and F1 are 0 when their denominator is 0.
    """

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    true_positives = col("hits")
    support = col("support")
    predicted_count = col("predictions")
    metrics = {
        "precision": divide_or_zero(true_positives, predicted_count),
        "recall": divide_or_zero(true_positives, support),
        "f1": divide_or_zero(2 * true_positives, predicted_count + support),
    }
    counts_df = _class_counts(_confusion_counts(predictions_df))
    per_class_df = counts_df.withColumns(metrics).select(
        col("class").cast("string").alias("class_name"), *metrics, "support"
    )

    def average_metrics(name: str, weight: Column) -> DataFrame:
        averages = [
            (F.sum(col(metric) * weight) / F.sum(weight)).alias(metric)
            for metric in metrics
        ]
        grouped = per_class_df.groupBy(lit(name).alias("class_name"))
        return grouped.agg(*averages, F.sum(support).alias("support"))

    report_dfs = [
        per_class_df,
        average_metrics("macro", lit(1)),
        average_metrics("weighted", support),
    ]
    overall_accuracy = counts_df.agg(
        try_divide(F.sum(true_positives), F.sum(support))
    ).scalar()
    return reduce(DataFrame.unionByName, report_dfs).withColumn(
        "accuracy", overall_accuracy
    )


def roc_curve(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ROC origin (null threshold) and one point per distinct score, highest first."""
    points_df = _operating_points(scores_df, by).withColumnRenamed("score", "threshold")
    origin_df = points_df.groupBy(*by).agg(
        *[lit(0).alias(count_col) for count_col in _RUNNING_COUNTS],
        F.sum("positives").alias("true_positives_total"),
        F.sum("negatives").alias("false_positives_total"),
    )
    return points_df.unionByName(origin_df, allowMissingColumns=True).select(
        *by,
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        try_divide("true_positives", "true_positives_total").alias("tpr"),
        try_divide("false_positives", "false_positives_total").alias("fpr"),
    )


def roc_auc(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the probability that a positive sample scores higher than a negative one.

    Ties count as 0.5. The result is null unless both classes are present.
    """
    return (
        _operating_points(scores_df, by).groupBy(*by).agg(_roc_auc().alias("roc_auc"))
    )


def score_metrics(scores_df: DataFrame) -> DataFrame:
    """Return one row with sample count, accuracy, majority baseline, log loss, RMSE and ROC AUC.

    All metrics are derived from per-score counts, so the input is scanned only once.
    """
    positives, negatives, score = map(col, ("positives", "negatives", "score"))
    total_count = F.sum(positives + negatives)

    def weighted_mean(positive_value: Column, negative_value: Column) -> Column:
        return (
            F.sum(positives * positive_value + negatives * negative_value) / total_count
        )

    return _operating_points(scores_df, by=()).agg(
        coalesce(total_count, lit(0)).alias("case_count"),
        weighted_mean(
            indicator(score > THRESHOLD), indicator(score <= THRESHOLD)
        ).alias("accuracy"),
        (greatest(F.sum(positives), F.sum(negatives)) / total_count).alias(
            "majority_baseline"
        ),
        weighted_mean(_log_loss(score), _log_loss(1 - score)).alias("log_loss"),
        sqrt(weighted_mean((1 - score) ** 2, score**2)).alias("rmse"),
        _roc_auc().alias("roc_auc"),
    )


def _log_loss(probability_of_actual: Column) -> Column:
    return -log(clip(probability_of_actual, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY))


def _roc_auc() -> Column:
    """Aggregate function: return the ROC AUC from operating points."""
    positives_ranked_higher = col("true_positives") - col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("negatives") * positives_ranked_higher), pair_count)


def _confusion_counts(predictions_df: DataFrame) -> DataFrame:
    non_null_df = predictions_df.select("actual", "predicted").dropna()
    return materialize(non_null_df.groupBy("actual", "predicted").count())


def _class_counts(confusion_counts_df: DataFrame) -> DataFrame:
    """Return the support, prediction count and true positive count for each class."""
    count = col("count")
    is_actual = col("side") == "actual"
    flagged_df = confusion_counts_df.withColumn(
        "right", col("actual") == col("predicted")
    )
    return (
        flagged_df.unpivot(["count", "right"], ["actual", "predicted"], "side", "class")
        .groupBy("class")
        .agg(
            sum_or_zero(when(is_actual, count)).alias("support"),
            sum_or_zero(when(~is_actual, count)).alias("predictions"),
            sum_or_zero(when(is_actual & col("right"), count)).alias("hits"),
        )
    )


def _operating_points(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    non_null_df = scores_df.filter(
        col("positive").isNotNull() & col("score").isNotNull()
    )
    score_counts_df = non_null_df.groupBy(*by, "score").agg(
        count_if(col("positive")).alias("positives"),
        count_if(~col("positive")).alias("negatives"),
        lit(1).alias("step"),
    )
    return running_totals_descending(score_counts_df, _RUNNING_COUNTS, "score", by)
