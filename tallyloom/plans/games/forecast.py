"""Train a rating model on game listings and predict ratings for the test set."""

from __future__ import annotations

import logging

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from tallyloom.functions.numbers import clip
from tallyloom.ml.boosting import Boosting, BoostingRun, boost_with_early_stopping
from tallyloom.ml.metrics import rmse
from tallyloom.ml.sampling import holdout_split, in_split, random_order
from tallyloom.ml.training import training_set
from tallyloom.plans.games.features import build_feature_vectors
from tallyloom.plans.games.listings import clean_listings
from tallyloom.sources.delimited import CSV_WITH_HEADER
from tallyloom.sources.stores import FolderStore
from tallyloom.workspace import materialize

logger = logging.getLogger(__name__)

MODEL_NAME = "rating_model"
SUBMISSION_TABLE = "submission"
VALIDATION_PERCENT = 20


def forecast_ratings(
    listings: DataFrame, target: FolderStore, config: Boosting = Boosting()
) -> DataFrame:
    """Predict a rating from 0 to 5 for every cleaned listing, and write the submission file.

    The tree count is tuned on a validation split, and the tuned model scores the labelled
    listings. A model refit on all labelled listings is saved, reloaded and used on the test set.
    """
    labelled, unlabelled = _split_features(listings)
    run = _tune_tree_count(labelled, config)
    final_model = config.fit(training_set(labelled, "listing_id"), run.best_round)
    with target.folder(MODEL_NAME).new_version() as path:
        final_model.save(path)
    test_predictions = materialize(_predict(GBTRegressionModel.load(path), unlabelled))
    submission = test_predictions.select("app_id", "prediction").toDF(
        "ID", "Average User Rating"
    )
    CSV_WITH_HEADER.publish(submission, target.folder(SUBMISSION_TABLE))
    return _predict(run.model, labelled).unionByName(test_predictions)


def compute_boosting_history(
    listings: DataFrame, config: Boosting = Boosting()
) -> DataFrame:
    """Return training and validation RMSE per boosting round, with a training-mean baseline."""
    labelled, _ = _split_features(listings)
    run = _tune_tree_count(labelled, config)
    train_mean = in_split(labelled, "train").agg(avg("label")).first()[0]
    baseline = (
        in_split(labelled, "valid").agg(rmse(col("label"), lit(train_mean))).first()[0]
    )
    rows = [
        (
            round_no,
            *rmse_values,
            baseline,
            round_no == run.best_round,
            config.tree_limit,
        )
        for round_no, rmse_values in enumerate(
            zip(run.train_rmse, run.valid_rmse), start=1
        )
    ]
    schema = """
        round_no int, train_rmse double, valid_rmse double, baseline_rmse double, is_best boolean,
        tree_limit int"""
    return listings.sparkSession.createDataFrame(rows, schema)


def _split_features(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    cleaned = clean_listings(listings)
    if cleaned.dropna(subset="target").limit(2).count() < 2:
        raise ValueError("at least two training listings need a numeric rating")
    vectors = materialize(build_feature_vectors(cleaned))
    has_label = col("label").isNotNull()
    labelled = holdout_split(
        vectors.filter(has_label), random_order("listing_id"), VALIDATION_PERCENT
    )
    return labelled, vectors.filter(~has_label).withColumn("split", lit("test"))


def _tune_tree_count(labelled: DataFrame, config: Boosting) -> BoostingRun:
    train_df = training_set(in_split(labelled, "train"), "listing_id")
    run = boost_with_early_stopping(train_df, in_split(labelled, "valid"), config)
    best_rmse = run.valid_rmse[run.best_round - 1]
    logger.info("best boosting round %d, held-out RMSE %.4f", run.best_round, best_rmse)
    if run.best_round + config.patience > config.tree_limit:
        logger.warning(
            "the limit of %d trees came before patience ran out", config.tree_limit
        )
    return run


def _predict(model: GBTRegressionModel, df: DataFrame) -> DataFrame:
    prediction = clip(col("prediction"), 0.0, 5.0).alias("prediction")
    actual = col("label").alias("actual")
    return model.transform(df).select(
        "listing_id", "app_id", "split", actual, prediction
    )
