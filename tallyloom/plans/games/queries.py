"""Entry points that run the game jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.ml.boosting import Boosting
from tallyloom.operators.statistics import profile_columns
from tallyloom.plans.games import features, forecast
from tallyloom.plans.games.listings import clean_listings
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import read_table

TRIAL_MAX_TREES = 50


def game_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the labelled training listings."""
    train_df = clean_listings(_read_listings(spark, data_dir)).dropna(subset="target")
    return profile_columns(train_df).select("column_name", "row_count", "null_count")


def game_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 numeric model features for every cleaned listing."""
    listings = clean_listings(_read_listings(spark, data_dir))
    return features.build_numeric_features(listings, ["listing_id", "source_file"])


def game_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre and developer label encodings shared by the training and test sets."""
    return features.build_label_encodings(
        clean_listings(_read_listings(spark, data_dir))
    )


def game_description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's TF-IDF weights for the 300 most frequent training terms."""
    listings = clean_listings(_read_listings(spark, data_dir))
    return features.compute_description_tfidf(
        listings, features.fit_description_tfidf(listings)
    )


def game_rating_forecast(
    spark: SparkSession, data_dir: str, tree_limit: int = Boosting.tree_limit
) -> DataFrame:
    """Return the predicted rating for every cleaned listing, with the actual rating if known."""
    target = FolderStore.scratch(spark, "games")
    return forecast.forecast_ratings(
        _read_listings(spark, data_dir), target, Boosting(tree_limit)
    )


def game_boosting_history(
    spark: SparkSession, data_dir: str, tree_limit: int = Boosting.tree_limit
) -> DataFrame:
    """Return training and validation RMSE per boosting round, with the best round flagged."""
    return forecast.compute_boosting_history(
        _read_listings(spark, data_dir), Boosting(tree_limit)
    )


def trial_game_rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings in a quick trial run of at most 50 trees."""
    return game_rating_forecast(spark, data_dir, TRIAL_MAX_TREES)


def trial_game_boosting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE history for a quick trial run of at most 50 boosting rounds."""
    return game_boosting_history(spark, data_dir, TRIAL_MAX_TREES)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_listings")
