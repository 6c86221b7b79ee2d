"""Tests for game listing ingestion, feature extraction and rating forecasts."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressor,
)
from tallyloom.ml.boosting import Boosting, best_round
from tallyloom.plans.games import features, forecast, listings, queries
from tallyloom.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def grown(monkeypatch):
    """Return a list that records the seed of each tree as it is fitted."""
    seeds = []
    original_fit = RandomForestRegressor.fit

    def record_and_fit(estimator, df):
        seeds.append(estimator.getSeed())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", record_and_fit)
    return seeds


def test_listing_columns_are_mapped_by_header(spark, tmp_path, store):
    (tmp_path / "train.csv").write_text(
        ',ID,Description,Average User Rating,Unnamed: 18\n0,11,"two\nlines, ""quoted""",4.5,x\n'
        "1,12,unrated,,\n"
    )
    (tmp_path / "test.csv").write_text("Description,ID\n padded\\ ,13\n")
    paths = {name: f"{tmp_path}/{name}.csv" for name in listings.SOURCE_FILES}
    ingested_df = listings.ingest_listings(
        listings.read_listing_files(spark, paths), store
    )
    assert store.tables() == ["test", "train"]
    assert_same_rows(
        collect_rows(ingested_df.drop("listing_id")),
        [
            (11, 'two\nlines, "quoted"', "4.5", "train", 4.5),
            (13, " padded\\ ", None, "test", None),
        ],
    )


def test_vocabulary_size_and_stop_words_are_configurable(spark, odd_dir):
    cleaned_df = listings.clean_listings(read_table(spark, odd_dir, "game_listings"))
    # The second term ties with a Greek word at three occurrences; code point order breaks the tie.
    assert features.fit_description_tfidf(cleaned_df, 2, ["maze"]).vocabulary == (
        "runs",
        "ñandú",
    )


def test_best_round_ignores_improvements_after_early_stopping():
    errors = [3.0, 2.0, 2.0, 2.5, 1.0]
    assert (best_round(errors, patience=2), best_round(errors, patience=3)) == (2, 5)


def test_boosting_history_flags_best_round(spark, odd_dir):
    games_df = read_table(spark, odd_dir, "game_listings")
    history = forecast.compute_boosting_history(
        games_df, Boosting(tree_limit=6, min_leaf_rows=1)
    ).toPandas()
    assert history.round_no.tolist() == [1, 2, 3, 4, 5, 6]
    assert history.index[history.is_best].tolist() == [history.valid_rmse.idxmin()]
    assert history.baseline_rmse.nunique() == 1


def test_forecast_stops_early_and_refits_up_to_best_round(spark, odd_dir, store, grown):
    games_df = read_table(spark, odd_dir, "game_listings")
    assert forecast.forecast_ratings(
        games_df, store, Boosting(patience=2, sampling=1)
    ).count()
    num_rounds = len(set(grown))
    assert num_rounds < 10 and grown[num_rounds:] == grown[: num_rounds - 2]


def test_forecast_beats_mean_baseline_and_writes_submission(spark, medium_dir, store):
    games_df = read_table(spark, medium_dir, "game_listings")
    result = forecast.forecast_ratings(
        games_df, store, Boosting(queries.TRIAL_MAX_TREES)
    ).toPandas()
    train, valid, test = (
        result[result.split == name] for name in ("train", "valid", "test")
    )
    assert (
        len(result)
        == result.listing_id.nunique()
        == listings.clean_listings(games_df).count()
    )
    assert len(valid) == math.ceil((len(train) + len(valid)) / 5)
    assert result.prediction.between(0, 5).all() and test.actual.isna().all()
    model_rmse, baseline_rmse = (
        np.sqrt(((valid.actual - p) ** 2).mean())
        for p in (valid.prediction, train.actual.mean())
    )
    assert model_rmse <= 0.85 * baseline_rmse

    submission = spark.read.csv(
        store.folder(forecast.SUBMISSION_TABLE).current(), header=True
    ).toPandas()
    assert sorted(submission["Average User Rating"].astype(float)) == pytest.approx(
        sorted(test.prediction)
    )


def test_forecast_requires_labelled_listings(spark, empty_dir):
    with pytest.raises(ValueError, match="numeric rating"):
        queries.game_rating_forecast(spark, empty_dir)
