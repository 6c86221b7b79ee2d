"""Gradient-boosted regression trees with early stopping.

MLlib's GBT implementation gives the first tree full weight, doubles the learning rate of the others
and cannot resume training. This implementation initializes the model with the label mean and fits
one MLlib tree to the residuals in each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from tallyloom.ml.sampling import SEED
from tallyloom.ml.training import TrainingSet
from tallyloom.workspace import checkpoint

# Maximum number of rounds before residuals are checkpointed and errors are evaluated.
_ROUNDS_PER_BATCH = 10
# Below this row count, recomputing predictions is cheaper than running a caching job every round.
_MIN_ROWS_TO_CACHE = 100_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a boosted model. Trees of depth 5 have up to 32 leaves."""

    tree_limit: int = 2000
    patience: int = 100
    learning_rate: float = 0.03
    depth: int = 5
    sampling: float = 0.8
    min_leaf_rows: int = 20

    def fit(self, training_set: TrainingSet, num_trees: int) -> GBTRegressionModel:
        """Fit exactly ``num_trees`` trees, a prefix of any longer fit on the same data."""
        booster = _Booster(self, training_set)
        while len(booster.trees) < num_trees:
            booster.grow_towards(num_trees)
        return booster.model(num_trees)


class BoostingRun(NamedTuple):
    """Per-round RMSE, the best validation round, and the model truncated to that round."""

    train_rmse: list[float]
    valid_rmse: list[float]
    best_round: int
    model: GBTRegressionModel


def boost_with_early_stopping(
    training_set: TrainingSet, validation_df: DataFrame, config: Boosting
) -> BoostingRun:
    """Boost until the validation error has not improved for ``patience`` rounds."""
    booster = _Booster(config, training_set, validation_df.select("features", "label"))
    best = 1
    rmse_histories: tuple[list[float], list[float]] = [], []
    while len(booster.trees) < (
        last_round := min(best + config.patience, config.tree_limit)
    ):
        residual_cols = booster.grow_towards(last_round)
        for history, residuals_df in zip(rmse_histories, booster.residuals):
            history += residuals_df.agg(
                *[sqrt(avg(F.pow(name, 2))) for name in residual_cols]
            ).first()
        best = best_round(rmse_histories[1], config.patience)
    return BoostingRun(*rmse_histories, best, booster.model(best))


def best_round(errors: list[float], patience: int) -> int:
    """Return the earliest round (1-based) with the lowest error before early stopping triggers."""
    best = 1
    for round_no, error in enumerate(errors, start=1):
        if round_no > best + patience:
            break
        if error < errors[best - 1]:
            best = round_no
    return best


class _Booster:
    """Boosting state: the fitted trees, and training and evaluation residuals in ``label``."""

    def __init__(
        self, config: Boosting, training_set: TrainingSet, *eval_dfs: DataFrame
    ) -> None:
        self._settings = config
        self._caching = training_set.count >= _MIN_ROWS_TO_CACHE
        self._mean = DecisionTreeRegressor(maxDepth=0).fit(training_set.rows)
        self.trees: list[DecisionTreeRegressionModel] = []
        self.residuals = [
            _update_residuals(df, self._mean, 1.0)
            for df in (training_set.rows, *eval_dfs)
        ]

    def grow_towards(self, num_trees: int) -> list[str]:
        """Run one batch of boosting rounds and return the residual column name for each round."""
        rounds = range(
            len(self.trees), min(num_trees, len(self.trees) + _ROUNDS_PER_BATCH)
        )
        residual_dfs = [df.select("features", "label") for df in self.residuals]
        learning_rate = self._settings.learning_rate
        with _rolling_cache() as cache:
            for round_index in rounds:
                # Fitting scans the input three times, and each uncached scan reapplies earlier trees.
                train_df = cache(residual_dfs[0]) if self._caching else residual_dfs[0]
                self.trees.append(self._fit_tree(train_df, SEED + round_index))
                updated_dfs = (
                    _update_residuals(df, self.trees[-1], learning_rate)
                    for df in residual_dfs
                )
                residual_dfs = [
                    df.withColumn(f"after_{round_index}", col("label"))
                    for df in updated_dfs
                ]
            self.residuals = list(map(checkpoint, residual_dfs))
        return [f"after_{round_index}" for round_index in rounds]

    def model(self, num_trees: int) -> GBTRegressionModel:
        """Build an ensemble from the mean predictor and the first ``num_trees`` trees.

        Uses Py4J because only the JVM class can be constructed from existing trees.
        """
        trees = [self._mean, *self.trees[:num_trees]]
        gateway = SparkSession.active().sparkContext._gateway
        package = gateway.jvm.org.apache.spark.ml.regression
        java_trees = gateway.new_array(package.DecisionTreeRegressionModel, len(trees))
        weights = gateway.new_array(gateway.jvm.double, len(trees))
        for i, tree in enumerate(trees):
            java_trees[i] = tree._java_obj
            weights[i] = self._settings.learning_rate if i else 1.0
        java_model = package.GBTRegressionModel(
            self._mean.uid, java_trees, weights, self._mean.numFeatures
        )
        return GBTRegressionModel(java_model)

    def _fit_tree(
        self, residuals_df: DataFrame, seed: int
    ) -> DecisionTreeRegressionModel:
        """Fit a tree as a single-tree random forest to get row and feature subsampling."""
        forest = RandomForestRegressor(
            numTrees=1,
            bootstrap=False,
            maxDepth=self._settings.depth,
            subsamplingRate=self._settings.sampling,
            featureSubsetStrategy=str(float(self._settings.sampling)),
            minInstancesPerNode=self._settings.min_leaf_rows,
            seed=seed,
        )
        return forest.fit(residuals_df).trees[0]


@contextmanager
def _rolling_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache a chain of derived DataFrames, unpersisting each only after the next is materialized."""
    cached_dfs: list[DataFrame] = []

    def cache(df: DataFrame) -> DataFrame:
        cached_dfs.append(df.persist())
        df.count()
        if len(cached_dfs) > 1:
            cached_dfs.pop(0).unpersist()
        return df

    try:
        yield cache
    finally:
        for df in cached_dfs:
            df.unpersist()


def _update_residuals(
    df: DataFrame, tree: DecisionTreeRegressionModel, learning_rate: float
) -> DataFrame:
    residual = col("label") - learning_rate * col("prediction")
    return tree.transform(df).withColumn("label", residual).drop("prediction")
