"""Text quality classifier using a linear SVM with naive Bayes features (NBSVM).

Each binary n-gram feature is scaled by its log-count ratio between high- and low-quality texts
(Wang and Manning, 2012). The hinge loss is minimized by dual coordinate descent (Hsieh et al.,
2008), and probabilities are calibrated by Platt scaling on out-of-fold margins.

Features are n-grams of words and word shapes. Shapes generalize to unseen words and languages, and
capture all-caps text, runs of symbols and repeated words.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyloom.llm.learning import SampleLimit, StoredModel, fit_and_store
from tallyloom.llm.words import (
    distinct,
    hash_strings,
    ngram_hashes,
    mix64,
    split_words,
    make_text_udf,
)
from tallyloom.ml.vectors import sigmoid

logger = logging.getLogger(__name__)

_FEATURE_BITS = 21
FEATURES = 1 << _FEATURE_BITS

_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 3)
# A word shape collapses each run of lowercase letters, uppercase letters or digits to one symbol.
_SHAPES = ((r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))
_CHUNK_BYTES = 2 << 20
_MIN_TEXTS_PER_FEATURE = 2
_FOLDS = 3
_TOLERANCE = 0.1


class QualityModel(NamedTuple):
    """Log-count ratios and weights per hashed feature, plus bias and Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        """Return the signed margin from the decision boundary for each row of feature indices."""
        products = [
            _normalize_features(self.ratios, row) @ self.weights[row] for row in rows
        ]
        return np.array(products, np.float64) + self.bias


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    limit: SampleLimit = SampleLimit(),
) -> StoredModel[QualityModel]:
    """Train on a sample of ``labels``, where 1 means high quality and other values low quality.

    If only one class is present, all texts score near that class. With no labels, they score 0.5.
    The 16 MB model stays in shared storage; use the result's ``value`` to load it.
    """
    featurize = make_text_udf(_extract_features, "array<int>", _CHUNK_BYTES)

    def fit(features: pa.Array, targets: np.ndarray) -> QualityModel:
        rows = _to_sparse_rows(features)
        is_positive = targets == 1
        oof_margins = np.zeros(len(targets))
        for fold in range(_FOLDS):
            train_idx = np.flatnonzero(np.arange(len(rows)) % _FOLDS != fold)
            model = fit_linear_svm(
                [rows[i] for i in train_idx], is_positive[train_idx], cost
            )
            oof_margins[fold::_FOLDS] = model.margins(rows[fold::_FOLDS])
        slope, intercept = _fit_sigmoid(oof_margins, is_positive)
        return fit_linear_svm(rows, is_positive, cost)._replace(
            slope=slope, intercept=intercept
        )

    return fit_and_store(docs, labels, label_col, featurize, fit, limit)


def score_quality(
    docs: DataFrame,
    model: StoredModel[QualityModel] | QualityModel,
    output_col: str = "score",
) -> DataFrame:
    """Add a column with the probability that each full text is high quality.

    For a text without words, the margin is just the bias term.
    """
    sc = docs.sparkSession.sparkContext
    model_ref = model if isinstance(model, StoredModel) else sc.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        model = QualityModel(*model_ref.value)
        margins = model.margins(_to_sparse_rows(_extract_features(texts)))
        return pa.array(sigmoid(model.slope * margins + model.intercept))

    return docs.withColumn(
        output_col, make_text_udf(score, "double", _CHUNK_BYTES)("text")
    )


def fit_linear_svm(
    rows: Sequence[np.ndarray],
    is_positive: np.ndarray,
    cost: float,
    max_epochs: int = 1000,
) -> QualityModel:
    """Minimize ``0.5 * ||w||^2 + cost * hinge_loss`` by dual coordinate descent.

    Uses shrinking: samples well beyond the margin leave the active set until the rest converge.
    """
    ratios = _log_count_ratios(rows, is_positive)
    weights = np.zeros(FEATURES, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    active = np.arange(len(rows))
    for _ in range(max_epochs):
        violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            row = rows[i]
            sign = 1.0 if is_positive[i] else -1.0
            values = _normalize_features(ratios, row)
            gradient = sign * (float(values @ weights[row]) + bias) - 1
            curvature = float(values @ values) + 1
            step = min(max(duals[i] - gradient / curvature, 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[row] += step * sign * values
                bias += step * sign
                violation = max(violation, abs(gradient))
            if gradient < _TOLERANCE or step:
                next_active.append(i)
        if violation <= _TOLERANCE and len(active) == len(rows):
            break
        active = (
            np.array(next_active) if violation > _TOLERANCE else np.arange(len(rows))
        )
    else:
        logger.warning("the quality model did not converge in %d epochs", max_epochs)
    return QualityModel(ratios, weights, float(bias))


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return the sorted, distinct feature indices of each text's hashed n-grams."""
    words = split_words(texts)
    text_indices = words.owners()
    shapes = words.vocabulary
    for pattern, symbol in _SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    # A word that repeats the previous word gets a different shape hash.
    streams = (
        (hash_strings(pc.utf8_lower(words.vocabulary))[words.codes], _WORD_NGRAMS),
        (hash_strings(shapes)[words.codes] + words.stutters(), _SHAPE_NGRAMS),
    )
    ngrams = (
        ngram_hashes(hashes, text_indices, size)
        for hashes, sizes in streams
        for size in sizes
    )
    keys = [
        text_indices[starts] << _FEATURE_BITS
        | mix64(hashes + salt).view(np.int64) & (FEATURES - 1)
        for salt, (hashes, starts) in enumerate(ngrams)
    ]
    unique_keys = distinct(np.concatenate(keys))
    offsets = unique_keys.searchsorted(
        np.arange(len(texts) + 1) << _FEATURE_BITS
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, (unique_keys & (FEATURES - 1)).astype(np.int32)
    )


def _to_sparse_rows(features: pa.Array) -> list[np.ndarray]:
    return np.split(features.values.to_numpy(), features.offsets.to_numpy())[1:-1]


def _log_count_ratios(
    rows: Sequence[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    """Compute the naive Bayes log-count ratio of each feature.

    Smoothing splits one pseudocount by the class priors, so rare features favor neither class.
    """
    counts = np.zeros((2, FEATURES), np.float32)
    for row, label in zip(rows, is_positive.astype(int)):
        counts[label][row] += 1
    is_frequent = counts.sum(axis=0) >= _MIN_TEXTS_PER_FEATURE
    priors = (np.bincount(is_positive, minlength=2) + 1) / (len(rows) + 2)
    smoothed = counts[:, is_frequent] + priors[:, None]
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(FEATURES, np.float32)
    ratios[is_frequent] = np.log(positive_probs / negative_probs)
    return ratios


def _normalize_features(ratios: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return a text's L2-normalized feature values, so long and short texts are comparable."""
    values = ratios[row]
    return values / (np.sqrt(values @ values) or 1)


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method.

    Smoothed targets keep the parameters finite when the classes are separable.
    """
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-6:
        scores = sigmoid(inputs @ params)
        hessian = inputs.T @ (inputs * (scores * (1 - scores))[:, None]) + np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - scores))
        params += step
    return float(params[0]), float(params[1])
