"""Toxicity severity grading with cumulative-link ordinal regression.

The model is ``P(grade > k) = sigmoid(weights . features - thresholds[k])`` (McCullagh, 1980): one
weight vector shared across increasing thresholds. Sparse binary features indicate which words and
stems occur in a text, and which stems match multiple distinct words. A few insults therefore weigh
the same in long and short texts, and unseen variants of a known insult still match. Neutral words
have zero weight, so the score of a clean text does not grow with its length.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tallyloom.llm.columns import with_struct_fields
from tallyloom.llm.learning import SampleLimit, fit_on_sample
from tallyloom.llm.words import (
    CHUNK_BYTES,
    chunk_texts,
    distinct,
    counts_to_offsets,
    split_words,
    make_text_udf,
)
from tallyloom.ml.vectors import sigmoid

logger = logging.getLogger(__name__)

_STEM_LETTERS = (4, 5, 6, 7)
_MIN_TOXIC_TEXTS = 3
_NEW_FEATURES_PER_ROUND = 32
_RIDGE = 0.05
_TOLERANCE = 1e-4
_SCORES_SCHEMA = "expected_severity double, severity_grade int, toxic_probability double, toxic boolean"


class SeverityModel(NamedTuple):
    """A weighted lexicon of words and stems (e.g. ``idio*``), with thresholds between grades.

    Weight ``2 * i`` applies if entry ``i`` occurs, plus ``2 * i + 1`` if it matches multiple words.
    """

    lexicon: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and threshold ``k``."""
        row_ids, feature_ids = _extract_features(texts, self.lexicon)
        scores = np.bincount(row_ids, self.weights[feature_ids], len(texts))
        return sigmoid(scores[:, None] - self.thresholds)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    flag_levels: int | None = None,
    penalty: float = 0.5,
    limit: SampleLimit = SampleLimit(),
) -> SeverityModel:
    """Fit a severity model on a sample of ``labels``, where ``grade_col`` starts at 0 (clean).

    For binary labels, set ``flag_levels`` to derive grades first: a binary model scores each
    flagged text, and the scores are bucketed into that many quantiles.
    With no labels, the model predicts every text as clean.
    """
    fit = partial(_fit_severity_model, flag_levels=flag_levels, penalty=penalty)
    return fit_on_sample(docs, labels, grade_col, make_valid_utf8, fit, limit)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``severity_grade``, and toxicity columns.

    ``toxic_probability`` is ``P(grade > 0)``, and ``toxic`` is true when it exceeds 0.5. Texts
    are never truncated. A text with no words is scored from the thresholds alone.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        exceedance = model.exceedance(texts)
        scores = {
            "expected_severity": exceedance.sum(axis=1),
            "severity_grade": (exceedance > 0.5).sum(axis=1, dtype=np.int32),
            "toxic_probability": exceedance[:, 0],
            "toxic": exceedance[:, 0] > 0.5,
        }
        return pa.record_batch(scores).to_struct_array()

    return with_struct_fields(docs, make_text_udf(score_batch, _SCORES_SCHEMA)("text"))


def fit_cumulative_link(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    grades: np.ndarray,
    penalty: float,
    max_iter: int = 1000,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and the thresholds by maximum likelihood with an L1 ``penalty``.

    ``row_ids`` and ``feature_ids`` are the COO indices of a sparse binary matrix. Each iteration
    activates the features whose gradient most exceeds the penalty, then takes a bounded Newton step
    on each active weight and each threshold. Unobserved grades get zero probability.
    """
    levels, ranks, counts = np.unique(grades, return_inverse=True, return_counts=True)
    cum_counts = np.cumsum(counts)[:-1]
    cutpoints = np.array(
        [-np.inf, *np.log(cum_counts / (len(grades) - cum_counts)), np.inf]
    )
    postings = np.split(
        row_ids[feature_ids.argsort(kind="stable")], np.cumsum(np.bincount(feature_ids))
    )
    weights = np.zeros(len(postings) - 1)
    scores = np.zeros(len(grades))
    loss = np.inf
    for _ in range(max_iter):
        gradient = np.bincount(
            feature_ids, _loss_derivatives(scores, ranks, cutpoints)[0][row_ids]
        )
        candidates = np.flatnonzero((gradient < -penalty) & (weights == 0))
        selected = candidates[
            gradient[candidates].argsort(kind="stable")[:_NEW_FEATURES_PER_ROUND]
        ]
        for feature in (*np.flatnonzero(weights), *selected):
            rows = postings[feature]
            grad, hess = map(
                np.sum, _loss_derivatives(scores[rows], ranks[rows], cutpoints)
            )
            newton_step = -(grad + penalty) / (hess + _RIDGE)
            step = min(max(newton_step, -weights[feature], -1.0), 1.0)
            weights[feature] += step
            scores[rows] += step
        _update_thresholds(scores, ranks, cutpoints)
        cdf_lower, cdf_upper = _cumulative_probabilities(scores, ranks, cutpoints)
        neg_log_likelihood = -np.log(np.maximum(cdf_upper - cdf_lower, 1e-300)).sum()
        prev_loss = loss
        loss = neg_log_likelihood + penalty * weights.sum()
        if abs(prev_loss - loss) <= _TOLERANCE * loss:
            break
    else:
        logger.warning("the severity model did not converge in %d rounds", max_iter)
    cutpoint_indices = levels.searchsorted(
        np.arange(grades.max(initial=1)), side="right"
    )
    return weights, cutpoints[cutpoint_indices] if len(grades) else cutpoints[-1:]


def _fit_severity_model(
    texts: pa.Array, grades: np.ndarray, flag_levels: int | None, penalty: float
) -> SeverityModel:
    if (grades < 0).any():
        raise ValueError("grades count up from 0")
    is_toxic = grades > 0
    lexicon, is_informative = _select_informative_forms(texts, is_toxic)
    coords = _extract_features(texts, lexicon)
    row_ids, feature_ids = coords[:, is_informative[coords[1]]]
    if flag_levels and is_toxic.any():
        weights, _ = fit_cumulative_link(
            row_ids, feature_ids, is_toxic.astype(int), penalty
        )
        scores = np.bincount(row_ids, weights[feature_ids], len(texts))
        bin_edges = np.quantile(
            scores[is_toxic], np.arange(1, flag_levels) / flag_levels
        )
        grades = is_toxic * (1 + bin_edges.searchsorted(scores))
    weights, thresholds = fit_cumulative_link(row_ids, feature_ids, grades, penalty)
    entry_weights = np.pad(weights, (0, 2 * len(lexicon) - len(weights))).reshape(-1, 2)
    is_active = entry_weights.any(axis=1)
    return SeverityModel(
        lexicon.filter(is_active), entry_weights[is_active].ravel(), thresholds
    )


def _extract_term_forms(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each distinct term's form and the (text, term) indices, per chunk and form type.

    A term is a lowercased alphanumeric token. Its forms are the term itself and its prefix stems.
    """
    row_offset = 0
    for chunk in chunk_texts(texts, CHUNK_BYTES):
        words = split_words(chunk)
        lowercased = pc.utf8_lower(words.vocabulary)
        terms = split_words(
            pc.replace_substring_regex(lowercased, r"[^\p{L}\p{M}\p{N}]+", " ")
        )
        word_terms = pa.ListArray.from_arrays(
            counts_to_offsets(terms.counts), terms.codes
        ).take(words.codes)
        text_indices = words.owners().repeat(terms.counts[words.codes]) + row_offset
        pairs = distinct(text_indices << 32 | word_terms.values.to_numpy())
        row_ids = pairs >> 32
        codes = pairs.astype(np.int32)
        yield terms.vocabulary, row_ids, codes
        for length in _STEM_LETTERS:
            prefixes = pc.utf8_slice_codeunits(terms.vocabulary, 0, length)
            stems = pc.binary_join_element_wise(prefixes, "*", "")
            yield pc.if_else(
                pc.equal(pc.utf8_length(prefixes), length), stems, None
            ), row_ids, codes
        row_offset += len(chunk)


def _select_informative_forms(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the forms that have an informative feature, and a mask of those features.

    An informative feature occurs in enough toxic texts and at least halves the clean-text rate.
    """

    def count_doc_frequencies(subset: pa.Array, forms: pa.Array) -> np.ndarray:
        feature_ids = (
            _extract_features(chunk, forms)[1]
            for chunk in chunk_texts(subset, CHUNK_BYTES)
        )
        return sum(
            np.bincount(ids, minlength=2 * len(forms)) for ids in feature_ids
        ).reshape(-1, 2)

    toxic_texts = texts.filter(is_toxic)
    candidates = (
        pa.concat_arrays([forms for forms, *_ in _extract_term_forms(toxic_texts)])
        .drop_null()
        .unique()
    )
    toxic_freq = count_doc_frequencies(toxic_texts, candidates)
    is_frequent = toxic_freq[:, 0] >= _MIN_TOXIC_TEXTS
    candidates = candidates.filter(is_frequent)
    toxic_freq = toxic_freq[is_frequent]
    clean_freq = count_doc_frequencies(texts.filter(~is_toxic), candidates)
    halves_clean_rate = (
        2 * clean_freq * len(is_toxic) <= (toxic_freq + clean_freq) * (~is_toxic).sum()
    )
    mask = halves_clean_rate & (toxic_freq >= _MIN_TOXIC_TEXTS)
    return candidates.filter(mask.any(axis=1)), mask[mask.any(axis=1)].ravel()


def _extract_features(texts: pa.Array, lexicon: pa.Array) -> np.ndarray:
    """Return the sparse feature matrix as a 2 x N array of text and feature indices."""
    coords = []
    for forms, row_ids, codes in _extract_term_forms(texts):
        entries = pc.index_in(forms, lexicon).fill_null(-1).to_numpy()[codes]
        matched = np.flatnonzero(entries >= 0)
        pairs, counts = np.unique(
            row_ids[matched] << 32 | 2 * entries[matched], return_counts=True
        )
        pairs = np.append(pairs, pairs[counts > 1] + 1)
        coords.append(np.array([pairs >> 32, pairs]).astype(np.int32))
    return np.hstack(coords)


def _cumulative_probabilities(
    scores: np.ndarray, ranks: np.ndarray, cutpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(grade < observed)`` and ``P(grade <= observed)`` for each text."""
    return sigmoid(cutpoints[ranks] - scores), sigmoid(cutpoints[ranks + 1] - scores)


def _loss_derivatives(
    scores: np.ndarray, ranks: np.ndarray, cutpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each text's loss with respect to its score."""
    lower, upper = _cumulative_probabilities(scores, ranks, cutpoints)
    return 1 - lower - upper, lower * (1 - lower) + upper * (1 - upper)


def _update_thresholds(
    scores: np.ndarray, ranks: np.ndarray, cutpoints: np.ndarray
) -> None:
    """Take an in-place Newton step on each interior cutpoint, at most halfway to a neighbour."""
    for k in range(1, len(cutpoints) - 1):
        lower, upper = _cumulative_probabilities(scores, ranks, cutpoints)
        sign = (ranks == k - 1).astype(float) - (ranks == k)
        cdf = sigmoid(cutpoints[k] - scores)
        grad = sign * cdf * (1 - cdf) / np.maximum(upper - lower, 1e-12)
        hess = (grad**2 - grad * (1 - 2 * cdf)).sum() + _RIDGE
        min_step, max_step = (
            np.clip((cutpoints[k + offset] - cutpoints[k]) / 2, -1, 1)
            for offset in (-1, 1)
        )
        cutpoints[k] += np.clip(grad.sum() / hess, min_step, max_step)
