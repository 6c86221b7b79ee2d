"""Readable quality rules, learned as a decision list from the statistics of labelled texts.

Sequential covering learns one rule at a time (Fürnkranz and Widmer, 1994; Cohen, 1995). A
conjunction of thresholds is grown on two thirds of the texts that no earlier rule covers, and
pruned on the other third. The list is applied as one ordered ``CASE WHEN``: the first rule that
fits rejects the text, and a text that none fits is kept.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from tallyloom.llm.columns import with_struct_fields
from tallyloom.llm.learning import SampleLimit, fit_on_sample
from tallyloom.llm.text_statistics import text_counts

logger = logging.getLogger(__name__)

# The statistics that rules may test: quotients that do not drift with a text's length. 0 / 0 is 0.
STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "stutter_word_share": ("n_stutter_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

_COMPARISONS = {">": operator.gt, "<=": operator.le}

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """One threshold on one statistic."""

    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


Rule = Sequence[Condition]


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    min_precision: float = 0.75,
    limit: SampleLimit = SampleLimit(),
) -> list[Rule]:
    """Learn which texts to reject from a sample of ``labels``, in which 1 marks a good text.

    Without both good and bad examples there is nothing to tell apart, and the list is empty.
    """

    def fit(counts: pa.Array, marks: np.ndarray) -> list[Rule]:
        statistics = {
            name: counts.field(part).to_numpy()
            / np.maximum(counts.field(whole).to_numpy(), 1)
            for name, (part, whole) in STATISTICS.items()
        }
        return list(learn_rules_by_covering(statistics, marks != 1, min_precision))

    rules = fit_on_sample(docs, labels, label, text_counts, fit, limit)
    for rule in rules:
        logger.info("reject a text if %s", describe_rule(rule))
    return rules


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the counts of each whole text, ``base_failed``, ``rejected_by`` and ``kept``.

    A text fails the base checks with fewer than ``min_words`` words, as a null one does, or with
    more than ``max_repeat_percent`` of them in repeated runs. ``rejected_by`` is the first learned
    rule that fits, or null. A text is kept if it passes both.
    """
    statistics = {
        name: col(part) / greatest(whole, lit(1))
        for name, (part, whole) in STATISTICS.items()
    }
    rejected_by = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        rejected_by = rejected_by.when(
            _matches_rule(rule, statistics), describe_rule(rule)
        )
    words = col("n_words")
    repeated = col("n_repeat_words")
    base_failed = (words < min_words) | (100 * repeated > max_repeat_percent * words)
    return with_struct_fields(docs, text_counts("text")).withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": rejected_by,
            "kept": ~base_failed & rejected_by.isNull(),
        }
    )


def describe_rule(rule: Rule) -> str:
    """A rule as a person would write it."""
    return " and ".join(map(str, rule))


def learn_rules_by_covering(
    statistics: Statistics, bad: np.ndarray, min_precision: float
) -> Iterator[Rule]:
    """Rules for the ``bad`` examples, until the next would be right less than ``min_precision``."""
    uncovered = np.ones(len(bad), bool)
    while (uncovered & bad).any():
        pruning = np.zeros(len(bad), bool)
        for kind in (bad, ~bad):
            pruning[np.flatnonzero(uncovered & kind)[2::3]] = True
        grown = _grow_rule(statistics, bad, uncovered & ~pruning)
        if not grown:
            return
        rule = _prune_rule(grown, statistics, bad, pruning)
        covered = uncovered & _matches_rule(rule, statistics)
        # Laplace's estimate of the precision distrusts a rule with few examples.
        if ((covered & bad).sum() + 1) / (covered.sum() + 2) < min_precision:
            return
        # Of several bounds on one side of a statistic, the last is the tightest.
        yield list({condition[:2]: condition for condition in rule}.values())
        uncovered &= ~covered


def _matches_rule(rule: Rule, statistics: Statistics | Mapping[str, Column]):
    """Whether all conditions hold, on arrays and on columns alike."""
    tests = (
        _COMPARISONS[how](statistics[name], threshold) for name, how, threshold in rule
    )
    return reduce(operator.and_, tests)


def _grow_rule(statistics: Statistics, bad: np.ndarray, covered: np.ndarray) -> Rule:
    """Add the most informative condition until no good example is left, or none helps."""
    rule = []
    while (covered & ~bad).any():
        candidates = [
            candidate
            for name, values in statistics.items()
            for candidate in _find_best_thresholds(name, values[covered], bad[covered])
        ]
        if not candidates:
            break
        rule.append(max(candidates)[-1])
        covered = covered & _matches_rule(rule[-1:], statistics)
    return rule


def _find_best_thresholds(
    name: str, values: np.ndarray, bad: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Per direction, the cut with the highest FOIL gain. The gap around it settles ties."""
    levels, places = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return
    all_below = np.cumsum(np.bincount(places))[:-1]
    bad_below = np.cumsum(np.bincount(places, bad))[:-1]
    sides = {
        "<=": (bad_below, all_below),
        ">": (bad.sum() - bad_below, len(bad) - all_below),
    }
    for comparison, (hits, covered) in sides.items():
        gains = hits * np.log2(np.maximum(hits, 1) / covered / bad.mean())
        best = gains.argmax()
        low, high = levels[best : best + 2].tolist()
        if gains[best] > 1e-9:
            gap = (high - low) / values.std()
            yield gains[best], gap, Condition(name, comparison, (low + high) / 2)


def _prune_rule(
    rule: Rule, statistics: Statistics, bad: np.ndarray, pruning: np.ndarray
) -> Rule:
    """The shortest start of the rule that gets the most pruning examples right."""

    def worth(start: Rule) -> int:
        covered = pruning & _matches_rule(start, statistics)
        return (covered & bad).sum() - (covered & ~bad).sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=worth)
