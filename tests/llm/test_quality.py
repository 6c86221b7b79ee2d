"""Tests for training data sampling, the quality classifier and the rule-based decision list."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyloom.llm.learning import SampleLimit, fit_on_sample
from tallyloom.llm.quality_classifier import fit_quality, fit_linear_svm, score_quality
from tallyloom.llm.quality_rules import (
    Condition,
    apply_quality_rules,
    learn_rules_by_covering,
    fit_rules,
)
from tests.comparison import collect_rows
from tests.llm.corpora import documents, make_labeled_documents, junk, prose, table


@pytest.fixture(scope="module")
def corpus(spark):
    long_docs = [(900, prose(30_000, 0), 1), (901, junk(30_000, 1), 0)]
    return table(
        spark,
        make_labeled_documents(400) + long_docs,
        "doc_id bigint, text string, quality int",
    )


def get_training_sample(docs_df, labels_df, limit):
    return fit_on_sample(
        docs_df, labels_df, "quality", col, lambda *sample: sample, limit
    )


def test_sample_deduplicates_texts_using_majority_label(spark):
    docs_df = documents(
        spark, [*enumerate(["a", "a", "a", "b", "b", None, "c"]), (0, "a"), (None, "d")]
    )
    label_rows = [*enumerate([0, 1, 1, 1, 0, 1, None]), (0, 0), (None, 1), (99, 1)]
    labels_df = table(spark, label_rows, "doc_id bigint, quality int")
    texts, sampled_labels = get_training_sample(docs_df, labels_df, SampleLimit())
    assert sorted(zip(texts.to_pylist(), sampled_labels)) == [
        ("", 1),
        ("a", 1),
        ("b", 0),
    ]


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(corpus):
    row_limited, _ = get_training_sample(corpus, corpus, SampleLimit(30, 100_000))
    byte_limited, _ = get_training_sample(
        corpus.repartition(3), corpus, SampleLimit(30, 5000)
    )
    assert (
        len(row_limited) == 30
        and 3000 < len("".join(byte_limited.to_pylist()).encode()) <= 5000
    )
    assert byte_limited == row_limited[: len(byte_limited)]


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    is_good = rng.random(300) < 0.6
    features = rng.random((300, 6)) < np.where(
        is_good[:, None], [0.7, 0.6, 0.3] * 2, [0.3, 0.4, 0.6] * 2
    )
    model = fit_linear_svm([np.flatnonzero(row) for row in features], is_good, cost=1.0)
    frequencies = [
        features[mask].sum(axis=0) / features[mask].sum()
        for mask in (is_good, ~is_good)
    ]
    assert model.ratios[:6] == pytest.approx(
        np.log(frequencies[0] / frequencies[1]), abs=0.02
    )

    scaled = features * model.ratios[:6]
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)
    signed = np.c_[scaled, np.ones(300)] * np.where(is_good, 1, -1)[:, None]
    reference_weights = np.zeros(7)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights - signed[signed @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted_loss, reference_loss = (
        weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()
        for weights in (np.r_[model.weights[:6], model.bias], reference_weights)
    )
    assert fitted_loss <= 1.01 * reference_loss


def test_classifier_separates_held_out_texts_and_scores_edge_cases(
    corpus, odd_documents
):
    model = fit_quality(corpus, corpus.where("doc_id < 250"))
    scored_pdf = score_quality(corpus.where("doc_id >= 250"), model).toPandas()
    assert ((scored_pdf.score >= 0.3) == scored_pdf.quality).all()
    edge_case_rows = score_quality(odd_documents, model).collect()
    assert all(0 <= row.score <= 1 and row.label == "own" for row in edge_case_rows)
    assert (
        len({row.score for row in edge_case_rows if not (row.text or "").strip()}) == 1
    )


def test_weights_reach_executors_without_loading_into_python_driver(corpus):
    tracemalloc.start()
    model = fit_quality(corpus, corpus.where("doc_id < 250"))
    scored_df = score_quality(corpus, model).select("doc_id", "score")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 << 20
    expected_df = score_quality(corpus, model.value).select("doc_id", "score")
    assert sorted(collect_rows(scored_df)) == sorted(collect_rows(expected_df))


def test_empty_labels_give_no_rules_and_neutral_scores(spark, odd_documents):
    labels_df = table(spark, [], "doc_id bigint, quality int")
    assert fit_rules(odd_documents, labels_df) == []
    scored_df = score_quality(odd_documents, fit_quality(odd_documents, labels_df))
    assert set(collect_rows(scored_df.select("score"))) == {(0.5,)}


def test_recovers_known_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    a, b, c, _ = (features := dict(zip("abcd", rng.random((4, 4000))))).values()
    is_bad = ((a > 0.6) & (b <= 0.4) | (c > 0.92)) ^ (rng.random(4000) < 0.02)
    rules = learn_rules_by_covering(features, is_bad, min_precision=0.75)
    actual = [
        {(name, op, round(threshold, 2)) for name, op, threshold in rule}
        for rule in rules
    ]
    assert sorted(actual, key=len) == [
        {("c", ">", 0.92)},
        {("a", ">", 0.6), ("b", "<=", 0.4)},
    ]


def test_learned_rules_classify_held_out_texts(corpus):
    rules = fit_rules(corpus, corpus.where("doc_id < 250"))
    result_pdf = apply_quality_rules(corpus.where("doc_id >= 250"), rules).toPandas()
    assert (
        result_pdf.kept == result_pdf.quality
    ).all() and not result_pdf.base_failed.any()


def test_rejected_by_reports_first_matching_rule(odd_documents):
    rules = [
        [Condition("mean_word_length", ">", 100)],
        [Condition("words_per_line", "<=", 1)],
    ]
    rows_by_id = {
        row.doc_id: row for row in apply_quality_rules(odd_documents, rules).collect()
    }
    assert rows_by_id[2**63 - 1].rejected_by == "mean_word_length > 100"
    assert (
        rows_by_id[1].rejected_by == rows_by_id[4].rejected_by == "words_per_line <= 1"
    )
    assert (
        rows_by_id[6].rejected_by,
        rows_by_id[6].base_failed,
        rows_by_id[6].kept,
    ) == (None, True, False)
    assert (rows_by_id[7].kept, rows_by_id[7].record) == (True, "own")
