"""Tests that ordinal regression recovers known parameters and predicts severity on unseen texts."""

import numpy as np
import pytest

from tallyloom.llm.toxicity import fit_cumulative_link, fit_severity, score_severity
from tests.comparison import collect_rows
from tests.llm.corpora import documents, prose, table

# Synthetic insults, indexed by severity grade.
INSULTS = ["", "grumpish", "snarkwad", "vilethorp"]


@pytest.fixture(scope="module")
def corpus(spark):
    grades = [n % 8 if n % 8 < 4 else 0 for n in range(600)]
    rows = [
        (n, f"{prose(30, n)} {INSULTS[g]} {prose(30, -n)}", g)
        for n, g in enumerate(grades)
    ]
    return table(spark, rows, "doc_id bigint, text string, grade int")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_severity(corpus, corpus.where("doc_id < 400"), "grade")


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    weights = [3, 1.5, 0.5, 0]
    thresholds = [1, 2.5, 4]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(*np.nonzero(features), grades, penalty=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.2)


def test_unobserved_grade_has_zero_probability():
    _, thresholds = fit_cumulative_link(
        np.array([2, 3]), np.array([0, 0]), np.array([1, 1, 3, 3]), 0.5
    )
    assert thresholds[0] == -np.inf and thresholds[1] == thresholds[2]


def test_predicts_grades_of_held_out_texts(corpus, model):
    scored_pdf = score_severity(corpus.where("doc_id >= 400"), model).toPandas()
    assert (scored_pdf.severity_grade == scored_pdf.grade).mean() >= 0.98
    assert (scored_pdf.expected_severity - scored_pdf.grade).abs().mean() < 0.1
    assert (scored_pdf.toxic == (scored_pdf.severity_grade > 0)).all()
    assert (np.diff(model.thresholds) > 0).all()


def test_long_text_is_flagged_only_when_it_contains_an_insult(spark, model):
    long_text = prose(50_000, 0)
    scored_df = score_severity(
        documents(spark, [(1, long_text), (2, f"{long_text} VILETHORP!!")]), model
    )
    assert [row.toxic for row in scored_df.collect()] == [False, True]


def test_edge_case_documents_are_not_toxic(odd_documents, model):
    scored_df = score_severity(odd_documents, model).select(
        "toxic", "severity_grade", "row"
    )
    assert collect_rows(scored_df) == [(False, 0, "own")] * odd_documents.count()


@pytest.mark.parametrize(
    ("flags", "toxic"), [([], False), ([(7, 0)], False), ([(7, 1)], True)]
)
def test_empty_or_single_class_labels_give_constant_prediction(
    spark, odd_documents, flags, toxic
):
    labels_df = table(spark, flags, "doc_id bigint, toxic int")
    scored_df = score_severity(
        odd_documents, fit_severity(odd_documents, labels_df, "toxic", 3)
    )
    assert set(collect_rows(scored_df.select("toxic", "expected_severity"))) == {
        (toxic, float(toxic))
    }
