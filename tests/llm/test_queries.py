"""Tests for the corpus queries and pipeline on regular, edge-case and empty tables."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyloom.llm import queries, sql
from tallyloom.llm.learning import is_held_out
from tallyloom.llm.tables import read_table
from tallyloom.workspace import materialize
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    collect_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_labeled_documents,
    prose,
    write_tables,
)

URLS = [
    None,
    "",
    "example.org/es/",
    "x://ORG",
    "x://a.Example.org/en/12?x",
    "x://org:80/",
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    pages = [*enumerate(URLS), (4, URLS[4]), (None, "x://com/de/")]
    return write_tables(
        tmp_path_factory.mktemp("odd"), documents=EDGE_CASE_DOCUMENTS, pages=pages
    )


@pytest.fixture(params=["small_dir", "odd_corpus"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def encoded(data_dir, library_tokenizer):
    doc_ids, texts = zip(
        *fetch_rows(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
    encodings = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    return [(doc_id, encoding.ids) for doc_id, encoding in zip(doc_ids, encodings)]


def test_url_verdicts_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), data_dir, sql.URL_VERDICTS_SQL
    )


def test_base_checks_match_sql(spark, data_dir):
    checks_df = queries.rule_verdicts(spark, data_dir).drop("kept", "rejected_by")
    assert_matches_sql(checks_df, data_dir, sql.BASE_CHECKS_SQL)


def test_token_digests_match_tokenizers_library(
    spark, data_dir, encoded, library_tokenizer
):
    def compute_digests(ids):
        texts = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [(doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded]
    assert_same_rows(collect_rows(queries.token_digests(spark, data_dir)), expected)


def test_packed_pieces_have_correct_checksums_and_fill_sequences(
    spark, data_dir, encoded
):
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, ids in encoded
        for start in range(0, len(ids) + 1, 2048)
        for piece in [[*ids, 0][start : start + 2048]]
    ]
    packed = collect_rows(queries.packed_pieces(spark, data_dir))
    assert_same_rows([row[:5] for row in packed], expected)
    assert (
        len({row[5] for row in packed})
        <= 1 + 1.005 * sum(row[3] for row in packed) / 2048
    )


def test_shard_manifest_is_balanced_with_correct_checksums(spark, small_dir):
    manifest_pdf = queries.shard_manifest(spark, small_dir).toPandas()
    texts = fetch_rows(
        small_dir, "SELECT doc_id, encode(text) FROM documents ORDER BY doc_id"
    )
    actual = sorted(
        zip(manifest_pdf.doc_id, manifest_pdf["size"], manifest_pdf.text_crc32)
    )
    assert actual == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    ]
    shard_sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16 and shard_sizes.max() / shard_sizes.min() < 1.01
    assert manifest_pdf.groupby("text_crc32").shard.nunique().max() == 1


def test_quality_and_toxicity_models_are_accurate_on_held_out_data(spark, medium_dir):
    labels_df = (
        read_table(spark, medium_dir, "labels")
        .where(is_held_out())
        .toDF("doc_id", "good", "bad")
    )
    scores_pdf = (
        queries.quality_scores(spark, medium_dir).join(labels_df, "doc_id").toPandas()
    )
    assert (
        scores_pdf.held_out.all()
        and (scores_pdf.predicted == scores_pdf.good).mean() >= 0.99
    )
    severity_pdf = (
        queries.toxicity_severity(spark, medium_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    flagged_rate = severity_pdf.groupby("bad").toxic.mean()
    assert flagged_rate[1] >= 0.85 and flagged_rate[0] <= 0.01


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_severity,
        queries.pseudonymized_documents,
        queries.token_digests,
        queries.url_verdicts,
        queries.near_duplicates,
        queries.shard_manifest,
        queries.quality_scores,
        queries.packed_pieces,
        queries.rule_verdicts,
        corpus_pipeline.run,
    ],
)
def test_returns_empty_result_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    labeled_docs = [
        (n + 100, text, quality) for n, text, quality in make_labeled_documents(200)
    ]
    # The email address is synthetic.
    pii_text = f"{prose(100, 999)}\nWrite to ann@example.org."
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *(row[:2] for row in labeled_docs),
        (50, pii_text),
        (51, f"{pii_text} Bye."),
    ]
    corpus_dir = write_tables(
        tmp_path, documents=docs, labels=[row[::2] for row in labeled_docs]
    )
    extra_columns = {
        name: lit("own") for name in ("kept", "score", "row", "n_pseudonyms", "length")
    }
    stage_dfs = [read_table(spark, corpus_dir, "documents").withColumns(extra_columns)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    retained_ids = [
        -(2**63),
        None,
        7,
        50,
        *(doc_id for doc_id, _, quality in labeled_docs if quality),
    ]
    for df, extra_ids in zip(stage_dfs[1:], ([7, 7, 51], [7, 7, 51], [7], [7])):
        assert_same_rows(
            collect_rows(df.select("doc_id", "score")),
            [(n, "own") for n in retained_ids + extra_ids],
        )
    pseudonymized_text = stage_dfs[4].where("doc_id = 50").first().text
    assert "ann@" not in pseudonymized_text and len(pseudonymized_text) == len(pii_text)
    assert {row.doc_id for row in stage_dfs[5].collect()} == set(retained_ids)
    classifier_only_df = corpus_pipeline.filter_by_classifier(
        spark, stage_dfs[0].where("doc_id BETWEEN 100 AND 999"), corpus_dir
    )
    assert (
        sorted(row.doc_id for row in classifier_only_df.collect()) == retained_ids[4:]
    )
