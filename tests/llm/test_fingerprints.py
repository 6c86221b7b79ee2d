"""Tests that fingerprints depend only on the multiset of paragraphs and are additive."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from tallyloom.llm import fingerprints
from tallyloom.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.comparison import collect_rows
from tests.llm.corpora import documents, prose, table


def reference_fingerprint(text):
    paragraphs = [line.encode() for line in (text or "").split("\n") if line]
    vectors = [
        struct.unpack("<128h", hashlib.shake_128(para).digest(256))
        for para in paragraphs
    ]
    return "".join(f"{sum(lane) % 2**32:08x}" for lane in zip([0] * 128, *vectors))


def test_fingerprint_matches_reference_on_edge_cases(odd_documents):
    for text, hex_fingerprint in collect_rows(
        odd_documents.select("text", fingerprints.to_hex(fingerprint("text")))
    ):
        assert hex_fingerprint == reference_fingerprint(text)


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "ab\nb", "a\nb" + "\nb" * 65_536]
    rows = collect_rows(documents(spark, enumerate(texts)).select(fingerprint("text")))
    assert [rows.index(row) for row in rows] == [0, 0, 2, 3, 4]


def test_incremental_updates_and_sums_match_recomputation_with_lane_overflow(spark):
    repeated_text = "same\n" * 100_000
    docs_df = documents(
        spark, [(1, f"a\n{repeated_text}b"), (1, f"c\n{repeated_text}"), (1, None)]
    )
    hashed_df = docs_df.withColumn("fingerprint", fingerprint("text"))
    after_insert = fingerprints.insert_paragraphs("fingerprint", lit(repeated_text))
    checks_df = hashed_df.select(
        after_insert == fingerprint(concat_ws("\n", "text", lit(repeated_text))),
        fingerprints.delete_paragraphs(after_insert, lit(repeated_text))
        == col("fingerprint"),
    )
    assert collect_rows(checks_df.toDF("inserted", "deleted")) == [(True, True)] * 3
    summed_df = fingerprints.sum_fingerprints(hashed_df, ["doc_id"]).drop("doc_id")
    expected_df = documents(
        spark, [(1, f"c\nb\na\n{repeated_text}{repeated_text}")]
    ).select(fingerprint("text"))
    assert collect_rows(summed_df) == collect_rows(expected_df)


def test_similarity_approximates_paragraph_overlap(spark):
    lines = prose(2400, 0).split("\n")
    pairs = [
        ("\n".join(lines[:100]), "\n".join(lines[n : n + 100]))
        for n in (0, 25, 50, 100)
    ]
    pairs_df = table(spark, [*pairs, (None, ""), ("a", "")], "one string, other string")
    scores = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]
    assert scores[1:4] == pytest.approx([0.75, 0.5, 0], abs=0.2) and min(scores) >= 0
    assert (scores[0], scores[4], scores[5]) == (1, 1, 0)
