"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tallyloom.llm import jaccard_join, shingles
from tallyloom.llm.components import connected_components
from tallyloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tallyloom.llm.shingles import SimilarityConfig
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, table


def reference_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def reference_similarity_groups(docs, similarity):
    shingle_sets = [reference_shingles(text, similarity.words) for _, text in docs]
    groups = [{idx} for idx in range(len(docs))]
    for i, j in combinations(range(len(docs)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            for idx in (merged := groups[i] | groups[j]):
                groups[idx] = merged
    group_doc_ids = [
        [docs[idx][0] for idx in group if docs[idx][0] is not None] for group in groups
    ]
    return Counter(
        (doc_id, len(shingle_set), min(member_ids, default=None), len(group))
        for (doc_id, _), shingle_set, member_ids, group in zip(
            docs, shingle_sets, group_doc_ids, groups
        )
    )


def make_near_duplicates(count, seed):
    """Generate documents by repeatedly editing copies, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        prose(length, length).split() + ["shared"] * 3 + list("footer")
        for length in (9, 40, 90)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            idx = rng.randrange(len(words))
            words[idx : idx + rng.randrange(3)] = rng.choices("xyz", k=rng.randrange(3))
        texts.append(words)
    return list(zip(rng.sample(range(10, 9999), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 65, orders=1)]
)
def test_groups_match_all_pairs_reference(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "_TILE", 4)
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 50_000)
    # Threshold boundary: 17 of 20 shingles is exactly 85%, and 16 of 19 is just below.
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (23, 20, 22, 19))
    ]
    docs = [
        *make_near_duplicates(250, similarity.words),
        *enumerate(boundary_texts, 10_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    groups_df = near_duplicate_groups(documents(spark, docs), similarity)
    assert Counter(collect_rows(groups_df)) == reference_similarity_groups(
        docs, similarity
    )


def test_deduplicates_large_cluster_without_quadratic_comparisons(
    spark, odd_documents, monkeypatch
):
    pair_counts = []
    original_links = jaccard_join._links

    def spy_links(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    words = prose(150, 0).split()
    cluster_docs = [
        (n, " ".join([*words[: n % 150], str(n), *words[n % 150 :]]))
        for n in range(100, 700)
    ]
    overlapping_docs = [
        (n, f"{prose(70, n)}\n{prose(60, 1)}") for n in range(1000, 1300)
    ]
    docs_df = odd_documents.unionByName(
        documents(spark, cluster_docs * 2 + overlapping_docs), allowMissingColumns=True
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {*EDGE_CASE_DOCUMENTS, cluster_docs[0], *overlapping_docs} - {(5, "ONE")}
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )
    assert sum(pair_counts) < 2 * len(cluster_docs)


@pytest.mark.parametrize("links_per_block", [3, 1000])
def test_connected_components_handles_long_path_star_and_loops(spark, links_per_block):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, n) for n in range(200, 260)),
        (500, 500),
        (200, 900),
    ]
    edges_df = table(spark, edges, "one bigint, other bigint")
    roots = collect_rows(connected_components(edges_df, links_per_block))
    assert sorted(roots) == [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 260), 900)
    ]


def test_similarity_config_rejects_out_of_range_values():
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(percent=0)
