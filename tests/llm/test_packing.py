"""Tests that best-two-fit packing matches a piece-by-piece reference and round-trips exactly."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_sequences,
)
from tests.llm.corpora import table


def reference_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]
        if len(sequence) > 1 and pairs:
            unpacked = sorted([*unpacked, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                unpacked.remove(length)
        yield Counter(sequence)


def expand_packing_plan(lengths, capacity):
    plan = plan_sequences(Counter(lengths), capacity)
    return [pattern for pattern, repeats in plan for _ in range(repeats)]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12), max_size=8))
def test_plan_matches_reference_packing(length_counts):
    lengths = list(Counter(length_counts).elements())
    assert expand_packing_plan(lengths, 20) == list(reference_packing(lengths, 20))


def test_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([5, 4, 3, 3, 3, 2], 10) == [
        {5: 1, 3: 1, 2: 1},
        {4: 1, 3: 2},
    ]


def test_plan_stays_small_for_trillions_of_pieces():
    length_counts = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    plan = list(plan_sequences(length_counts, 2048))
    assert len(plan) < 5 * 2048
    assert sum(repeats * pattern.total() for pattern, repeats in plan) == sum(
        length_counts.values()
    )


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    sizes = [0, 1, 6, 7, 8, 15, 16, 100, *[2] * 30]
    docs = [(n, list(range(1, size + 1))) for n, size in enumerate(sizes)]
    docs += [(None, [9, 9]), (50, None), docs[2]]
    serialized_docs = [
        (n, None if ids is None else np.array(ids, "<u4").tobytes()) for n, ids in docs
    ]
    pieces_df = split_into_pieces(
        table(spark, serialized_docs, "doc_id bigint, start binary"), col("start"), 8
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": lit("own"), "offset": lit("old")}), 8
    )
    assembled_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assembled_rows
    }

    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 8
    rows = packed_df.collect()
    assert sum(map(len, sequences.values())) == sum(row.length for row in rows)
    assert len(sequences) == len(
        list(reference_packing([row.length for row in rows], 8))
    )
    assert {row.rank for row in rows} == {"own"}
    actual = [
        (row.doc_id, row.start, *sequences[row.sequence_id][row.offset :][: row.length])
        for row in rows
    ]
    docs_with_eos = [(doc_id, [*(ids or []), 0]) for doc_id, ids in docs]
    assert Counter(actual) == Counter(
        (doc_id, n, *ids[n : n + 8])
        for doc_id, ids in docs_with_eos
        for n in range(0, len(ids), 8)
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            table(spark, [(1, 0, length)], "doc_id bigint, piece int, length int"), 8
        )
