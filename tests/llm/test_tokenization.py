"""Tests the BPE automaton against naive merging and the tokenizer against ``tokenizers``."""

import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyloom.llm.bpe_automaton import SYMBOLS, WORD_END, compile_merges
from tallyloom.llm.tokenization import WordTokenizer
from tests.comparison import collect_rows
from tests.llm.corpora import documents, table


def reference_bpe_merge(tokens, merges):
    for left, right, merged in merges:
        idx = 0
        while idx < len(tokens) - 1:
            if tokens[idx : idx + 2] == [left, right]:
                tokens = [*tokens[:idx], merged, *tokens[idx + 2 :]]
            idx += 1
    return tokens


def make_random_merges(rng, num_merges):
    """Generate random BPE merges over the bytes 0 and 1, including some that can never apply."""
    inner_tokens = [0, 1]
    final_tokens = [WORD_END, WORD_END + 1]
    merges = []
    for merged in range(SYMBOLS, SYMBOLS + num_merges):
        right = rng.choice(inner_tokens + final_tokens[:3])
        merges.append((rng.choice(inner_tokens), right, merged))
        (final_tokens if right in final_tokens else inner_tokens).append(merged)
    return merges


@settings(deadline=None, max_examples=60)
@given(st.randoms(use_true_random=False), st.integers(0, 14))
def test_automaton_matches_reference_bpe_on_all_short_words(rng, num_merges):
    merges = make_random_merges(rng, num_merges)
    automaton = compile_merges(range(SYMBOLS), merges, SYMBOLS + num_merges)
    words = [
        word for size in range(1, 8) for word in itertools.product((0, 1), repeat=size)
    ]
    tokens, counts = automaton.encode(
        np.concatenate(words), np.array(list(map(len, words)))
    )
    expected = [
        reference_bpe_merge([*word[:-1], word[-1] + WORD_END], merges) for word in words
    ]
    assert [
        ids.tolist() for ids in np.split(tokens, np.cumsum(counts)[:-1])
    ] == expected


def test_automaton_removes_arcs_invalidated_by_merges():
    a, b, ab, bb = 0, 1, SYMBOLS, SYMBOLS + 1
    automaton = compile_merges(range(SYMBOLS), [(a, b, ab), (b, b, bb)], SYMBOLS + 2)
    states, tokens = np.array(list(itertools.product([a, b, ab, bb], repeat=2))).T
    removed = ~automaton.has_arc(states, tokens)
    assert list(zip(states[removed], tokens[removed])) == [
        (a, b),
        (a, bb),
        (b, b),
        (b, bb),
    ]


def test_rejects_out_of_order_merges_and_unsupported_vocabulary(spark):
    with pytest.raises(ValueError, match="earlier tokens"):
        compile_merges(range(SYMBOLS), [(0, SYMBOLS + 1, SYMBOLS)], SYMBOLS + 2)
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def assert_equals_library(docs_df, tokenizer, library_tokenizer):
    texts, results = zip(
        *collect_rows(docs_df.select("text", tokenizer.round_trip("text")))
    )
    encodings = library_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for actual, expected in zip(results, encodings):
        assert actual["ids"] == expected.ids
        assert actual["decoded"] == library_tokenizer.decode(
            expected.ids, skip_special_tokens=False
        )


def test_tokenizer_matches_library_on_edge_cases(
    odd_documents, tokenizer, library_tokenizer
):
    assert_equals_library(odd_documents, tokenizer, library_tokenizer)


def test_tokenizer_matches_library_on_unicode_and_fuzzed_text(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(0)
    fragments = [
        *"aabest'!. \n\u00a0İΣς\u0301é😀中12ßẞЙ\x1c\x85",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    characters = [chr(code) for code in range(0x11000) if not 0xD800 <= code < 0xE000]
    texts += [" ".join(f"E{char}'s" for char in characters[n::200]) for n in range(200)]
    assert_equals_library(
        documents(spark, enumerate(texts)), tokenizer, library_tokenizer
    )


def test_decodes_standalone_token_ids(spark, tokenizer):
    ids_df = table(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    assert collect_rows(ids_df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("",),
        ("! <|endoftext|>",),
    ]
    round_trip_df = spark.range(1).select(
        tokenizer.decode(tokenizer.encode(lit("The cat's")))
    )
    assert collect_rows(round_trip_df) == [("the</w> cat</w> 's</w>",)]
