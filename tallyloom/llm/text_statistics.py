"""Word-level and line-level text statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyloom.llm.words import Words, distinct, split_words, make_text_udf

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_stutter_words": "words that equal the word before",
    "n_upper_words": "words with a capital and no small letter",
    "n_letterless_words": "words without any letter",
}


def text_counts(text: Column | str) -> Column:
    """Return a struct of exact ``COUNTS`` over the full text. All are 0 for null or blank text."""
    return make_text_udf(_count, ", ".join(f"{name} bigint" for name in COUNTS))(text)


def _count(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocabulary = words.vocabulary
    text_idx = words.owners()

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        word_values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return np.bincount(text_idx, word_values, len(texts))

    lines = _split_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": lines.counts - _count_distinct(lines),
        "n_repeat_words": np.bincount(
            text_idx, _in_repeated_trigram(words, text_idx), len(texts)
        ),
        "n_lines": lines.counts,
        "n_stutter_words": np.bincount(text_idx, words.stutters(), len(texts)),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\p{L}"))
        ),
    }
    columns = {name: counts[name].astype(np.int64) for name in COUNTS}
    return pa.record_batch(columns).to_struct_array()


def _split_lines(texts: pa.Array) -> Words:
    """Split texts into non-blank lines, dictionary-encoded in the same way as words."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    encoded = lines.flatten().filter(is_non_blank).dictionary_encode()
    text_idx = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    counts = np.bincount(text_idx, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def _count_distinct(words: Words) -> np.ndarray:
    pairs = distinct(words.owners() << 32 | words.codes)
    return np.bincount(pairs >> 32, minlength=len(words.counts))


def _in_repeated_trigram(words: Words, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within their text.

    N-grams are extended one word at a time, keeping only those that still repeat.
    """
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    ngram_ids = text_idx[starts]
    for offset in range(3):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(text_idx), bool)
    mask[np.add.outer(starts, np.arange(3))] = True
    return mask
