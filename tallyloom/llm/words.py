"""Vectorized word tokenization and hashing on Arrow batches within a task.

Words are delimited by ASCII whitespace: the space and control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyloom.llm.columns import null_to_empty

# Intermediate arrays are about 20x the byte size of the input texts.
CHUNK_BYTES = 4 << 20


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, flattened in text order."""

    vocabulary: pa.Array
    codes: np.ndarray  # Vocabulary index of each word.
    counts: np.ndarray  # Word count of each text.

    def owners(self) -> np.ndarray:
        """Return the index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stutters(self) -> np.ndarray:
        """Return a mask of words that repeat the previous word in the same text."""
        return (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(self.owners(), prepend=-1) == 0
        )


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to whole texts, about ``chunk_bytes`` per call.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, chunk_texts(batch, chunk_bytes))

    udf = arrow_udf(process_batches, return_type)
    return lambda text: udf(make_valid_utf8(null_to_empty(text)))


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.diff(word_lists.offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(
    word_hashes: np.ndarray, text_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each ``size``-word n-gram that lies within one text."""
    count = max(len(word_hashes) - size + 1, 0)
    window_hashes = word_hashes[:count]
    for shift in range(1, size):
        window_hashes = mix64(window_hashes) + word_hashes[shift : shift + count]
    starts = np.flatnonzero(text_indices[:count] == text_indices[size - 1 :])
    return window_hashes[starts], starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` on millions of hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow list offsets, including the final end offset."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
