"""Build the shingle sets of a corpus, ordered by document frequency.

Shuffling one row per shingle would move many times the corpus size. Instead, texts are hash
partitioned into blocks of a few megabytes. Each block pre-aggregates its shingle counts and
shuffles them, four bytes per distinct shingle, to buckets of the same size. The buckets return
totals only for shingles that occur in more than one text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, pmod, xxhash64

from tallyloom.llm.words import (
    CHUNK_BYTES,
    distinct,
    hash_strings,
    ngram_hashes,
    counts_to_offsets,
    mix64,
    split_words,
)

_COUNTS_SCHEMA = "bucket bigint, sender bigint, keys array<int>, counts array<int>"
_PROFILES_SCHEMA = """
    digest binary, node bigint, size bigint, prefix_length int, shingles array<bigint>,
    prefixes array<array<bigint>>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``words``-word shingles have Jaccard similarity >= ``percent`` / 100.

    ASCII letters are lowercased. A text with fewer words is one shingle; one without words has
    none. ``orders`` is the number of global orderings; it affects performance, never the result.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range")


def build_shingle_profiles(
    texts_df: DataFrame, text_bytes: int, config: SimilarityConfig
) -> DataFrame:
    """Return a ``node`` id and shingle set ``size`` per distinct ``digest`` of a non-null ``text``.

    A shingle unique to one text sorts first in every ordering and cannot match, so it only reduces
    ``prefix_length``. If the remaining prefix is non-empty, ``shingles`` holds the shared shingles
    in the primary ordering, and ``prefixes`` holds their prefix under each additional ordering.
    """
    n_blocks = max(1, math.ceil(text_bytes / CHUNK_BYTES))
    texts_by_block = (
        texts_df.select("digest", make_valid_utf8("text").alias("text"))
        .mapInArrow(_deduplicate_within_batches, "digest binary, text string")
        .withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    counts_df = texts_by_block.applyInArrow(
        lambda block: _count(block, config.words, n_blocks), _COUNTS_SCHEMA
    )
    shared_counts_df = counts_df.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS_SCHEMA
    )
    return texts_by_block.cogroup(shared_counts_df.groupBy("sender")).applyInArrow(
        lambda block, shared_counts: _build_block_profiles(
            block, shared_counts, config, n_blocks
        ),
        _PROFILES_SCHEMA,
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by digest so that heavily duplicated texts do not skew the shuffle."""
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))


def _shingle_sets(texts: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles in ascending order."""
    words = split_words(pc.ascii_lower(texts.combine_chunks()))
    hashes = hash_strings(words.vocabulary)[words.codes]
    offsets = counts_to_offsets(words.counts)
    ngrams, starts = ngram_hashes(hashes, words.owners(), size)
    shingle_sets = [
        distinct(ngrams[low:high])
        for low, high in pairwise(starts.searchsorted(offsets))
    ]
    for text_idx in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        word_hashes = hashes[offsets[text_idx] : offsets[text_idx + 1]]
        shingle_sets[text_idx] = np.array(
            [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
        )
    return shingle_sets


def _counter_keys(shingle_sets: list[np.ndarray], n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits and its in-bucket key into the low 32.

    An occasional hash collision inflates a shingle's frequency, but still gives a global ordering.
    """
    shingles = np.concatenate(shingle_sets)
    return ((shingles >> 32) * n_buckets >> 32 << 32 | shingles & 0xFFFFFFFF).view(
        np.int64
    )


def _count(block: pa.Table, words: int, n_buckets: int) -> pa.Table:
    shingle_sets = _shingle_sets(block["text"], words)
    keys, counts = np.unique(_counter_keys(shingle_sets, n_buckets), return_counts=True)
    bucket_starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    source_blocks = pa.repeat(block["block"][0], len(bucket_starts))
    offsets = np.append(bucket_starts, len(keys))
    return _build_counts_table(
        keys[bucket_starts] >> 32, source_blocks, offsets, keys, counts
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, counts = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "counts")
    )
    key_codes, _ = pd.factorize(keys)
    totals = np.bincount(key_codes, counts).clip(max=np.iinfo(np.int32).max)[key_codes]
    is_shared = totals > 1
    offsets = counts_to_offsets(is_shared)[
        counts_to_offsets(pc.list_value_length(bucket["keys"]).to_numpy())
    ]
    shared_counts = _build_counts_table(
        bucket["bucket"], bucket["sender"], offsets, keys[is_shared], totals[is_shared]
    )
    return shared_counts.filter(np.diff(offsets) > 0)


def _build_counts_table(bucket_ids, source_blocks, bounds, keys, counts) -> pa.Table:
    bounds, keys, counts = (
        values.astype(np.int32) for values in (bounds, keys, counts)
    )
    keys, counts = (
        pa.ListArray.from_arrays(bounds, values) for values in (keys, counts)
    )
    return pa.table(
        {"bucket": bucket_ids, "sender": source_blocks, "keys": keys, "counts": counts}
    )


def _build_block_profiles(
    block: pa.Table, shared_counts: pa.Table, config: SimilarityConfig, n_buckets: int
) -> pa.Table:
    block = block.sort_by("digest")
    shingle_sets = _shingle_sets(block["text"], config.words)
    keys, totals = (
        pc.list_flatten(shared_counts[name]).to_numpy() for name in ("keys", "counts")
    )
    bucket_ids = (
        shared_counts["bucket"]
        .to_numpy()
        .repeat(pc.list_value_length(shared_counts["keys"]).to_numpy())
    )
    key_index = pd.Index(bucket_ids << 32 | keys.view(np.uint32))
    frequencies = np.append(totals, 1)[
        key_index.get_indexer(_counter_keys(shingle_sets, n_buckets))
    ]

    sizes = np.array(list(map(len, shingle_sets)))
    per_text = zip(shingle_sets, np.split(frequencies, sizes.cumsum()))
    prefix_lengths, shingles, prefixes = zip(
        *(_compute_prefixes(*args, config) for args in per_text)
    )
    hash_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "digest": block["digest"],
            "node": block["block"].to_numpy() << 32 | np.arange(len(block)),
            "size": sizes,
            "prefix_length": pa.array(prefix_lengths, pa.int32()),
            "shingles": pa.array(shingles, hash_list_type),
            "prefixes": pa.array(prefixes, pa.list_(hash_list_type)),
        }
    )


def _compute_prefixes(
    shingles: np.ndarray, frequencies: np.ndarray, config: SimilarityConfig
) -> tuple:
    """Return the prefix length, shared shingles and additional prefixes for one text.

    The primary ordering is by ascending frequency. Each additional ordering bands frequencies by
    powers of four and permutes the shingles within each band, so its prefix contains different
    shingles that are still rare.
    """
    shared_idx = np.flatnonzero(frequencies > 1)
    prefix_length = (
        len(shared_idx) - math.ceil(len(shingles) * config.percent / 100) + 1
    )
    if prefix_length < 1 or not len(shingles):
        return 0, None, None
    shingles, frequencies = shingles[shared_idx], frequencies[shared_idx]
    signed_hashes = shingles.view(np.int64)
    bands = np.frexp(frequencies)[1] // 2
    sort_keys = (mix64(shingles + seed) for seed in range(1, config.orders))
    prefixes = [
        signed_hashes[np.lexsort((keys, bands))[:prefix_length]] for keys in sort_keys
    ]
    return prefix_length, signed_hashes[frequencies.argsort(kind="stable")], prefixes
