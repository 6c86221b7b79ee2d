"""Homomorphic multiset fingerprints, computed as the sum of a document's paragraph hashes.

Each paragraph (non-empty line) is hashed to a vector of 128 signed 16-bit integers. The
fingerprint is the sum of those vectors modulo 2**32 (based on Bellare and Micciancio, 1997).
This has several useful properties:

- Texts with the same multiset of paragraphs have the same fingerprint, regardless of order.
- Insertions and deletions can be applied incrementally, without reading the rest of the text.
- Document fingerprints sum to the shard or corpus fingerprint, regardless of partitioning.
- The sums have headroom before overflow, so cosine similarity estimates paragraph overlap.

The hash protects against accidental collisions, but not against collision attacks.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    get,
    greatest,
    least,
    lit,
    lower,
    shiftleft,
    shiftright,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyloom.llm.words import counts_to_offsets, make_text_udf

LANES = 128

_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a text as an integer array, all zeros if it has no paragraphs."""
    return make_text_udf(_sum_paragraph_hashes, "array<int>")(text)


def insert_paragraphs(current: Column | str, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint. A null fingerprint stays null."""
    return zip_with(
        current, fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("bigint") + b)
    )


def delete_paragraphs(current: Column | str, text: Column | str) -> Column:
    """Subtract the paragraphs of ``text`` from a fingerprint. A null fingerprint stays null."""
    return zip_with(
        current, fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("bigint") - b)
    )


def sum_fingerprints(
    df: DataFrame, by: Sequence[str], column: str = "fingerprint"
) -> DataFrame:
    """Sum the fingerprints in each group, using partial aggregation before the shuffle."""
    lane_sums = [
        _wrap_to_int32(coalesce(F.sum(get(column, lane)), lit(0)))
        for lane in range(LANES)
    ]
    return df.groupBy(*by).agg(array(*lane_sums).alias(column))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, with an error of about 0.09.

    The result is clipped to [0, 1]. It is exactly 1 for equal fingerprints, 0 if only one text is
    empty, and null if either fingerprint is null.
    """
    cosine = try_divide(
        _dot_product(left, right),
        sqrt(_dot_product(left, left) * _dot_product(right, right)),
    )
    clipped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(left == right, 1.0).when(left != right, clipped)


def to_hex(column: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    hex_lanes = transform(column, lambda lane: F.right(F.hex(lane + (1 << 33)), lit(8)))
    return lower(array_join(hex_lanes, ""))


def _wrap_to_int32(value: Column) -> Column:
    """Wrap a 64-bit integer modulo 2**32 into the signed 32-bit range."""
    return shiftright(shiftleft(value, 32), 32).cast("int")


def _dot_product(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _sum_paragraph_hashes(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), LANES), np.int64)
    for total, text in zip(sums, texts.cast(pa.binary()).to_pylist()):
        paragraph_counts = list(Counter(filter(None, text.split(b"\n"))).items())
        for start in range(0, len(paragraph_counts), _PARAGRAPH_BATCH_SIZE):
            paragraphs, counts = zip(
                *paragraph_counts[start : start + _PARAGRAPH_BATCH_SIZE]
            )
            digests = b"".join(
                hashlib.shake_128(para).digest(2 * LANES) for para in paragraphs
            )
            total += np.array(counts) @ np.frombuffer(digests, "<i2").reshape(-1, LANES)
    offsets = counts_to_offsets(np.full(len(texts), LANES))
    return pa.ListArray.from_arrays(offsets, sums.astype(np.int32).ravel())
