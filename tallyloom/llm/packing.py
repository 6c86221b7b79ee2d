"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time, longest piece first. It then
swaps the sequence's shortest piece for two unpacked pieces if that leaves less unused capacity.

Pieces of equal length are interchangeable, so the algorithm runs on a length histogram and plans
sequences with the same pattern in one step. The plan is equivalent to packing the whole corpus
piece by piece, but its size depends only on the capacity. Each piece then looks up its placement
by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.columns import nest_input_columns, unnest_input_columns
from tallyloom.operators.ordering import number_rows
from tallyloom.workspace import materialize

CAPACITY = 2048

_ID_BYTES = 4


class Pattern(NamedTuple):
    """A packing pattern: piece counts by length, and the number of sequences that use it."""

    pieces: Mapping[int, int]
    repeats: int


def split_into_pieces(
    docs: DataFrame, token_ids: Column, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each document's tokens and split documents that exceed ``capacity``.

    ``token_ids`` is a binary column of little-endian uint32 values. Returns ``doc_id``, the
    zero-based ``piece`` index, and the piece's ``start`` in the document, ``length`` and ``ids``.
    Every piece except a document's last is full. Null or empty ``token_ids`` produce one piece
    containing only the EOS token.
    """
    ids_with_eos = concat(
        coalesce(token_ids, lit(b"")), lit(eos_id.to_bytes(_ID_BYTES, "little"))
    )
    capacity_bytes = capacity * _ID_BYTES
    starts = sequence(lit(1), octet_length("ids"), lit(capacity_bytes))
    slices = transform(starts, lambda start: substr("ids", start, lit(capacity_bytes)))
    return (
        docs.select("doc_id", ids_with_eos.alias("ids"))
        .select("doc_id", posexplode_outer(slices).alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * capacity).alias("start"),
            floor(octet_length("ids") / _ID_BYTES).alias("length"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    order_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows by ``length``, adding a contiguous, zero-based ``sequence_id`` and ``offset``.

    Pieces of equal length are ordered by a hash of ``order_cols``, which spreads common lengths
    across tasks and mixes the documents. Duplicate rows are packed separately. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    rows = materialize(
        nest_input_columns(pieces, length=col("length"), lot=xxhash64(*order_cols))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    ranked = number_rows(rows, "rank", ["length", "lot"], start=0)
    placement = _placement_from_rank(
        pieces.sparkSession, list(plan_sequences(histogram, capacity))
    )
    packed = ranked.select("row", placement.alias("place")).select("row", "place.*")
    return unnest_input_columns(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda a, b: concat(a, b)).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(
    pieces_per_length: Mapping[int, int], capacity: int
) -> Iterator[Pattern]:
    """Yield best-two-fit patterns in packing order, merging runs of identical sequences."""
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(pieces_per_length)] = list(pieces_per_length.values())
    while histogram.any():
        unpacked = histogram.copy()
        greedy = _fill_greedily(unpacked, capacity)
        final = _swap_shortest(greedy, unpacked, capacity)
        # The pattern repeats as long as the greedy fill and the swap select the same pieces.
        repeats = 1 + min(
            int(histogram[length] - max(count, greedy[length])) // count
            for length, count in final.items()
        )
        for length, count in final.items():
            histogram[length] -= count * repeats
        yield Pattern(final, repeats)


def _fill_greedily(unpacked: np.ndarray, capacity: int) -> Counter[int]:
    """Select pieces longest first until no more fit, removing them from ``unpacked`` in place."""
    selected, free_space = Counter(), capacity
    while len(candidates := np.flatnonzero(unpacked[: free_space + 1])):
        length = int(candidates[-1])
        selected[length] = min(int(unpacked[length]), free_space // length)
        unpacked[length] -= selected[length]
        free_space -= length * selected[length]
    return selected


def _swap_shortest(
    selected: Counter[int], unpacked: np.ndarray, capacity: int
) -> Counter[int]:
    """Replace the shortest piece with the best-fitting unpacked pair, if that wastes less space.

    Single-piece sequences are unchanged. Ties go to the pair with the most similar lengths, which
    saves short pieces for later gaps.
    """
    shortest = min(selected)
    free_space = (
        capacity - sum(length * count for length, count in selected.items()) + shortest
    )
    if selected.total() == 1 or free_space == shortest:
        return selected
    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[lengths.searchsorted(free_space - shorter, side="right") - 1]
    usable = ((shorter < longer) | (unpacked[shorter] > 1)) & (
        shorter + longer > shortest
    )
    if not usable.any():
        return selected
    pair = max(
        zip(shorter[usable].tolist(), longer[usable].tolist()),
        key=lambda p: (sum(p), p),
    )
    return selected - Counter([shortest]) + Counter(pair)


def _placement_from_rank(spark: SparkSession, patterns: Sequence[Pattern]) -> Column:
    """Map a piece's global ``rank``, in ascending length order, to its sequence id and offset."""
    runs, sequence_id = [], 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            runs.append((length, sequence_id, offset, count, repeats))
            offset += length * count
        sequence_id += repeats
    broadcast_runs = spark.sparkContext.broadcast(
        np.array(sorted(runs), np.int64).reshape(-1, 5)
    )

    def lookup_placement(ranks):
        lengths, sequence_ids, offsets, counts, repeats = broadcast_runs.value.T
        first_ranks = np.cumsum(counts * repeats) - counts * repeats
        run = first_ranks.searchsorted(ranks.to_numpy(), side="right") - 1
        repeat_index, piece_index = np.divmod(
            ranks.to_numpy() - first_ranks[run], counts[run]
        )
        columns = [
            sequence_ids[run] + repeat_index,
            offsets[run] + piece_index * lengths[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return arrow_udf(lookup_placement, "sequence_id bigint, offset bigint")("rank")
