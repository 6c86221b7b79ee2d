"""A deterministic automaton that accepts exactly the token sequences of byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state that accepts any sequence of base symbols, and adds one gadget
per merge ``left + right``, in merge order:

- an arc for the merged token wherever ``left`` could be followed by ``right``, and
- a new state after ``left``: a copy of the old one that has no arc for ``right``.

All arcs for a token lead to the same state, so a state is identified by its incoming token. Each
word matches exactly one path from the start state, and that path is its encoding.

The transition table has one bit per (state, token) pair, billions in total. Its columns are ordered
so that each gadget blocks one contiguous range. Rows then consist of few distinct pages, which are
deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from struct import iter_unpack
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallyloom.llm.words import counts_to_offsets

# A symbol is a byte value, plus 256 if it is the last byte of a word.
WORD_END = 256
SYMBOLS = 2 * WORD_END

_PAGE_BYTES = 32

Merge = tuple[int, int, int]


class Automaton(NamedTuple):
    """The DFA transition table, plus a trie for finding the tokens that occur in a word."""

    columns: np.ndarray  # Per token: its column in the table.
    rows: np.ndarray  # Per state: the offset of its row in page_numbers.
    page_numbers: np.ndarray
    pages: np.ndarray  # Bitmap pages; a set bit means there is no arc.
    lengths: np.ndarray  # Per token: its length in symbols.
    trie_edges: np.ndarray  # Per trie node: parent * SYMBOLS + symbol. The root is -1.
    trie_tokens: np.ndarray  # Per trie node: the token that ends there, or -1.

    @property
    def start(self) -> int:
        """The start state, which has an arc for every token."""
        return len(self.columns)

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each state has an arc for the corresponding token."""
        columns = self.columns[tokens]
        page = self.page_numbers[self.rows[states] + columns // (8 * _PAGE_BYTES)]
        byte = self.pages[page * _PAGE_BYTES + ((columns >> 3) & (_PAGE_BYTES - 1))]
        return (byte >> (columns & 7)) & 1 == 0

    def encode(
        self, word_bytes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words; return the tokens and the token count per word.

        Encoding is vectorized across words, advancing one symbol per step. Each word prefix matches
        a single path, so only one state per position needs to be stored.
        """
        offsets = counts_to_offsets(sizes)
        symbols = word_bytes.astype(np.int32)
        symbols[offsets[1:] - 1] += WORD_END
        starts, tokens = self._spelled_tokens(symbols)

        steps = (np.arange(len(symbols)) - np.repeat(offsets[:-1], sizes))[starts]
        order = np.argsort(
            steps.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
        )
        starts, tokens = starts[order], tokens[order]
        ends = starts + self.lengths[tokens] - 1
        state_after = np.full(len(symbols), self.start, np.int32)
        for low, high in pairwise(counts_to_offsets(np.bincount(steps)).tolist()):
            # In the first step, every position is still in the start state.
            accepted = self.has_arc(state_after[starts[low:high] - 1], tokens[low:high])
            state_after[ends[low:high][accepted]] = tokens[low:high][accepted]

        on_path = np.zeros(len(symbols), bool)
        positions = offsets[1:] - 1
        word_starts = offsets[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - self.lengths[state_after[positions]]
            in_word = positions >= word_starts
            positions = positions[in_word]
            word_starts = word_starts[in_word]
        return state_after[on_path], np.diff(counts_to_offsets(on_path)[offsets])

    def _spelled_tokens(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and token id of every token match in ``symbols``."""
        edges = pd.Index(self.trie_edges)
        next_symbols = np.append(symbols[1:], 0)
        starts = np.arange(len(symbols), dtype=np.int32)
        nodes = symbols
        matches = [(starts, self.trie_tokens[nodes])]
        while len(starts):
            nodes = edges.get_indexer(
                nodes * SYMBOLS + next_symbols[starts + len(matches) - 1]
            )
            active = np.flatnonzero(nodes >= 0)
            starts, nodes = starts[active], nodes[active]
            tokens = self.trie_tokens[nodes]
            match_indices = np.flatnonzero(tokens >= 0)
            matches.append((starts[match_indices], tokens[match_indices]))
        return tuple(map(np.concatenate, zip(*matches)))


def compile_merges(
    symbol_tokens: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> Automaton:
    """Build the automaton for token ids below ``vocab_size``.

    ``symbol_tokens`` holds each symbol's token id, and ``merges`` holds ``(left, right, merged)``
    ids in merge order. Each merge must create a new token from previously defined ones.
    """
    labels = {token: (symbol,) for symbol, token in enumerate(symbol_tokens)}
    for left, right, merged in merges:
        if left not in labels or right not in labels or merged in labels:
            raise ValueError(
                f"token {merged} is not made exactly once, from earlier tokens"
            )
        labels[merged] = labels[left] + labels[right]
    columns, widths = _order_columns(symbol_tokens, merges, vocab_size)

    # Per state, with the start state last: a bitmask of the columns that have no arc.
    blocked = [0] * (vocab_size + 1)
    for (left, right, merged), width in zip(merges, widths):
        if (
            left in labels
            and right in labels
            and not blocked[left] >> columns[right] & 1
        ):
            blocked[merged] = blocked[right]
            blocked[left] |= (1 << width) - 1 << columns[right]
        else:
            del labels[merged]

    return Automaton(
        np.array(columns, np.int32),
        *_compress_into_pages(blocked, vocab_size),
        np.array([len(labels.get(token, ())) for token in range(vocab_size)], np.int32),
        *_build_label_trie(labels),
    )


def _order_columns(
    symbol_tokens: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column and the number of columns blocked by each merge's gadget.

    A state with no arc for ``right`` never gains one for its descendants, the tokens that later
    merges build by extending it. Each token is therefore followed by its descendants, latest first.
    """
    subtree_sizes = [1] * vocab_size
    parent_offsets = [0] * vocab_size
    widths = []
    for left, right, merged in reversed(merges):
        parent_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    columns, next_column = [0] * vocab_size, 0
    for token in symbol_tokens:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    for left, _, merged in merges:
        columns[merged] = columns[left] + parent_offsets[merged]
    return columns, widths[::-1]


def _compress_into_pages(
    blocked: list[int], vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate the table's rows and pages, storing each distinct row as its page numbers."""
    rows: dict[int, int] = {}
    pages: dict[bytes, int] = {}
    pages_per_row = vocab_size // (8 * _PAGE_BYTES) + 1
    row_offsets = [rows.setdefault(mask, len(rows)) * pages_per_row for mask in blocked]
    page_number_iter = (
        pages.setdefault(page, len(pages))
        for row in (
            mask.to_bytes(pages_per_row * _PAGE_BYTES, "little") for mask in rows
        )
        for (page,) in iter_unpack(f"{_PAGE_BYTES}s", row)
    )
    page_numbers = np.fromiter(page_number_iter, np.int32)
    return (
        np.array(row_offsets, np.int32),
        page_numbers,
        np.frombuffer(b"".join(pages), np.uint8),
    )


def _build_label_trie(
    labels: dict[int, tuple[int, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trie node's incoming edge and token. A single symbol's node id is its value."""
    nodes = {symbol - SYMBOLS: symbol for symbol in range(SYMBOLS)}
    token_by_node = {}
    for token, label in labels.items():
        node = -1
        for symbol in label:
            node = nodes.setdefault(node * SYMBOLS + symbol, len(nodes))
        token_by_node[node] = token
    tokens = [token_by_node.get(node, -1) for node in range(len(nodes))]
    return np.array(list(nodes), np.int64), np.array(tokens, np.int32)
