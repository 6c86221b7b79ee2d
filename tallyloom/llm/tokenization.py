"""Encode texts as BPE token ids with a compiled automaton, and decode ids back to text.

Both are column functions that need no shuffle, only a single vocabulary-sized broadcast.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers, pre_tokenizers

from tallyloom.llm.bpe_automaton import Automaton, compile_merges
from tallyloom.llm.words import (
    Words,
    chunk_texts,
    counts_to_offsets,
    split_words,
    make_text_udf,
)

MAX_FILE_BYTES = 32 << 20

# Each distinct word in a chunk is encoded once, so larger chunks save work.
_TEXT_CHUNK_BYTES = 8 << 20
_WORD_CHUNK_BYTES = 64 << 10
_WORD_CACHE_BYTES = 16 << 20

# The normalizers that a tokenizer file must declare: NFC, whitespace collapsing and lowercasing.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Matches any character except the Latin, Cyrillic and Han characters, dashes and quotes that are
# normalized, lowercased and classified identically in every Unicode version.
_VERSION_DEPENDENT = "[^!-~¡-įı-ſЀ-џ‐-‧一-龥]"
# Pre-tokenization drops whitespace, so no regular piece starts with a no-break space.
_SPECIAL_MARK = " "


class WordTokenizer:
    """A lowercasing BPE tokenizer with end-of-word suffixes, from a ``tokenizers`` JSON file.

    Token ids and decoded texts match that library's output. Special tokens present in a text are
    mapped to their ids, and none are added. The file is read only on the driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        with open(path, encoding="utf-8") as file:
            self._tables = spark.sparkContext.broadcast(
                tuple(_compile_codec(json.load(file)))
            )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids, empty for null, empty or blank text."""
        tables = self._tables
        return make_text_udf(
            lambda texts: _Codec(*tables.value).encode(texts),
            "array<int>",
            _TEXT_CHUNK_BYTES,
        )(text)

    def encode_as_bytes(self, text: Column | str) -> Column:
        """Encode the text as little-endian uint32 token ids, the format used in training files."""
        tables = self._tables

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = _Codec(*tables.value).encode(texts)
            buffers = 4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype(
                "<i4", copy=False
            )
            return pa.Array.from_buffers(
                pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
            )

        return make_text_udf(encode_batch, "binary", _TEXT_CHUNK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to space-separated tokens, skipping null and unknown ids."""
        tables = self._tables
        return arrow_udf(
            lambda id_lists: _Codec(*tables.value).decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and their ``decoded`` text, computed in one Python UDF."""
        tables = self._tables

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            codec = _Codec(*tables.value)
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return make_text_udf(round_trip_batch, "ids array<int>, decoded string")(text)


class _Codec(NamedTuple):
    """The tokenizer state that a task needs, as plain data that can be broadcast."""

    automaton: tuple
    labels: pa.Array
    piece_pattern: str
    specials: dict[str, int]
    # Per-worker cache of previously encoded pieces and their token ids.
    memory: list[pa.Array]

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        pieces = split_words(self._presplit(words.vocabulary))
        return _concat_token_ids(
            _concat_token_ids(self._recall(pieces.vocabulary), pieces), words
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.labels))
        offsets = counts_to_offsets(in_vocab)[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.labels.take(ids[in_vocab])), " "
        )

    def _presplit(self, words: pa.Array) -> pa.Array:
        """Normalize and pre-tokenize each word into space-separated pieces to encode separately."""
        pretokenized = pc.replace_substring_regex(
            pc.utf8_lower(words), self.piece_pattern, r"\0 "
        )
        needs_fallback = pc.match_substring_regex(
            words, "|".join([_VERSION_DEPENDENT, *map(re.escape, self.specials)])
        )
        replacements = self._presplit_unusual(words.filter(needs_fallback).to_pylist())
        return pc.replace_with_mask(
            pretokenized, needs_fallback, pa.array(replacements, pretokenized.type)
        )

    def _presplit_unusual(self, words: list[str]) -> Iterator[str]:
        """Pre-tokenize with the ``tokenizers`` library's Unicode tables, keeping special tokens."""
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(
            Regex(self.piece_pattern), "removed", invert=True
        )
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        for word in words:
            pieces = []
            for part in special_pattern.split(word):
                if part in self.specials:
                    pieces.append(_SPECIAL_MARK + part)
                else:
                    splits = splitter.pre_tokenize_str(normalizer.normalize_str(part))
                    pieces.extend(piece for piece, _ in splits)
            yield " ".join(pieces)

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, caching new ones until the cache is full."""
        cached_pieces, cached_ids = self.memory
        input_positions = pc.index_in(cached_pieces, pieces)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[input_positions.drop_null()] = pc.indices_nonzero(
            input_positions.is_valid()
        )
        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_pieces) + np.arange(len(misses))
        ids = pa.concat_arrays([cached_ids, self._encode_pieces(misses)])
        if cached_pieces.nbytes + cached_ids.nbytes < _WORD_CACHE_BYTES:
            self.memory[:] = (
                pa.concat_arrays([cached_pieces, misses.cast(cached_pieces.type)]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        id_lists = [
            pa.array(
                [[token_id] for token_id in self.specials.values()],
                pa.list_(pa.int32()),
            )
        ]
        for chunk in chunk_texts(pieces.cast(pa.binary()), _WORD_CHUNK_BYTES):
            content = np.frombuffer(
                b"".join(chunk.to_numpy(zero_copy_only=False)), np.uint8
            )
            sizes = pc.binary_length(chunk).to_numpy()
            ids, counts = Automaton(*self.automaton).encode(content, sizes)
            id_lists.append(pa.ListArray.from_arrays(counts_to_offsets(counts), ids))
        special_pieces = pa.array(
            [_SPECIAL_MARK + token for token in self.specials], pieces.type
        )
        regular_idx = pa.array(
            np.arange(len(pieces), dtype=np.int32) + len(special_pieces)
        )
        return pa.concat_arrays(id_lists).take(
            pc.coalesce(pc.index_in(pieces, special_pieces), regular_idx)
        )


def _concat_token_ids(vocab_token_ids: pa.Array, words: Words) -> pa.Array:
    """Concatenate the token ids of each text's words into one list per text."""
    word_token_ids = vocab_token_ids.take(words.codes)
    offsets = word_token_ids.offsets.take(counts_to_offsets(words.counts))
    return pa.ListArray.from_arrays(offsets, word_token_ids.values)


def _compile_codec(config: dict) -> _Codec:
    model = config["model"]
    suffix = config["model"].get("end_of_word_suffix")
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        not suffix
        or config["decoder"] is not None
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or [step["type"] for step in steps] != ["Split", "ByteLevel"]
    ):
        raise ValueError(
            "only lower-casing, byte-level BPE files with word ends are supported"
        )

    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {
        token_id: token for token, token_id in (vocab | special_tokens).items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = compile_merges(
        [
            vocab[char + ending]
            for ending in ("", suffix)
            for char in _byte_characters()
        ],
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        len(id_to_token),
    )
    tokens = pa.array([id_to_token[token_id] for token_id in range(len(id_to_token))])
    cache = [pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))]
    return _Codec(
        tuple(automaton), tokens, steps[0]["pattern"]["Regex"], special_tokens, cache
    )


def _byte_characters() -> list[str]:
    """Return the byte-level BPE alphabet, indexed by byte value.

    Visible bytes map to themselves, and the rest to consecutive code points from U+0100.
    """
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]
