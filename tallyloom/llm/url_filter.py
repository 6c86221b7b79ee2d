"""URL allowlist and blocklist filtering by longest match against a broadcast trie.

A rule is a host with an optional path prefix: ``example.org/en/1``. It matches that host and all
its subdomains when the URL path starts with the prefix. The trie is keyed on reversed host labels
and then path segments, so lookup cost depends on URL length rather than the number of rules.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    translate,
    xxhash64,
)

from tallyloom.llm.columns import (
    nest_input_columns,
    null_to_empty,
    unnest_input_columns,
)
from tallyloom.workspace import materialize

VERDICTS = ("allow", "block")
# In worker memory, a trie is about 30x the byte size of its rules.
MAX_TRIE_BYTES = 4 << 20

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_PATTERN = "(?s)([^/]*)(.*)"
_SEGMENT_PATTERN = re.compile("/[^/]*")
_MATCH_TYPE = "struct<length: int, verdict: string, rule: string>"

# Matches are ordered by precedence: the longer rule wins, and "block" wins ties.
Match = tuple[int, str, str]
# A node maps host labels and "/segment" keys to child nodes, and None to its terminal rules.
Trie = dict


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule``, and its ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict``. The longest matching rule wins, ``block``
    wins ties, and unmatched URLs get the ``default`` verdict. Null rules are ignored, and an
    unknown verdict raises ``ValueError``.

    The host spans from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    Rule sets larger than ``max_trie_bytes`` are sharded into multiple tries, with one pass each.
    """
    rules = rules.filter(col("rule").isNotNull())
    is_invalid = ~null_to_empty("verdict").isin(*VERDICTS)
    rule_bytes, invalid_count = rules.agg(
        F.sum(octet_length("rule") + 1), count_if(is_invalid)
    ).first()
    if invalid_count or default not in VERDICTS:
        raise ValueError(f"every verdict must be one of {VERDICTS}")
    num_shards = max(1, math.ceil((rule_bytes or 0) / max_trie_bytes))
    parsed_rules = rules.withColumns(
        _parse_host_and_path("rule", _RULE_PATTERN)
    ).select("host", "path", "verdict")

    result = nest_input_columns(
        df,
        **_parse_host_and_path(url_col, _URL_PATTERN),
        best=lit(None).cast(_MATCH_TYPE),
    )
    for shard in range(num_shards):
        shard_rules = parsed_rules.filter(
            pmod(xxhash64("host", "path"), lit(num_shards)) == shard
        ).distinct()
        result = materialize(result) if shard else result
        result = result.withColumn("best", greatest("best", _best_match(shard_rules)))
    verdict_cols = {
        "rule": col("best.rule"),
        "verdict": coalesce("best.verdict", lit(default)),
    }
    return unnest_input_columns(
        result.withColumns(verdict_cols), "host", "path", "rule", "verdict"
    )


def _parse_host_and_path(url_col: str, pattern: str) -> dict[str, Column]:
    host, path = (
        regexp_extract(null_to_empty(url_col), pattern, group) for group in (1, 2)
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return {"host": translate(host, uppercase, uppercase.lower()), "path": path}


def _best_match(rules: DataFrame) -> Column:
    trie = rules.sparkSession.sparkContext.broadcast(_build_trie(rules.collect()))
    arrow_type = pa.struct(
        [("length", pa.int32()), ("verdict", pa.string()), ("rule", pa.string())]
    )

    def match_urls(hosts, paths):
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(_find_matches(trie.value, *url), default=None) for url in urls],
            arrow_type,
        )

    return arrow_udf(match_urls, _MATCH_TYPE)("host", "path")


def _build_trie(rules: Iterable[tuple[str, str, str]]) -> Trie:
    """Build the rule trie, indexing final segments by length because they match as prefixes."""
    root: Trie = {}
    for host, path, verdict in rules:
        *segments, last_segment = _SEGMENT_PATTERN.findall(path) or [""]
        node = root
        for key in (*reversed(host.split(".")), *segments):
            node = node.setdefault(key, {})
        terminals = node.setdefault(None, {}).setdefault(len(last_segment), {})
        match = (len(host + path), verdict, host + path)
        terminals[last_segment] = max(terminals.get(last_segment, match), match)
    return root


def _find_matches(root: Trie, host: str, path: str) -> Iterator[Match]:
    segments = _SEGMENT_PATTERN.findall(path) or [""]
    host_node = root
    for label in reversed(host.split(".")):
        node = host_node = host_node.get(label)
        if node is None:
            return
        for segment in segments:
            for length, terminals in node.get(None, {}).items():
                if match := terminals.get(segment[:length]):
                    yield match
            if (node := node.get(segment)) is None:
                break
