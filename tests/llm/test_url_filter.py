"""Tests for trie-based URL filtering against a brute-force reference that checks every rule."""

import random
import re

import pytest

from tallyloom.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import table

RULES_SCHEMA = "rule string, verdict string"


def reference_url_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule), verdict, rule)
        for rule, verdict in rules
        for domain, slash, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "block", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_trie_bytes", [1 << 20, 200])
def test_applies_longest_matching_rule_with_single_or_multiple_tries(
    spark, max_trie_bytes
):
    rng = random.Random(0)

    def make_address(max_labels):
        host = ".".join(rng.choices(["a", "ab", "b"], k=rng.randint(1, max_labels)))
        return host + "".join(rng.choices(["/", "/x", "/xy", "/X"], k=rng.randrange(4)))

    rules = [(make_address(3), rng.choice(["allow", "block"])) for _ in range(60)]
    rules += [("tie/", "allow"), ("tie/", "block"), ("tie/", "allow")]
    urls = [
        f"https://{make_address(4)}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(500)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://TIE/",
        "x://TIE/",
        "x://É.A?://b",
        "x://a/\n" + "x/" * 50_000,
    ]
    pages_df = table(
        spark,
        [("own", "old", url) for url in urls],
        "best string, host string, url string",
    )
    rules_df = table(spark, [*rules, (None, None)], RULES_SCHEMA)
    result_df = apply_url_rules(
        pages_df, rules_df, default="block", max_trie_bytes=max_trie_bytes
    )
    assert result_df.columns == ["best", "host", "url", "path", "rule", "verdict"]
    assert_same_rows(
        collect_rows(
            result_df.select("best", "url", "host", "path", "rule", "verdict")
        ),
        [("own", url, *reference_url_verdict(url, rules)) for url in urls],
    )


def test_empty_rules_allow_all_and_invalid_verdict_raises(spark):
    pages_df = table(spark, [("https://a/x",)], "url string")
    assert apply_url_rules(pages_df, table(spark, [], RULES_SCHEMA)).first()[1:] == (
        "a",
        "/x",
        None,
        "allow",
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, table(spark, [("a", None)], RULES_SCHEMA))
