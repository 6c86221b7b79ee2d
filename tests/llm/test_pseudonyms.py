"""Tests that pseudonyms are valid, format-preserving, consistent for equal values and reversible.

All PII values in this module are synthetic or published example numbers.
"""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from tallyloom.llm.feistel import permute
from tallyloom.llm.pseudonyms import pseudonymize, depseudonymize
from tests.comparison import collect_rows
from tests.llm.corpora import documents

KEY = "a key made up for the tests"


def passes_luhn(card):
    digits = [int(digit) for digit in re.findall(r"\d", card)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account):
    rearranged = (account[4:] + account[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def make_date_parser(date_format):
    return lambda text: datetime.strptime(text, date_format)


PII_VALIDATORS = {
    "4111111111111111": passes_luhn,
    "4111 1111 1111 1111": passes_luhn,
    "3782-822463-10005": passes_luhn,
    "DE89 3704 0044 0532 0130 00": passes_mod_97,
    "GB82WEST12345698765432": passes_mod_97,
    "+1 (202) 555-0143": re.compile(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}").fullmatch,
    "202.555.0143": re.compile(r"[2-9]\d\d\.[2-9]\d\d\.\d{4}").fullmatch,
    "+44 20 7946 0958": re.compile(r"\+44 \d\d \d{4} \d{4}").fullmatch,
    "219-09-9999": re.compile(
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"
    ).fullmatch,
    "192.0.2.17": ipaddress.IPv4Address,
    "1.2.3.4": ipaddress.IPv4Address,
    "2024-02-29": make_date_parser("%Y-%m-%d"),
    "29.02.2024": make_date_parser("%d.%m.%Y"),
    "02/29/2024": make_date_parser("%m/%d/%Y"),
    "1900-01-01": make_date_parser("%Y-%m-%d"),
    "2099-12-31": make_date_parser("%Y-%m-%d"),
    "Ann.lee-91@m7.example.com": re.compile(
        r"[A-Z][a-z.]{6}-\d\d@m7\.example\.com"
    ).fullmatch,
    "x@example.org": re.compile(r"[a-z]@example\.org").fullmatch,
}
NON_PII_VALUES = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "(102) 555-0143",
    "666-09-9999",
    "192.0.2.256",
    "version 1.2.3.4.5 of CC BY-NC 4.0.",
    "2023-02-29 and 13/13/2024",
    "id4111111111111111 and 4111111111111111f",
    "@example.org",
    "9" * 50_000,
    "a." * 20_000 + "@",
]


def pseudonymize_texts(spark, texts, key=KEY):
    return collect_rows(
        pseudonymize(documents(spark, enumerate(texts)), key).drop("doc_id")
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(
        zip(
            PII_VALIDATORS,
            (text for text, _ in pseudonymize_texts(spark, PII_VALIDATORS)),
        )
    )


@pytest.mark.parametrize("value", PII_VALIDATORS)
def test_pseudonym_is_different_valid_value_in_same_format(pseudonyms, value):
    assert pseudonyms[value] != value and PII_VALIDATORS[value](pseudonyms[value])
    assert re.sub(r"\w", "x", pseudonyms[value]) == re.sub(r"\w", "x", value)


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in pseudonyms.items()
    }
    assert digits["4111111111111111"] == digits["4111 1111 1111 1111"]
    assert digits["+1 (202) 555-0143"] == "1" + digits["202.555.0143"]
    leap_days = ("2024-02-29", "29.02.2024", "02/29/2024")
    assert len({PII_VALIDATORS[value](pseudonyms[value]) for value in leap_days}) == 1


def test_replaces_only_pii_in_free_text(spark, pseudonyms):
    templates = [
        "{}",
        "é {}.",
        "({})!!\n\n{}\n",
        "{}$$$ | {}, x",
        "word " * 50_000 + "{}",
    ]
    cases = [
        (
            template.replace("{}", value),
            (template.replace("{}", pseudonym), template.count("{}")),
        )
        for value, pseudonym in pseudonyms.items()
        for template in templates
    ]
    adjacent_values = [
        "+1 (202) 555-0143",
        "4111111111111111",
        "192.0.2.17",
        "x@example.org",
    ] * 50
    cases.append(
        (
            " ".join(adjacent_values),
            (" ".join(map(pseudonyms.get, adjacent_values)), 200),
        )
    )
    cases += [(text, (text, 0)) for text in NON_PII_VALUES]
    texts, expected = zip(*cases)
    assert pseudonymize_texts(spark, texts) == list(expected)


def test_pseudonyms_are_reversible_and_key_dependent(spark, pseudonyms):
    restored_df = depseudonymize(documents(spark, enumerate(pseudonyms.values())), KEY)
    assert [row.text for row in restored_df.collect()] == list(PII_VALIDATORS)
    assert pseudonymize_texts(spark, ["192.0.2.17"], "another key") != [
        (pseudonyms["192.0.2.17"], 1)
    ]
    with pytest.raises(ValueError, match="key"):
        pseudonymize_texts(spark, [], "")


def test_permutation_is_bijective_without_fixed_points_or_constant_shift(spark):
    digits = array(floor(col("id") / 70), floor(col("id") / 10) % 7, col("id") % 10)
    permuted = permute(digits, lit([5, 7, 10]), KEY, lit("test"))
    pairs = collect_rows(
        spark.range(350).select(digits.alias("old"), permuted.alias("new"))
    )
    assert sorted(new for _, new in pairs) == [old for old, _ in pairs]
    assert all(old != new for old, new in pairs)
    assert len({(new[2] - old[2]) % 10 for old, new in pairs}) == 10


def test_edge_cases_pass_through_without_python_udf_or_shuffle(odd_documents):
    result_df = pseudonymize(odd_documents.coalesce(2), KEY)
    assert collect_rows(result_df) == [(*row, 0) for row in collect_rows(odd_documents)]
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
