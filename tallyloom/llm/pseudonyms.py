"""Keyed, format-preserving pseudonymization of PII in text.

Covers card numbers (Luhn), IBANs (mod 97), phone and social security numbers, IPv4 addresses,
calendar dates and the local part of email addresses. For a given key, the mapping is one-to-one and
deterministic across documents and runs. No lookup table is stored: the transformation is a single
projection of built-in functions, with no shuffle or Python UDF.

The query plan contains a digest of the key, so treat plans and event logs as secrets too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    elt,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyloom.llm.columns import let, with_struct_fields
from tallyloom.llm.feistel import permute
from tallyloom.llm.personal_formats import FORMATS, interleave

_CANDIDATE_PATTERN = "|".join(f"(?:{fmt.pattern})" for fmt in FORMATS)
# PII values never span lines and always contain a digit or @, so most lines can be skipped.
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII throughout ``text`` and add the replacement count as ``n_pseudonyms``.

    Each pseudonym is valid, has the layout and length of the original value, and always differs
    from it. Numbers and dates that fail validation are left unchanged, as is all other text.
    A null text stays null.
    """
    return with_struct_fields(docs, _pseudonymize_text(col("text"), key, undo=False))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return with_struct_fields(docs, _pseudonymize_text(col("text"), key, undo=True))


def _pseudonymize_text(text: Column, key: str, undo: bool) -> Column:
    if not key:
        raise ValueError("the key must not be empty")

    def apply_prefilter(original: Column, rewritten: Column) -> Column:
        return when(original.rlike(_PREFILTER_PATTERN), rewritten).otherwise(
            _record(original, lit(0))
        )

    def join_lines(lines: Column) -> Column:
        count = aggregate(lines["n_pseudonyms"], lit(0), lambda acc, x: acc + x)
        return _record(array_join(lines["text"], "\n"), count)

    lines = transform(
        split(text, "\n"),
        lambda line: apply_prefilter(line, _pseudonymize_line(line, key, undo)),
    )
    return apply_prefilter(text, let(lines, join_lines))


def _pseudonymize_line(line: Column, key: str, undo: bool) -> Column:
    def replace_match(value: Column) -> Column:
        return let(
            _pseudonymize_value(value, key, undo),
            lambda pseudonym: _record(
                coalesce(pseudonym, value), pseudonym.isNotNull().cast("int")
            ),
        )

    def rebuild_line(replacements: Column) -> Column:
        count = size(array_remove(replacements["n_pseudonyms"], 0))
        return _record(
            interleave(split(line, _CANDIDATE_PATTERN), replacements["text"]), count
        )

    return let(
        transform(regexp_extract_all(line, lit(_CANDIDATE_PATTERN), 0), replace_match),
        rebuild_line,
    )


def _pseudonymize_value(value: Column, key: str, undo: bool) -> Column:
    """Return the pseudonym for a candidate match, or null if it fails validation."""
    parse_attempts = [
        when(
            value.rlike(f"^(?:{fmt.pattern})$") & fmt.valid(value),
            struct(
                lit(format_index).alias("place"),
                lit(fmt.kind).alias("kind"),
                fmt.digits(value).cast("array<bigint>").alias("digits"),
                fmt.radices(value).alias("radices"),
            ),
        )
        for format_index, fmt in enumerate(FORMATS)
    ]

    def permute_value(parsed: Column) -> Column:
        def format_digits(digits: Column) -> Column:
            formatted = (fmt.write(value, digits) for fmt in FORMATS)
            return elt(parsed["place"] + 1, *formatted)

        digits = permute(parsed["digits"], parsed["radices"], key, parsed["kind"], undo)
        return when(parsed.isNotNull(), let(digits, format_digits))

    return let(coalesce(*parse_attempts), permute_value)


def _record(text: Column, count: Column) -> Column:
    return struct(text.alias("text"), count.alias("n_pseudonyms"))
