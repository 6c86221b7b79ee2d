"""String expressions for keyword matching, comma-separated lists, CSV lines and data URLs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    base64,
    coalesce,
    concat,
    from_csv,
    instr,
    lit,
    lower,
    octet_length,
    replace,
    rint,
    split,
    substr,
    transform,
    translate,
    unbase64,
    url_decode,
    when,
)

from tallyloom.functions.numbers import to_number

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_BASE64 = r"^[A-Za-z0-9+/]*+={0,2}\z"


def contains_any_substring(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring case; false for null."""
    lowercase_text = lower(text)
    has_match = reduce(
        or_, (lowercase_text.contains(s.lower()) for s in substrings), lit(False)
    )
    return coalesce(has_match, lit(False))


def token_count(text: Column) -> Column:
    """Count the tokens in a comma-separated list. A null or empty string is one empty token."""
    return array_size(split(coalesce(text, lit("")), ","))


def number_list_stats(text: Column) -> tuple[Column, Column]:
    """Return the count and mean of a comma-separated list of numbers.

    Both are 0 for a null or empty string. The mean is null if any token is non-numeric.
    """
    numbers = transform(split(text, ","), to_number)
    total = aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
    is_non_empty = text != ""
    count = when(is_non_empty, token_count(text)).otherwise(0)
    return count, when(is_non_empty, total / token_count(text)).otherwise(0.0)


def is_csv_record(line: Column, num_fields: int) -> Column:
    """Check whether a line is well-formed CSV (RFC 4180) with exactly ``num_fields`` fields.

    Spark's CSV reader silently repairs stray quotes, so it cannot be used for this check.
    """
    return line.rlike(rf"^{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z")


def parse_csv_record(line: Column, fields: Iterable[str]) -> Column:
    """Parse a well-formed CSV line into a struct of untrimmed strings; empty fields are null."""
    schema = ", ".join(f"`{field}` string" for field in fields)
    return from_csv(line, schema, {"escape": '"'})


def unescape_path(path: Column) -> Column:
    """Percent-decode a URL path. Unlike in a query string, ``+`` is not decoded to a space."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def extract_data_url_payload(data_url: Column) -> Column:
    """Return the payload after a data URL's first comma, or the whole string if it has none."""
    return substr(data_url, instr(data_url, ",") + 1)


def strict_unbase64(text: Column) -> Column:
    """Decode standard, padded base64; return null for any other input."""
    return when((octet_length(text) % 4 == 0) & text.rlike(_BASE64), unbase64(text))


def to_data_url(content: Column, media_type: str) -> Column:
    """Encode bytes as a single-line base64 data URL."""
    encoded = translate(base64(content), "\r\n", "")
    return concat(lit(f"data:{media_type};base64,"), encoded)


def format_percent_caption(label: Column, ratio: Column) -> Column:
    """Format a label followed by an integer percentage, such as ``MASK 93%``."""
    return concat(
        label, lit(" "), rint(ratio * 100).cast("int").cast("string"), lit("%")
    )
