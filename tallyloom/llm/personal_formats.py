"""PII formats and the rules to detect, validate, parse and render each one.

A valid value is parsed into mixed-radix digits, each of which can take any value below its radix.
Fixed or derived parts, such as separators, email domains and check digits, are excluded and then
restored on write. Any such digits therefore yield a valid value of the same kind, layout and length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    lpad,
    month,
    pmod,
    regexp_count,
    regexp_extract_all,
    reverse,
    split,
    substr,
    transform,
    try_to_date,
    when,
    year,
    zip_with,
)

from tallyloom.llm.columns import let

# Do not match a number inside a word or inside a longer dotted or hyphenated number.
_START = r"(?<![\p{L}\d_])(?<!\d[.-])"
_END = r"(?![\p{L}\d_]|[.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Supported dates cover the years 1900 to 2099, which is exactly 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"


@dataclass(frozen=True)
class PiiFormat:
    """A PII regex and the functions that parse, validate and rewrite its matches.

    Each function takes the matched text. ``write`` also takes the replacement digits.
    """

    kind: str
    pattern: str
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    valid: Callable[[Column], Column] = lambda value: lit(True)


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate ``segments``, inserting the next of the ``replacements`` between each pair."""
    return concat_ws(
        "", zip_with(segments, replacements, lambda a, b: concat_ws("", a, b))
    )


def _found(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str) -> Column:
    return _found(value, pattern).cast("array<bigint>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    return interleave(split(value, pattern), replacements.cast("array<string>"))


def _digit_format(
    kind: str,
    pattern: str,
    free: str,
    sealed: Callable[[Column], Column] = lambda value: value,
) -> PiiFormat:
    """Build a format where digits matching ``free`` can vary and ``sealed`` sets check digits."""
    return PiiFormat(
        kind,
        pattern,
        digits=lambda value: _extract_numbers(value, free),
        radices=lambda value: array_repeat(lit(10), regexp_count(value, lit(free))),
        write=lambda value, digits: let(_replace_matches(value, free, digits), sealed),
        valid=lambda value: value.rlike(free) & (sealed(value) == value),
    )


def _bounded_field_format(
    kind: str, pattern: str, field: str, bounds: Callable[[Column, Column], Column]
) -> PiiFormat:
    """Build a format of bounded numeric fields that preserve their width.

    ``bounds(text, place)`` returns the range [start, stop) for the field at index ``place``.
    """

    def map_fields(
        value: Column, func: Callable[[Column, Column, Column], Column]
    ) -> Column:
        fields = _found(value, field)
        return transform(
            fields, lambda text, place: func(text, place, bounds(text, place))
        )

    def write(value: Column, digits: Column) -> Column:
        def format_field(text: Column, place: Column, limits: Column) -> Column:
            return lpad((digits[place] + limits[0]).cast("string"), length(text), "0")

        return _replace_matches(value, field, map_fields(value, format_field))

    return PiiFormat(
        kind,
        pattern,
        digits=lambda value: map_fields(
            value, lambda text, _, limits: text.cast("int") - limits[0]
        ),
        radices=lambda value: map_fields(
            value, lambda text, _, limits: limits[1] - limits[0]
        ),
        write=write,
    )


def _with_luhn_digit(card: Column) -> Column:
    payload = left(card, length(card) - 1)
    weighted = transform(
        reverse(_extract_numbers(payload, r"\d")),
        lambda digit, place: when(
            (place % 2 == 0) & (digit < 9), 2 * digit % 9
        ).otherwise(digit),
    )
    total = aggregate(weighted, lit(0).cast("bigint"), lambda acc, digit: acc + digit)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(account: Column) -> Column:
    country = left(account, lit(2))
    bban = substr(account, lit(5))
    characters = _found(concat(bban, country, lit("00")), r"\w")
    remainder = aggregate(
        transform(characters, lambda character: conv(character, 36, 10).cast("int")),
        lit(0),
        lambda acc, number: (acc * when(number < 10, 10).otherwise(100) + number) % 97,
    )
    return concat(country, format_string("%02d", 98 - remainder), bban)


def _octet_bounds(text: Column, _: Column) -> Column:
    return F.slice(lit([0, 10, 100, 256]), length(text), 2)


def _phone_bounds(_: Column, place: Column) -> Column:
    """Return the range of a phone digit. Area codes and exchanges start with 2 to 9."""
    return array(when(place.isin(0, 3), 2).otherwise(0), lit(10))


def _ssn_format() -> PiiFormat:
    """Build the SSN format: area 001-899 excluding 666, group 01-99 and serial 0001-9999."""

    def parse_digits(value: Column) -> Column:
        area, group, serial = (
            _extract_numbers(value, r"\d+")[place] for place in range(3)
        )
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def write(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    pattern = rf"{_START}(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{{4}}{_END}"
    return PiiFormat(
        "ssn", pattern, parse_digits, lambda _: lit([898, 99, 9999]), write
    )


def _date_format(pattern: str, layout: str) -> PiiFormat:
    """Build a date format that encodes the day number, so pseudonyms agree across layouts."""

    def to_day_number(value: Column) -> Column:
        return datediff(try_to_date(value, layout), lit(_FIRST_DAY))

    def parse_digits(value: Column) -> Column:
        return array(floor(to_day_number(value) / radix), to_day_number(value) % radix)

    def write(_: Column, digits: Column) -> Column:
        day = date_add(lit(_FIRST_DAY), (digits[0] * radix + digits[1]).cast("int"))
        return format_string(template, year(day), month(day), F.day(day))

    radix = _DAY_RADICES[1]
    # Avoid date_format: it converts through the session time zone, which may skip days.
    template = (
        layout.replace("dd", "%3$02d").replace("MM", "%2$02d").replace("yyyy", "%1$d")
    )
    return PiiFormat(
        "date",
        rf"{_START}{pattern}(?:{_END}|(?=T\d\d))",
        parse_digits,
        lambda _: lit(list(_DAY_RADICES)),
        write,
        lambda value: to_day_number(value).isNotNull(),
    )


def _email_format() -> PiiFormat:
    """Build the email format, which replaces ASCII letters and digits in the local part.

    Each character keeps its class: lowercase, uppercase or digit.
    """
    free = "[A-Za-z0-9](?=.*@)"

    def get_ascii_base(char: Column) -> Column:
        return F.ascii(when(char >= "a", "a").when(char >= "A", "A").otherwise("0"))

    def parse_digits(value: Column) -> Column:
        return transform(
            _found(value, free), lambda char: F.ascii(char) - get_ascii_base(char)
        )

    def get_radices(value: Column) -> Column:
        return transform(
            _found(value, free), lambda char: when(char >= "A", 26).otherwise(10)
        )

    def write(value: Column, digits: Column) -> Column:
        replacements = zip_with(
            _found(value, free),
            digits,
            lambda char, n: F.char(get_ascii_base(char) + n),
        )
        return _replace_matches(value, free, replacements)

    local_part = (
        r"(?<![\p{L}\d])(?=[^@\s]{0,63}[A-Za-z0-9])[\p{L}\d][\p{L}\d._%+-]{0,63}+"
    )
    pattern = rf"{local_part}@(?:[\p{{L}}\d-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}"
    return PiiFormat("email", pattern, parse_digits, get_radices, write)


# When two patterns match at the same position, the one listed first takes precedence.
FORMATS = (
    _email_format(),
    _digit_format(
        "iban",
        rf"{_START}[A-Z]{{2}}\d\d"
        rf"(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{2,7}}(?: \d{{1,3}})?){_END}",
        free=r"(?<=.{4})\d",
        sealed=_with_iban_check_digits,
    ),
    _digit_format(
        "card",
        rf"{_START}[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_END}",
        free=r"(?<=.)\d(?=.)",
        sealed=_with_luhn_digit,
    ),
    _bounded_field_format(
        "phone",
        rf"{_START}(?:(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{{4}}"
        rf"|\+1[2-9]\d\d[2-9]\d{{6}}){_END}",
        field=r"\d(?=(?:\D*\d){0,9}$)",
        bounds=_phone_bounds,
    ),
    _digit_format(
        "international phone",
        rf"{_START}\+[2-9](?:[ .-]?\d){{7,14}}{_END}",
        free=r"(?<=.{3})\d",
    ),
    _ssn_format(),
    _bounded_field_format(
        "ip", rf"{_START}(?:{_OCTET}\.){{3}}{_OCTET}{_END}", r"\d+", _octet_bounds
    ),
    _date_format(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
    _date_format(rf"\d\d/\d\d/{_YEAR}", "MM/dd/yyyy"),
)
