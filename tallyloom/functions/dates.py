"""Strict date parsing and UTC date parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_seconds,
    unix_micros,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_DATE_AND_TIME = r"^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_EPOCH_SECONDS = r"^\d{1,10}\z"
_DAY_FIRST = r"^(\d\d?)/(\d\d?)/(\d{4})\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset; return null for any other input."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    instant = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(_ISO_INSTANT), instant)


def parse_event_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or epoch seconds as a UTC date; otherwise return null."""
    return when(
        text.rlike(_DATE_AND_TIME), substring(text, 1, 10).try_cast("date")
    ).when(
        text.rlike(_EPOCH_SECONDS), utc_date(timestamp_seconds(text.try_cast("bigint")))
    )


def parse_day_first(text: Column) -> Column:
    """Parse a day/month/year date with a four-digit year; return null for any other input."""
    year_first = regexp_replace(text, _DAY_FIRST, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST), year_first.try_cast("date"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    micros_since_midnight = pmod(unix_micros(instant), lit(_MICROS_PER_DAY))
    return floor(micros_since_midnight / _MICROS_PER_HOUR).cast("int")
