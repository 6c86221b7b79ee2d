"""Strictly typed access to the top-level fields of JSON objects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse JSON into a struct of variants; return null unless the input is exactly one object.

    A missing field is a SQL null and an explicit null is a variant null, so callers can tell them
    apart. Spark ignores trailing content after the first JSON value. To detect it, the input is
    parsed as the first of two array elements, and the second must match an appended sentinel. The
    sentinel is a hash of the input, so the input cannot spoof it.
    """
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: variant>>", _STANDARD_JSON
    )

    def has_sentinel(elements: Column) -> Column:
        return get(elements, 1)["_seal"].try_cast("bigint") == sentinel

    validated = F.filter(array(parsed), has_sentinel)
    return get(get(validated, 0), 0)


def has_type(value: Column, data_type: str) -> Column:
    """Check whether a variant holds a JSON string (``"string"``) or integer (``"bigint"``)."""
    return schema_of_variant(value) == data_type.upper()


def typed_value(value: Column, data_type: str) -> Column:
    """Extract a variant as ``data_type``, or null on a type mismatch: ``"12"`` is not 12."""
    if data_type == "string":
        # Any JSON value casts to a string, but only a string casts to binary.
        return value.try_cast("binary").cast("string")
    return when(has_type(value, data_type), value.try_cast(data_type))
